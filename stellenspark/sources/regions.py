"""Region outlines for the state map, loaded as a checked dimension table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
_POLYGON = T.ArrayType(_RING)
_MULTI = T.ArrayType(_POLYGON)

# Numbers written as numpy scalar reprs, np.float64(7.61799), are read as the number inside.
_NUMPY_SCALAR = r"np\.float64\((-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\)"


def coordinates_json(c: str | Column = "coordinates") -> Column:
    """The coordinates text as plain JSON."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _NUMPY_SCALAR, "$1")


def _rings_ok(rings: Column) -> Column:
    return (
        rings.isNotNull()
        & F.forall(
            rings,
            lambda ring: ring.isNotNull()
            & F.forall(ring, lambda pt: pt.isNotNull() & (F.size(pt) == 2) & F.forall(pt, lambda x: x.isNotNull())),
        )
    )


def parse_regions(shapes: DataFrame) -> DataFrame:
    """(state, geometry_type, n_polygons, n_points), failing the job on an unparsable geometry.

    A Polygon is a list of rings, a MultiPolygon a list of polygons; a ring is a list of
    [lon, lat] pairs. n_points counts pairs over all rings, closing points included.
    """
    text = coordinates_json("coordinates")
    # Inside an object, text after the list makes the whole value invalid instead of being ignored.
    whole = F.when(text.rlike(r"^[-+0-9.eE,\[\]\s]*$"), F.concat(F.lit('{"v":'), text, F.lit("}")))
    polygon = F.from_json(whole, T.StructType().add("v", _POLYGON))["v"]
    multi = F.from_json(whole, T.StructType().add("v", _MULTI))["v"]
    is_poly = F.col("geometry_type") == "Polygon"
    is_multi = F.col("geometry_type") == "MultiPolygon"
    rings = F.when(is_poly, polygon).when(is_multi, F.flatten(multi))
    valid = (is_poly & _rings_ok(polygon)) | (
        is_multi & multi.isNotNull() & F.forall(multi, lambda p: _rings_ok(p))
    )
    n_points = F.aggregate(rings, F.lit(0).cast("long"), lambda acc, r: acc + F.size(r))
    checked = F.when(
        valid,
        n_points,
    ).otherwise(
        F.raise_error(F.concat(F.lit("unparsable geometry for region "), F.coalesce(F.col("name"), F.lit("?"))))
    )
    return shapes.select(
        F.col("name").alias("state"),
        "geometry_type",
        F.when(is_poly, F.lit(1)).otherwise(F.size(multi)).cast("int").alias("n_polygons"),
        checked.cast("long").alias("n_points"),
    )


def load_regions(spark: SparkSession, shapes_path: str, out: str) -> DataFrame:
    """Check the region outlines, write the regions dimension table to `out`, and read it back."""
    shapes = spark.read.parquet(shapes_path)
    regions = shapes.select(
        F.col("name").alias("state"), "geometry_type", coordinates_json().alias("coordinates"), "area_code"
    ) if "area_code" in shapes.columns else shapes.select(
        F.col("name").alias("state"), "geometry_type", coordinates_json().alias("coordinates")
    )
    checked = parse_regions(shapes)
    checked.join(regions, ["state", "geometry_type"], "inner").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("state", "geometry_type", "n_polygons", "n_points")


def read_geojson_regions(spark: SparkSession, path: str) -> DataFrame:
    """Regions of a GeoJSON FeatureCollection file as (name, geometry_type, coordinates).

    Features are keyed by `properties.name`. The coordinates are kept as JSON text, since
    Polygon and MultiPolygon nest to different depths; `parse_regions` checks them.
    """
    schema = T.StructType(
        [
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("properties", T.StructType([T.StructField("name", T.StringType())])),
                            T.StructField(
                                "geometry",
                                T.StructType(
                                    [
                                        T.StructField("type", T.StringType()),
                                        T.StructField("coordinates", T.StringType()),
                                    ]
                                ),
                            ),
                        ]
                    )
                ),
            )
        ]
    )
    collection = spark.read.schema(schema).option("multiLine", "true").json(path)
    return collection.select(F.inline("features")).select(
        F.col("properties.name").alias("name"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )
