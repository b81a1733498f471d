"""Region outlines for the state map as a checked dimension table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellenspark.session import run_folder
from stellenspark.sources.postings import table_path
from stellenspark.sources.regions import load_regions


def load_region_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every region outline parses, write the regions table, and list polygons and points."""
    out = run_folder(spark, "regions")
    return load_regions(spark, table_path(data_dir, "state_shapes"), out)


LOAD_REGION_SHAPES_SQL = r"""
WITH s AS (SELECT name, geometry_type,
                  regexp_replace(coordinates, 'np\.float64\((-?[0-9]+(?:\.[0-9]*)?(?:[eE][-+]?[0-9]+)?)\)', '\1', 'g') AS c
           FROM state_shapes)
SELECT name AS state, geometry_type,
  (CASE WHEN geometry_type = 'Polygon' THEN 1 ELSE len(c::JSON::DOUBLE[][][][]) END)::INT AS n_polygons,
  (CASE WHEN geometry_type = 'Polygon' THEN list_sum(list_transform(c::JSON::DOUBLE[][][], lambda r: len(r)))
        ELSE list_sum(list_transform(flatten(c::JSON::DOUBLE[][][][]), lambda r: len(r))) END)::BIGINT AS n_points
FROM s"""
