"""Readers for the source formats: raw postings and a GeoJSON region file."""

from __future__ import annotations

import json

import pytest

from stellenspark.sources.postings import raw_postings
from stellenspark.sources.regions import parse_regions, read_geojson_regions


def test_geojson_regions(spark, tmp_path):
    # Made-up outlines of two regions.
    doc = {
        "type": "FeatureCollection",
        "features": [
            {"type": "Feature", "properties": {"name": "Bayern"},
             "geometry": {"type": "Polygon", "coordinates": [[[11.0, 48.0], [12.0, 48.0], [11.0, 48.0]]]}},
            {"type": "Feature", "properties": {"name": "Bremen"},
             "geometry": {"type": "MultiPolygon", "coordinates": [[[[8.0, 53.0], [8.5, 53.0], [8.0, 53.0]]],
                                                                  [[[8.5, 53.5], [8.6, 53.5], [8.5, 53.5]]]]}},
        ],
    }
    path = tmp_path / "regions.geojson"
    path.write_text(json.dumps(doc), encoding="utf-8")
    regions = read_geojson_regions(spark, str(path))
    got = {r.state: (r.geometry_type, r.n_polygons, r.n_points) for r in parse_regions(regions).collect()}
    assert got == {"Bayern": ("Polygon", 1, 3), "Bremen": ("MultiPolygon", 2, 6)}


def test_text_after_a_geometry_fails_the_job(spark):
    shapes = spark.createDataFrame(
        [("Made up", "Polygon", "[[[1.0,2.0],[3.0,4.0]]] trailing")], "name string, geometry_type string, coordinates string"
    )
    with pytest.raises(Exception, match="unparsable geometry"):
        parse_regions(shapes).collect()


def test_raw_postings_are_read_without_a_shuffle(spark, tiny_dir):
    assert raw_postings(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 0


@pytest.mark.parametrize("number", ["np.float64(1.0, 2.0)", "np.float64([1.0,2.0])", "np.float64()", "np.float32(1.0)", "np.float64(np.float64(1.0))", "float(1.0)"])
def test_other_wrappers_than_one_number_fail(spark, number):
    shapes = spark.createDataFrame([("A", "Polygon", f"[[[{number}, 2.0]]]")], "name string, geometry_type string, coordinates string")
    with pytest.raises(Exception, match="unparsable geometry"):
        parse_regions(shapes).collect()
