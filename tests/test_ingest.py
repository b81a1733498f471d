"""Ingest and region loading: quarantine, schema checks, reruns and geometry checks."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from compare import duck
from stellenspark.plans import ingest as ing
from stellenspark.sources.postings import MissingColumnError, read_raw_postings, table_path
from stellenspark.sources.regions import load_regions


def test_quarantine_holds_invalid_dates(spark, odd_dir, tmp_path):
    root = str(tmp_path / "postings")
    ing.ingest(spark, table_path(odd_dir, "job_postings_raw"), root)
    got = sorted((r.row_seq, r.posted_date, r.reason) for r in ing.read_quarantine(spark, root).collect())
    con = duck(odd_dir)
    want = sorted(
        (r[0], r[1], "invalid_date")
        for r in con.execute(
            "SELECT row_seq, posted_date FROM job_postings_raw WHERE posted_date <> '' AND NOT coalesce("
            "regexp_full_match(posted_date, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}') "
            "AND try_strptime(posted_date, '%d.%m.%Y') IS NOT NULL, false)"
        ).fetchall()
    )
    assert got == want and len(got) > 0
    total = spark.read.parquet(table_path(odd_dir, "job_postings_raw")).count()
    assert ing.read_postings(spark, root).count() + len(got) == total


def test_rerun_gives_same_table_and_month_partitions(spark, tiny_dir, tmp_path):
    root = str(tmp_path / "postings")
    ing.ingest(spark, table_path(tiny_dir, "job_postings_raw"), root)
    first = ing.read_postings(spark, root)
    ing.ingest(spark, table_path(tiny_dir, "job_postings_raw"), root)
    second = ing.read_postings(spark, root)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    plan = second.where(F.col("month") == "2025-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_a_large_month_is_written_by_several_tasks(spark, tiny_dir, tmp_path):
    raw = read_raw_postings(spark, table_path(tiny_dir, "job_postings_raw")).limit(64)
    spread = raw.withColumns({"row_seq": F.col("row_seq") * 2**20, "posted_date": F.lit("1.4.2025")})
    path, root = str(tmp_path / "raw"), str(tmp_path / "postings")
    spread.coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ing.ingest(spark, path, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = ing.read_postings(spark, root)
    assert stored.count() == 64
    assert len(stored.inputFiles()) > 1


def test_less_than_a_million_rows_of_a_month_are_written_by_several_tasks(spark, tiny_dir, tmp_path):
    raw = read_raw_postings(spark, table_path(tiny_dir, "job_postings_raw")).limit(64)
    spread = raw.withColumns({"row_seq": F.col("row_seq") % 15 * 2**16, "posted_date": F.lit("1.4.2025")})
    path, root = str(tmp_path / "raw"), str(tmp_path / "postings")
    spread.coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ing.ingest(spark, path, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = ing.read_postings(spark, root)
    assert stored.count() == 64
    assert len(stored.inputFiles()) > 1


def test_missing_dimension_column_fails(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "raw")
    spark.read.parquet(table_path(tiny_dir, "job_postings_raw")).drop("state").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_raw_postings(spark, path)


def test_absent_benefit_columns_are_left_out(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "raw")
    spark.read.parquet(table_path(tiny_dir, "job_postings_raw")).drop("meals", "bonus").write.parquet(path)
    root = str(tmp_path / "postings")
    ing.ingest(spark, path, root)
    cols = ing.read_postings(spark, root).columns
    assert "meals" not in cols and "bonus" not in cols and "home_office" in cols


def test_unparsable_geometry_fails(spark, tmp_path):
    # Made-up outlines: one valid triangle, one broken ring.
    shapes = spark.createDataFrame(
        [
            ("A", "Polygon", "[[[1.0, 2.0], [3.0, 4.0], [1.0, 2.0]]]"),
            ("B", "Polygon", "[[[1.0], [3.0, 4.0]]]"),
        ],
        "name string, geometry_type string, coordinates string",
    )
    src = str(tmp_path / "shapes")
    shapes.write.parquet(src)
    with pytest.raises(PySparkException):
        load_regions(spark, src, str(tmp_path / "out")).collect()


def test_polygon_and_multipolygon_counts(spark, tmp_path):
    # Made-up outlines, one of them with numbers written as numpy scalar reprs.
    shapes = spark.createDataFrame(
        [
            ("A", "Polygon", "[[[np.float64(1.5),np.float64(2.0)],[3.0,4.0],[1.5,2.0]]]"),
            ("B", "MultiPolygon", "[[[[0,0],[1,0],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]],[[5.2,5.2],[5.3,5.2],[5.2,5.2]]]]"),
        ],
        "name string, geometry_type string, coordinates string",
    )
    src = str(tmp_path / "shapes")
    shapes.write.parquet(src)
    got = {r.state: (r.n_polygons, r.n_points) for r in load_regions(spark, src, str(tmp_path / "out")).collect()}
    assert got == {"A": (1, 3), "B": (2, 10)}


def test_one_month_of_the_stored_table_reads_only_its_partition(spark, tiny_dir, tmp_path):
    snapshot = ing.ingest(spark, table_path(tiny_dir, "job_postings_raw"), str(tmp_path / "t"))
    stored = ing.read_postings(spark, str(tmp_path / "t"))
    month = stored.where("month is not null").agg(F.min("month")).first()[0]
    files = stored.where(F.col("month") == month).select(F.input_file_name()).distinct().collect()
    assert len(files) == 1 and f"{snapshot}/postings/month={month}/" in files[0][0]
