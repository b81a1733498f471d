"""Streaming jobs equal their batch counterparts however the input is batched, stopped,
restarted, or ordered."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.plans import benefits, ingest as batch_ingest, overview, watchlist
from stellenspark.schema import RAW_DIMENSION_FIELDS
from stellenspark.sources.postings import benefit_catalog, read_table, table_path
from stellenspark.streaming import aggregates, ingest, jobs, tables, titles
from stellenspark.streaming.aggregates import Source
from stellenspark.streaming.first_rows import GROUPS, first_row_changes


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _stage(spark, df, order, tmp_path, parts=6):
    """Write `df` as `parts` files split by `order`; returns the files in order."""
    out = str(tmp_path / "staged")
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(out)
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    firsts = [(spark.read.parquet(f).agg(F.min(order)).first()[0], f) for f in files]
    return [f for _, f in sorted((x for x in firsts if x[0] is not None), key=lambda x: x[0])]


def _deliver(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))


@pytest.fixture(params=["in_order", "later_half_first"])
def arrival(request):
    return request.param


def _phases(files, arrival):
    half = len(files) // 2
    first, second = files[:half], files[half:]
    return (second, first) if arrival == "later_half_first" else (first, second)


def test_streaming_figures_equal_batch(spark, odd_dir, tmp_path, arrival):
    raw = spark.read.parquet(table_path(odd_dir, "job_postings_raw"))
    files = _stage(spark, raw, "row_seq", tmp_path)
    src = str(tmp_path / "incoming")
    source = Source(src, max_files_per_trigger=1)
    roots = {k: str(tmp_path / k) for k in ("kpis", "trend", "shares", "states")}
    catalog = benefit_catalog(spark, odd_dir)
    for phase in _phases(files, arrival):
        _deliver(phase, src)
        got_kpis = aggregates.run_kpis(spark, source, roots["kpis"])
        got_trend = aggregates.run_portal_trend(spark, source, roots["trend"])
        got_shares = aggregates.run_benefit_shares(spark, source, catalog, roots["shares"])
        got_states = aggregates.run_state_counts(spark, source, roots["states"])
    assert _rows(got_kpis) == _rows(overview.kpis(spark, odd_dir))
    assert _rows(got_trend) == _rows(overview.portal_trend(spark, odd_dir))
    assert _rows(got_shares) == _rows(benefits.benefit_shares(spark, odd_dir))
    assert _rows(got_states) == _rows(overview.state_counts(spark, odd_dir))


def test_streaming_ingest_appends_each_row_once(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(table_path(odd_dir, "job_postings_raw"))
    files = _stage(spark, raw, "row_seq", tmp_path)
    src, root = str(tmp_path / "incoming"), str(tmp_path / "postings")
    source = Source(src, max_files_per_trigger=2)
    cols = batch_ingest.ingest_postings(spark, odd_dir).columns
    for phase in _phases(files, "in_order"):
        _deliver(phase, src)
        ingest.run_ingest(spark, source, root)
        ingest.run_ingest(spark, source, root)  # a rerun with nothing new adds nothing
    got = ingest.read_ingested(spark, root, cols)
    assert _rows(got) == _rows(batch_ingest.ingest_postings(spark, odd_dir))
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert got.count() + quarantined == raw.count()


def test_streaming_titles_equal_batch(spark, odd_dir, tmp_path):
    cands = spark.read.parquet(table_path(odd_dir, "title_candidates"))
    files = _stage(spark, cands, "candidate_id", tmp_path, parts=4)
    src, root = str(tmp_path / "incoming"), str(tmp_path / "titles")
    watch = read_table(spark, odd_dir, "title_watchlist").select("ord", "title")
    for phase in _phases(files, "in_order"):
        _deliver(phase, src)
        got = titles.run_titles_add(spark, Source(src, max_files_per_trigger=1), watch, root)
    assert _rows(got) == _rows(watchlist.titles_add(spark, odd_dir))


def test_replayed_batch_replaces_its_own_result_only_when_complete(spark, tmp_path):
    root = str(tmp_path / "table")
    for batch, n in ((0, 5), (1, 7), (1, 8)):
        tables.write_version(spark.range(n), root, batch)
    assert tables.read_latest(spark, root).count() == 8
    assert tables.read_latest(spark, root, before=1).count() == 5
    assert tables.read_latest(spark, root, before=0) is None


def test_headline_figures_come_from_one_batch(spark, odd_dir, tmp_path):
    """All three figures are one version of one table, so none can be ahead of the others."""
    root = str(tmp_path / "kpis")
    figures = aggregates.run_kpis(spark, Source(odd_dir, "job_postings_raw.parquet"), root)
    before = _rows(figures)
    tables.write_version(spark.createDataFrame([("title", "x", 1)], "kind string, value string, n long"), f"{root}/kpis", 99)
    assert before == _rows(overview.kpis(spark, odd_dir))
    assert _rows(aggregates.read_kpis(spark, root)) == [(0, 1, 0)]
    assert _rows(aggregates.read_kpis(spark, str(tmp_path / "none"))) == [(0, 0, 0)]


@pytest.fixture(scope="module")
def folders(spark, odd_dir, tmp_path_factory):
    """A data folder in which every table is a folder of several Parquet files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("job_postings_raw", "benefit_catalog", "title_watchlist", "title_candidates"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(table_path(out, name))
    return out


@pytest.mark.parametrize(
    "streamed, batch",
    [
        (jobs.streaming_benefit_shares, benefits.benefit_shares),
        (jobs.streaming_ingest_postings, batch_ingest.ingest_postings),
        (jobs.streaming_kpis, overview.kpis),
        (jobs.streaming_portal_trend, overview.portal_trend),
        (jobs.streaming_state_counts, overview.state_counts),
        (jobs.streaming_titles_add, watchlist.titles_add),
    ],
)
def test_tables_of_several_files_are_streamed_whole(spark, folders, streamed, batch):
    assert _rows(streamed(spark, folders)) == _rows(batch(spark, folders)) != []


def test_first_rows_of_many_keys_share_their_state(spark, tmp_path):
    """State entries, and so calls of Python, are bounded however many keys arrive; late rows replace."""
    src, seen = str(tmp_path / "incoming"), []
    key = F.when(F.col("id") > 0, F.col("id").cast("string")).alias("key")
    rows = spark.range(2 * GROUPS).select(key, (F.col("id") + 10**6).alias("row_seq"), F.lit("old").alias("text"))
    late = spark.createDataFrame([(None, 5, "new"), ("7", 6, None), ("8", 10**7, "new")], "key string, row_seq long, text string")

    def arrive(df):
        df.write.mode("append").parquet(src)
        changes = first_row_changes(spark.readStream.schema(late.schema).parquet(src), ["key"], ["text"])
        writer = changes.writeStream.foreachBatch(lambda batch, _: seen.append(_rows(batch)))
        query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert arrive(rows) <= GROUPS
    assert len(seen[0]) == 2 * GROUPS and {row[0] for row in seen[0]} == {1}
    arrive(late)
    replaced = [(-1, None, 10**6, "old"), (1, None, 5, "new"), (-1, "7", 10**6 + 7, "old"), (1, "7", 6, None)]
    assert seen[1] == sorted(replaced, key=repr)


def test_late_rows_move_postings_to_their_first_day(spark, tmp_path):
    """A posting counts on the day of its smallest row_seq, or nowhere if that row has no day."""
    src, root = str(tmp_path / "incoming"), str(tmp_path / "trend")

    def arrive(*rows):
        named = [dict(zip(("row_seq", "posting_id", "portal", "posted_date"), row)) for row in rows]
        values = [tuple(row.get(f.name) for f in RAW_DIMENSION_FIELDS) for row in named]
        spark.createDataFrame(values, T.StructType(list(RAW_DIMENSION_FIELDS))).write.mode("append").parquet(src)
        return [(str(day), portal, n) for day, portal, n in _rows(aggregates.run_portal_trend(spark, Source(src), root))]

    first = arrive((10, "a", "x", "2.7.2025"), (11, "b", "x", "2.7.2025"), (12, None, "x", "2.7.2025"), (13, None, "x", "3.7.2025"))
    assert first == [("2025-07-02", "x", 3)]
    assert arrive((5, "a", "x", "1.7.2025"), (6, "b", "x", None), (20, "a", "x", "9.7.2025")) == [
        ("2025-07-01", "x", 1),
        ("2025-07-02", "x", 1),
    ]
