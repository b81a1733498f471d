"""Streaming jobs over a data folder: each reads its table as a stream, processes all that
is available, and returns the resulting table. Their state and results live in a new
folder under the session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellenspark.plans.ingest import canonical_schema
from stellenspark.session import run_folder
from stellenspark.sources.postings import benefit_catalog, raw_postings, read_table, table_path
from stellenspark.streaming import aggregates, ingest, titles
from stellenspark.streaming.aggregates import Source


def table_source(data_dir: str, name: str) -> Source:
    """Table `name` of a data folder, be it one Parquet file or a folder of them.

    A stream takes a plain path for a folder, but a pattern for whatever matches it, so the path
    is given as a pattern that only itself matches.
    """
    path = table_path(data_dir, name)
    return Source(f"{path[:-1]}[{path[-1]}]")


def _raw(data_dir: str) -> Source:
    return table_source(data_dir, "job_postings_raw")


def streaming_ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw postings to the canonical table as a stream and return what was appended."""
    root = run_folder(spark, "stream-ingest")
    ingest.run_ingest(spark, _raw(data_dir), root)
    columns = canonical_schema(raw_postings(spark, data_dir)).fieldNames()
    return ingest.read_ingested(spark, root, columns)


def streaming_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state kept current from the raw postings stream."""
    root = run_folder(spark, "stream-state-counts")
    return aggregates.run_state_counts(spark, _raw(data_dir), root)


def streaming_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures kept current from the raw postings stream."""
    root = run_folder(spark, "stream-kpis")
    return aggregates.run_kpis(spark, _raw(data_dir), root)


def streaming_portal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily postings per portal kept current from the raw postings stream."""
    root = run_folder(spark, "stream-portal-trend")
    return aggregates.run_portal_trend(spark, _raw(data_dir), root)


def streaming_benefit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares over all postings kept current from the raw postings stream."""
    root = run_folder(spark, "stream-benefit-shares")
    return aggregates.run_benefit_shares(
        spark, _raw(data_dir), benefit_catalog(spark, data_dir), root
    )


def streaming_titles_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist with titles appended from the stream of submissions."""
    root = run_folder(spark, "stream-titles")
    watchlist = read_table(spark, data_dir, "title_watchlist").select("ord", "title")
    return titles.run_titles_add(spark, table_source(data_dir, "title_candidates"), watchlist, root)
