"""Streaming ingest: raw postings appended to the canonical month-partitioned table.

Two stateless streaming queries read the same raw stream: one appends canonical rows to
the postings table (partitioned by month), the other appends quarantined rows with their
reason. Each file sink records committed files in its own log and each query checkpoints
its progress, so a stopped query resumes where it left off without gaps or repeats.
No deduplication happens here; late rows are appended like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.plans.ingest import canonical_columns
from stellenspark.functions.dates import date_status
from stellenspark.streaming.aggregates import Source, raw_stream


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def run_ingest(spark: SparkSession, source: Source, root: str) -> None:
    """Append all available raw rows to `root`/postings and `root`/quarantine."""
    stream = raw_stream(spark, source)
    status = date_status("posted_date")
    kept = stream.where(status != "invalid").select(*canonical_columns(stream))
    quarantined = stream.where(status == "invalid").select(
        "row_seq", "posted_date", F.lit("invalid_date").alias("reason")
    )
    _run(
        kept.writeStream.format("parquet").partitionBy("month").option("path", f"{root}/postings"),
        f"{root}/_checkpoints/postings",
    )
    _run(
        quarantined.writeStream.format("parquet").option("path", f"{root}/quarantine"),
        f"{root}/_checkpoints/quarantine",
    )


def read_ingested(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The appended canonical rows (only files the sink committed), in canonical column order."""
    return spark.read.parquet(f"{root}/postings").select(
        *[F.col("month").cast("string").alias("month") if c == "month" else F.col(c) for c in columns]
    )
