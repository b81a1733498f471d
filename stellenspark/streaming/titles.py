"""Streaming watchlist additions: submitted titles appended as submissions arrive.

A streaming aggregation keeps, per submitted title, its first submission number; this
state is bounded by the distinct titles submitted. Each batch rebuilds the list from the
stored watchlist and the non-blank titles seen so far and records it as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.functions.text import is_blank
from stellenspark.operators.watchlist import add_titles
from stellenspark.streaming import tables
from stellenspark.streaming.aggregates import Source


def run_titles_add(
    spark: SparkSession,
    candidates: Source,
    watchlist: DataFrame,
    root: str,
) -> DataFrame:
    """Append titles from a stream of (candidate_id, title, ...) submissions; returns the list."""
    firsts = (
        candidates.stream(spark)
        .where(~is_blank("title"))
        .groupBy("title")
        .agg(F.min("candidate_id").alias("seq"))
    )
    out = f"{root}/titles"

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.write_version(add_titles(watchlist, batch), out, batch_id)

    q = (
        firsts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    latest = tables.read_latest(spark, out)
    if latest is None:
        return add_titles(watchlist, spark.createDataFrame([], "title string, seq long"))
    return latest.select(F.col("pos").cast("int"), "title", "origin")
