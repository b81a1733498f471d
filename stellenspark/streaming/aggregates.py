"""Dashboard figures kept current while raw postings arrive as a stream.

Every job reads the raw postings as a file stream, updates its figures in each micro-batch
and can be stopped and restarted from its checkpoint at any point: the final figures equal
the batch job's over all rows that arrived, whatever the batching.

* State counts need no deduplication: a streaming aggregation counts rows per stored state
  value, and each batch spreads the (few) counts over the 16 states.
* Headline figures, the portal trend and benefit shares count first rows. The first-row
  operator emits signed changes, and each batch folds them into small result tables
  whose size depends on the dimension values (titles, companies, days x portals), not on
  the number of postings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.functions.dates import posting_day
from stellenspark.operators.benefits import offered_mask, shares_from_sums
from stellenspark.operators.nationwide import counts_by_expanded_state
from stellenspark.schema import BENEFITS
from stellenspark.sources.postings import raw_schema_for
from stellenspark.streaming import tables
from stellenspark.streaming.first_rows import first_row_changes


class Source:
    """A folder whose Parquet files arrive over time, optionally only files matching `files`."""

    def __init__(self, folder: str, files: str | None = None, max_files_per_trigger: int | None = None):
        self.folder, self.files, self.max_files_per_trigger = folder, files, max_files_per_trigger

    def _options(self, reader):
        if self.files:
            reader = reader.option("pathGlobFilter", self.files)
        return reader

    def schema(self, spark: SparkSession):
        return self._options(spark.read).parquet(self.folder).schema

    def stream(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = self._options(spark.readStream.schema(schema or self.schema(spark)))
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def raw_stream(spark: SparkSession, source: Source) -> DataFrame:
    """Raw postings arriving in `source`, read as a stream under the declared schema."""
    return source.stream(spark, raw_schema_for(source.schema(spark)))


def _run(query_writer, checkpoint: str) -> None:
    """Process everything available, then stop; a rerun resumes from the checkpoint."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _add_counts(previous: DataFrame | None, delta: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """previous + delta, summed per key; rows whose counts all fall to zero are dropped."""
    both = delta if previous is None else previous.select(*keys, *values).unionByName(delta.select(*keys, *values))
    summed = both.groupBy(*keys).agg(*[F.sum(v).cast("long").alias(v) for v in values])
    return summed.where(reduce(lambda a, b: a | b, [F.col(v) != 0 for v in values]))


# --- state counts ----------------------------------------------------------------------

def run_state_counts(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """Keep rows per state current; returns the result after all available rows."""
    counts = raw_stream(spark, source).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    out = f"{root}/state_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.write_version(counts_by_expanded_state(batch), out, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{root}/_checkpoint")
    return read_state_counts(spark, root)


def read_state_counts(spark: SparkSession, root: str) -> DataFrame:
    latest = tables.read_latest(spark, f"{root}/state_counts")
    if latest is None:
        return spark.createDataFrame([], "state string, n_rows long")
    return latest.select("state", F.col("n_rows").cast("long"))


# --- headline figures ------------------------------------------------------------------

def run_kpis(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """Keep distinct postings, titles and companies current; returns the final figures."""
    changes = first_row_changes(
        raw_stream(spark, source), ["posting_id"], ["job_title", "company"]
    )
    out = f"{root}/kpis"

    def fold(batch: DataFrame, batch_id: int) -> None:
        counted = F.array(
            F.struct(F.lit("posting").alias("kind"), F.lit("all").alias("value")),
            F.struct(F.lit("title").alias("kind"), F.col("job_title").alias("value")),
            F.struct(F.lit("company").alias("kind"), F.col("company").alias("value")),
        )
        delta = (
            batch.select("sign", F.inline(counted))
            .where(F.col("value").isNotNull())
            .groupBy("kind", "value")
            .agg(F.sum("sign").cast("long").alias("n"))
        )
        prev = tables.read_latest(spark, out, before=batch_id)
        tables.write_version(_add_counts(prev, delta, ["kind", "value"], ["n"]), out, batch_id)

    _run(changes.writeStream.outputMode("append").foreachBatch(fold), f"{root}/_checkpoint")
    return read_kpis(spark, root)


def read_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures as of one batch: all three come from the same version of one table."""
    counts = tables.read_latest(spark, f"{root}/kpis")
    if counts is None:
        counts = spark.createDataFrame([], "kind string, value string, n long")

    def distinct(kind: str):
        return F.count(F.when((F.col("kind") == kind) & (F.col("n") > 0), 1))

    postings = F.coalesce(F.sum(F.when(F.col("kind") == "posting", F.col("n"))), F.lit(0)).cast("long")
    return counts.agg(postings.alias("n_postings"), distinct("title").alias("n_titles"), distinct("company").alias("n_companies"))


# --- portal trend ----------------------------------------------------------------------

def run_portal_trend(spark: SparkSession, source: Source, root: str) -> DataFrame:
    """Keep daily postings per portal current; returns the final trend."""
    stream = raw_stream(spark, source).withColumn("posted_on", posting_day("posted_date"))
    changes = first_row_changes(stream, ["posting_id", "portal"], ["posted_on"])
    out = f"{root}/portal_trend"

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = (
            batch.where(F.col("posted_on").isNotNull() & F.col("portal").isNotNull())
            .groupBy("posted_on", "portal")
            .agg(F.sum("sign").cast("long").alias("n_postings"))
        )
        prev = tables.read_latest(spark, out, before=batch_id)
        tables.write_version(_add_counts(prev, delta, ["posted_on", "portal"], ["n_postings"]), out, batch_id)

    _run(changes.writeStream.outputMode("append").foreachBatch(fold), f"{root}/_checkpoint")
    latest = tables.read_latest(spark, out)
    if latest is None:
        return spark.createDataFrame([], "posted_on date, portal string, n_postings long")
    return latest.select("posted_on", "portal", "n_postings")


# --- benefit shares --------------------------------------------------------------------

def run_benefit_shares(
    spark: SparkSession, source: Source, catalog: DataFrame, root: str
) -> DataFrame:
    """Keep benefit shares over all postings current; returns the final shares."""
    stream = raw_stream(spark, source)
    benefits = [b for b in BENEFITS if b in stream.columns]
    changes = first_row_changes(
        stream.withColumn("mask", offered_mask(benefits)), ["posting_id"], ["mask"]
    )
    out = f"{root}/benefit_sums"

    def fold(batch: DataFrame, batch_id: int) -> None:
        sums = batch.agg(
            F.coalesce(F.sum("sign"), F.lit(0)).cast("long").alias("n_postings"),
            *[
                F.coalesce(
                    F.sum(F.col("sign") * F.col("mask").bitwiseAND(F.lit(1 << i)).cast("boolean").cast("long")),
                    F.lit(0),
                ).cast("long").alias(b)
                for i, b in enumerate(benefits)
            ],
        ).withColumn("k", F.lit(1))
        prev = tables.read_latest(spark, out, before=batch_id)
        both = sums if prev is None else prev.unionByName(sums)
        total = both.groupBy("k").agg(*[F.sum(c).cast("long").alias(c) for c in ["n_postings", *benefits]])
        tables.write_version(total, out, batch_id)

    _run(changes.writeStream.outputMode("append").foreachBatch(fold), f"{root}/_checkpoint")
    sums = tables.read_latest(spark, out)
    if sums is None:
        sums = spark.createDataFrame([], T.StructType([T.StructField(c, T.LongType()) for c in ["n_postings", *benefits]]))
    return shares_from_sums(sums.drop("k"), [], catalog, benefits)
