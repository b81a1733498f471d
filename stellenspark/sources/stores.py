"""Versioned stores for the job-title list and the published documents.

Each write adds a new version, and readers take the newest complete one. A title list is a
single file, which appears whole or not at all. A document store can have many files, so a
version counts only once it is recorded in the store's commit log, after the write. Old
versions are kept; nothing is deleted.
"""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.operators.ordering import positions

TITLES_SCHEMA = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("title", T.StringType())])

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("job_titles", T.ArrayType(T.StringType())),
        T.StructField("count", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def _new_version() -> int:
    # Microseconds since the epoch: later writes get higher versions.
    return time.time_ns() // 1000


def _latest(df: DataFrame) -> DataFrame:
    newest = df.agg(F.max("version").alias("version"))
    return df.join(newest, "version", "left_semi")


def titles_json(titles: DataFrame) -> DataFrame:
    """One row, `value`: the titles in `ord` order as one JSON array of strings.

    Text is written as is: untrimmed, case kept, non-ASCII characters unescaped.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col("ord").alias("o"), F.col("title").alias("t"))))
    return titles.agg(
        F.to_json(F.coalesce(F.transform(ordered, lambda x: x["t"]), F.array().cast("array<string>"))).alias("value")
    )


def save_titles(titles: DataFrame, root: str) -> int:
    """Write the list (ord, title) as one UTF-8 JSON array file in a new version; returns it."""
    version = _new_version()
    (
        titles_json(titles)
        .withColumn("version", F.lit(version))
        .coalesce(1)
        .write.mode("append")
        .partitionBy("version")
        .text(root)
    )
    return version


def load_titles(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored list as (pos, title); empty when the store is missing or unreadable."""
    empty = spark.createDataFrame([], TITLES_SCHEMA)
    try:
        files = spark.read.text(root, wholetext=True)
    except AnalysisException:
        return empty
    if "version" not in files.columns:
        return empty
    latest = _latest(files)
    parsed = latest.select(F.from_json("value", T.ArrayType(T.StringType())).alias("titles"))
    return parsed.select(F.posexplode("titles").alias("pos", "title")).select(
        F.col("pos").cast("int"), "title"
    )


def load_title_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored (ord, title) table as (pos, title) in `ord` order; empty when missing or unreadable."""
    empty = spark.createDataFrame([], TITLES_SCHEMA)
    try:
        table = spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError):
        # Missing, or not readable as a table (its footer cannot be read).
        return empty
    if not {"ord", "title"} <= set(table.columns):
        return empty
    return positions(table.select("ord", "title"), ["ord"]).select("pos", "title")


def write_documents(documents: DataFrame, root: str) -> int:
    """Write all documents as a new version of the document store, then record it; returns the version."""
    version = _new_version()
    documents.select(*DOCUMENT_SCHEMA.fieldNames()).write.parquet(f"{root}/versions/{version}")
    commit = documents.sparkSession.createDataFrame([(version,)], "version long")
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return version


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The newest recorded version of the document store."""
    version = spark.read.parquet(f"{root}/commits").agg(F.max("version")).first()[0]
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{root}/versions/{version}")


def upsert_document(documents: DataFrame, titles: DataFrame, key: str) -> DataFrame:
    """Documents with `key` set to the titles in `ord` order and their count.

    The document is inserted when absent and replaced when present; every other document is
    kept unchanged. Its updated_at is the time of the write.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col("ord").alias("o"), F.col("title").alias("t"))))
    doc = titles.agg(
        F.coalesce(F.transform(ordered, lambda x: x["t"]), F.array().cast("array<string>")).alias("job_titles")
    ).select(
        F.lit(key).alias("_id"),
        "job_titles",
        F.size("job_titles").cast("int").alias("count"),
        F.current_timestamp().alias("updated_at"),
    )
    others = documents.where(F.col("_id") != F.lit(key)).select(*DOCUMENT_SCHEMA.fieldNames())
    return others.unionByName(doc)
