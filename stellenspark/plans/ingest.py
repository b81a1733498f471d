"""Ingest: raw postings to the canonical, month-partitioned postings table.

The raw table is read under a declared schema (a missing dimension column fails the job;
absent benefit columns are simply left out). Dates are parsed; a row whose date text is
present but not a valid day.month.year date is quarantined with a reason instead of being
loaded. Nothing is trimmed, re-cased or deduplicated: the canonical table keeps every row
and its row_seq.

Each run writes a complete new snapshot folder and only then records it in the commit
log; readers follow the newest committed snapshot. A failed or stopped run leaves an
unreferenced folder and the previous snapshot in place, and a rerun writes the same rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.functions.dates import date_status, month_key, posting_day
from stellenspark.operators.benefits import present_benefits
from stellenspark.plans.sql_parts import POSTINGS_CTE
from stellenspark.schema import BENEFITS, RAW_DIMENSION_FIELDS
from stellenspark.session import run_folder
from stellenspark.sources.postings import read_raw_postings, table_path

QUARANTINE_SCHEMA = "row_seq bigint, posted_date string, reason string"


def canonical_columns(raw: DataFrame) -> list:
    """Canonical column expressions: posted_date replaced by posted_on and month."""
    day = posting_day("posted_date")
    dims = [f.name for f in RAW_DIMENSION_FIELDS if f.name not in ("row_seq", "posting_id", "portal", "posted_date")]
    return [
        "row_seq",
        "posting_id",
        "portal",
        day.alias("posted_on"),
        month_key(day).alias("month"),
        *dims,
        *present_benefits(raw),
    ]


def conform(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(canonical rows, quarantined rows) from raw rows."""
    status = date_status("posted_date")
    kept = raw.where(status != "invalid").select(*canonical_columns(raw))
    quarantined = raw.where(status == "invalid").select(
        "row_seq", "posted_date", F.lit("invalid_date").alias("reason")
    )
    return kept, quarantined


def canonical_schema(raw: DataFrame) -> T.StructType:
    fields = [
        T.StructField("row_seq", T.LongType()),
        T.StructField("posting_id", T.StringType()),
        T.StructField("portal", T.StringType()),
        T.StructField("posted_on", T.DateType()),
        T.StructField("month", T.StringType()),
    ]
    fields += [f for f in RAW_DIMENSION_FIELDS if f.name not in ("row_seq", "posting_id", "portal", "posted_date")]
    fields += [T.StructField(b, T.IntegerType()) for b in BENEFITS if b in raw.columns]
    return T.StructType(fields)


def ingest(spark: SparkSession, raw_path: str, root: str) -> str:
    """Load raw postings into a new canonical snapshot under `root`; returns its folder."""
    raw = read_raw_postings(spark, raw_path)
    kept, quarantined = conform(raw)
    version = time.time_ns() // 1000
    snapshot = f"{root}/snapshots/v={version}"
    # Rows of a month meet in few tasks, so it gets few files. About 65,000 consecutive rows
    # stay together, so that no task gets the whole of a large month.
    gathered = kept.withColumn("__block", F.shiftright("row_seq", 16)).hint("rebalance", "month", "__block").drop("__block")
    gathered.write.mode("errorifexists").partitionBy("month").parquet(f"{snapshot}/postings")
    # The second read needs two columns only.
    quarantined.write.mode("errorifexists").parquet(f"{snapshot}/quarantine")
    # The snapshot is complete: record it. Readers only follow recorded snapshots.
    commit = spark.createDataFrame(
        [(version, snapshot, ",".join(present_benefits(raw)))],
        "version long, snapshot string, benefits string",
    )
    commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")
    return snapshot


def current_snapshot(spark: SparkSession, root: str) -> tuple[str, list[str]]:
    """Folder and benefit columns of the newest committed snapshot under `root`."""
    row = spark.read.parquet(f"{root}/commits").orderBy(F.desc("version")).select("snapshot", "benefits").first()
    if row is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return row.snapshot, [b for b in row.benefits.split(",") if b]


def read_postings(spark: SparkSession, root: str) -> DataFrame:
    """The canonical postings of the newest committed snapshot, columns in canonical order.

    Filters on `month` prune partitions; the schema is declared so partition values are
    read as text.
    """
    snapshot, benefits = current_snapshot(spark, root)
    dims = [f for f in RAW_DIMENSION_FIELDS if f.name not in ("row_seq", "posting_id", "portal", "posted_date")]
    schema = T.StructType(
        [
            T.StructField("row_seq", T.LongType()),
            T.StructField("posting_id", T.StringType()),
            T.StructField("portal", T.StringType()),
            T.StructField("posted_on", T.DateType()),
            *dims,
            *[T.StructField(b, T.IntegerType()) for b in benefits],
            T.StructField("month", T.StringType()),
        ]
    )
    df = spark.read.schema(schema).parquet(f"{snapshot}/postings")
    order = ["row_seq", "posting_id", "portal", "posted_on", "month"] + [f.name for f in dims] + benefits
    return df.select(*order)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of the newest committed snapshot: row_seq, posted_date, reason."""
    snapshot, _ = current_snapshot(spark, root)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{snapshot}/quarantine")


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw postings into a new table folder and return the canonical rows."""
    root = run_folder(spark, "postings")
    ingest(spark, table_path(data_dir, "job_postings_raw"), root)
    return read_postings(spark, root)


INGEST_POSTINGS_SQL = f"""
WITH {POSTINGS_CTE}
SELECT row_seq, posting_id, portal, posted_on, month, country, state, contract_type, work_time,
       experience_required, job_position, company, company_size, industry, job_title,
       {", ".join(BENEFITS)}
FROM p WHERE posted_date IS NULL OR posted_date = '' OR posted_on IS NOT NULL"""
