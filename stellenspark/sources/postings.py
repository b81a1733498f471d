"""Read the postings tables with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.functions.dates import month_key, posting_day
from stellenspark.schema import BENEFITS, RAW_DIMENSION_FIELDS


class MissingColumnError(ValueError):
    """A required column is absent from a source table."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_schema_for(stored: T.StructType, benefits: Sequence[str] = BENEFITS) -> T.StructType:
    """The declared raw schema restricted to the benefit columns the stored data has.

    Raises MissingColumnError when a dimension column is missing: silently reading it as
    null would make every filter on it drop all rows.
    """
    names = set(stored.fieldNames())
    missing = [f.name for f in RAW_DIMENSION_FIELDS if f.name not in names]
    if missing:
        raise MissingColumnError(f"raw postings lack columns: {', '.join(missing)}")
    fields = list(RAW_DIMENSION_FIELDS) + [
        T.StructField(b, T.IntegerType()) for b in benefits if b in names
    ]
    return T.StructType(fields)


def read_raw_postings(
    spark: SparkSession, path: str, benefits: Sequence[str] = BENEFITS
) -> DataFrame:
    """Raw postings under the declared schema; only the stored file footers are inspected."""
    stored = spark.read.parquet(path).schema
    return spark.read.schema(raw_schema_for(stored, benefits)).parquet(path)


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw postings table of a data folder."""
    return read_raw_postings(spark, table_path(data_dir, "job_postings_raw"))


def with_posting_day(raw: DataFrame, text: str = "posted_date") -> DataFrame:
    """Add posted_on (the parsed day, null when not a valid date) and month (yyyy-MM)."""
    return raw.withColumn("posted_on", posting_day(text)).withColumn(
        "month", month_key("posted_on")
    )


def benefit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benefit catalogue: benefit column name, label, category, catalogue position."""
    return read_table(spark, data_dir, "benefit_catalog").select(
        "benefit", "label", "category", F.col("catalog_ord").cast("int").alias("catalog_ord")
    )
