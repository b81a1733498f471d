"""The postings as a star schema, and a report with subtotals from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellenspark.operators.star import postings_with_subtotals, with_values, write_star
from stellenspark.plans.sql_parts import POSTINGS_CTE
from stellenspark.schema import DIMENSIONS
from stellenspark.session import run_folder
from stellenspark.sources.postings import raw_postings, with_posting_day

FILTERED = ("portal", "month", *DIMENSIONS)
REPORTED = ("month", "industry", "company_size")


def star_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema of all postings and report postings by month, industry and company size."""
    folder = run_folder(spark, "star")
    write_star(with_posting_day(raw_postings(spark, data_dir)), FILTERED, folder)
    counts = postings_with_subtotals(spark.read.parquet(f"{folder}/facts"), [f"{d}_key" for d in REPORTED])
    return with_values(spark, counts, REPORTED, folder).select(*REPORTED, "n_postings")


STAR_SCHEMA_REPORT_SQL = f"""
WITH {POSTINGS_CTE},
c AS (
  SELECT month, industry, company_size, grouping(month) AS gm, grouping(industry) AS gi, grouping(company_size) AS gs,
         (count(DISTINCT posting_id) + coalesce(max((posting_id IS NULL)::INT), 0))::BIGINT AS n_postings
  FROM p GROUP BY CUBE (month, industry, company_size)
)
SELECT month, industry, company_size, n_postings FROM c
WHERE (month IS NOT NULL OR gm = 1) AND (industry IS NOT NULL OR gi = 1) AND (company_size IS NOT NULL OR gs = 1)"""
