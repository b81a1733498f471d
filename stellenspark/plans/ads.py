"""Structured postings from the text of advertisements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.operators.phrases import stated_values
from stellenspark.schema import BENEFITS
from stellenspark.session import run_folder
from stellenspark.sources.postings import read_table

STATED = ("state", "contract_type", "work_time", "experience_required", "job_position", "company_size", "industry")


def structured_ads(ads: DataFrame, phrases: DataFrame) -> DataFrame:
    """`ads` with the dimensions and benefit flags that their texts state instead of the text.

    A benefit that a text doesn't mention is not offered; a dimension that it doesn't mention is
    null. Without a text nothing is known, so all are null.
    """
    stated = stated_values(ads, phrases, "ad_id", "ad_text", [*STATED, *BENEFITS])
    flags = [F.when(F.col("ad_text").isNotNull(), F.coalesce(F.col(b).cast("int"), F.lit(0))).alias(b) for b in BENEFITS]
    columns = [F.col(c).cast("int") if c == "experience_required" else F.col(c) for c in STATED]
    return ads.join(stated, "ad_id", "left").select("ad_id", "portal", "job_title", "company", *columns, *flags)


def benefit_extraction_from_ad_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the structured table of all advertisements and return it."""
    written = run_folder(spark, "ads")
    structured_ads(read_table(spark, data_dir, "job_ads"), read_table(spark, data_dir, "ad_phrases")).write.parquet(written)
    return spark.read.parquet(written)


_WORDS_SQL = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{Nd}}]+')"

BENEFIT_EXTRACTION_FROM_AD_TEXT_SQL = f"""
WITH q AS (
  SELECT *, array_to_string({_WORDS_SQL.format("phrase")}, ' ') AS seq, len({_WORDS_SQL.format("phrase")}) AS n
  FROM ad_phrases
),
a AS (SELECT ad_id, {_WORDS_SQL.format("ad_text")} AS w FROM job_ads),
g AS (
  SELECT ad_id, n, i, array_to_string(w[i:i + n - 1], ' ') AS seq
  FROM (SELECT a.*, l.n, unnest(range(1, len(w) - l.n + 2)) AS i FROM a, (SELECT DISTINCT n FROM q WHERE n > 0) l)
),
h AS (
  SELECT ad_id, field, value FROM g JOIN q USING (n, seq)
  QUALIFY row_number() OVER (PARTITION BY ad_id, field ORDER BY i, n DESC, phrase_id) = 1
),
v AS (SELECT ad_id, map_from_entries(list((field, value))) AS m FROM h GROUP BY ad_id)
SELECT ad_id, portal, job_title, company,
       {", ".join(f"m['{c}']" + ("::INT" if c == "experience_required" else "") + f" AS {c}" for c in STATED)},
       {", ".join(f"CASE WHEN ad_text IS NOT NULL THEN coalesce(m['{b}']::INT, 0) END AS {b}" for b in BENEFITS)}
FROM job_ads LEFT JOIN v USING (ad_id)"""
