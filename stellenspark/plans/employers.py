"""Employers compared by the benefits they offer: with their market, and before a merger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.functions.shares import round2_even, share_pct
from stellenspark.operators.benefits import first_offered, offered_mask, offering_counts, present_benefits
from stellenspark.plans.sql_parts import share_pct_sql
from stellenspark.schema import BENEFITS
from stellenspark.sources.postings import benefit_catalog, raw_postings


def catalogued(spark: SparkSession, data_dir: str, rows: DataFrame) -> list[str]:
    """The benefit columns of `rows` that the catalogue lists: one short value per benefit."""
    listed = {r.benefit for r in benefit_catalog(spark, data_dir).where(F.col("benefit").isin(list(BENEFITS))).collect()}
    return [b for b in present_benefits(rows) if b in listed]


def counts_per_group(rows: DataFrame, keys: list[str], benefits: list[str]) -> DataFrame:
    """Per `keys`, n_postings and for each benefit how many of them offer it, on first rows per posting."""
    flagged = rows.select("row_seq", "posting_id", *keys, offered_mask(benefits).alias("offered"))
    return offering_counts(first_offered(flagged, [*keys, "posting_id"]), keys, benefits)


def market_benchmark(counts: DataFrame, benefits: list[str]) -> DataFrame:
    """Each employer's benefit shares beside those of all others in its industry.

    `counts` has one row per industry and company. The others' figures are the industry's totals
    minus the company's own, so no company is compared with its competitors one by one.
    """
    totals = counts.groupBy("industry").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n_postings", *benefits)])
    both = counts.join(totals, "industry")
    figures = [F.struct(F.lit(b).alias("benefit"), F.col(b).alias("own"), (F.col(f"all_{b}") - F.col(b)).alias("others")) for b in benefits]
    market = (F.col("all_n_postings") - F.col("n_postings")).alias("market_postings")
    rows = both.select("industry", "company", "n_postings", market, F.inline(F.array(*figures)))
    rows = rows.withColumn("share_pct", share_pct("own", "n_postings")).withColumn("market_share_pct", share_pct("others", "market_postings"))
    gap = round2_even(F.col("share_pct") - F.col("market_share_pct")).alias("gap_pct")
    return rows.select("industry", "company", "benefit", "n_postings", "share_pct", "market_postings", "market_share_pct", gap)


def employer_market_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each employer offers more or less than the rest of its industry."""
    rows = raw_postings(spark, data_dir).where("industry is not null and company is not null")
    benefits = catalogued(spark, data_dir, rows)
    return market_benchmark(counts_per_group(rows, ["industry", "company"], benefits), benefits)


_FLAGS = ", ".join(BENEFITS)
_SUMS = ", ".join(f"sum(coalesce(({b} = 1)::INT, 0)) AS {b}" for b in BENEFITS)

EMPLOYER_MARKET_BENCHMARK_SQL = f"""
WITH f AS (
  SELECT * FROM job_postings_raw WHERE industry IS NOT NULL AND company IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY industry, company, posting_id ORDER BY row_seq) = 1
),
s AS (SELECT industry, company, count(*) AS n, {_SUMS} FROM f GROUP BY industry, company),
l AS (UNPIVOT s ON {_FLAGS} INTO NAME benefit VALUE k),
m AS (SELECT a.industry, a.company, a.benefit, a.n, a.k, coalesce(sum(b.n), 0) AS mn, sum(b.k) AS mk
      FROM l a LEFT JOIN l b ON a.industry = b.industry AND a.benefit = b.benefit AND a.company != b.company
      GROUP BY ALL),
r AS (SELECT *, {share_pct_sql('k', 'n')} AS own, {share_pct_sql('mk', 'nullif(mn, 0)')} AS market FROM m)
SELECT industry, company, benefit, n::BIGINT AS n_postings, own AS share_pct, mn::BIGINT AS market_postings,
       market AS market_share_pct, round_even((own - market) * 100, 0) / 100 AS gap_pct
FROM r JOIN benefit_catalog USING (benefit)"""

BUYER = "Quellbrunn Personaldienste GmbH"


def merger_comparison(counts: DataFrame, buyer: str, benefits: list[str]) -> DataFrame:
    """For every company that shares job titles with the buyer, both sides' benefit shares on them.

    `counts` has one row per company and job title. The buyer's rate for a title counts as often as
    the target has postings of it, so a different mix of titles makes no difference.
    """
    rates = [(F.col(b) / F.col("n_postings")).alias(f"rate_{b}") for b in benefits]
    own = counts.where(F.col("company") == buyer).select("job_title", *rates)
    shared = counts.where(F.col("company") != buyer).join(own, "job_title")
    sums = [F.sum(b).alias(b) for b in benefits] + [F.sum(F.col(f"rate_{b}") * F.col("n_postings")).alias(f"rate_{b}") for b in benefits]
    per_target = shared.groupBy("company").agg(F.count("*").alias("n_titles"), F.sum("n_postings").alias("postings"), *sums)
    figures = [
        F.struct(
            F.lit(b).alias("benefit"),
            (F.col(b) / F.col("postings") * 100).alias("target_pct"),
            (F.col(f"rate_{b}") / F.col("postings") * 100).alias("buyer_pct"),
        )
        for b in benefits
    ]
    rows = per_target.select("company", "n_titles", F.col("postings").alias("n_postings"), F.inline(F.array(*figures)))
    return rows.select("company", "benefit", "n_titles", "n_postings", "target_pct", "buyer_pct")


def merger_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a staffing company and each possible target offer on the job titles that both advertise."""
    rows = raw_postings(spark, data_dir).where("company is not null and job_title is not null")
    benefits = catalogued(spark, data_dir, rows)
    return merger_comparison(counts_per_group(rows, ["company", "job_title"], benefits), BUYER, benefits)


MERGER_HARMONIZATION_SQL = f"""
WITH f AS (
  SELECT * FROM job_postings_raw WHERE company IS NOT NULL AND job_title IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, job_title, posting_id ORDER BY row_seq) = 1
),
s AS (SELECT company, job_title, count(*) AS n, {_SUMS} FROM f GROUP BY company, job_title),
l AS (UNPIVOT s ON {_FLAGS} INTO NAME benefit VALUE k)
SELECT t.company, t.benefit, count(*)::BIGINT AS n_titles, sum(t.n)::BIGINT AS n_postings,
       sum(t.k) / sum(t.n) * 100 AS target_pct, sum(t.n * (b.k / b.n)) / sum(t.n) * 100 AS buyer_pct
FROM l t JOIN l b ON b.company = '{BUYER}' AND t.company != b.company AND t.job_title = b.job_title AND t.benefit = b.benefit
JOIN benefit_catalog c ON c.benefit = t.benefit
GROUP BY t.company, t.benefit"""
