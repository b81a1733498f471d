"""Exploration jobs: headline figures by month and portal, top-k reports, title coverage,
and approximate counts for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.operators.dedup import count_postings, keep_first
from stellenspark.operators.nationwide import expand_nationwide
from stellenspark.operators.overview import headline_figures
from stellenspark.operators.quality import top_k
from stellenspark.plans.sql_parts import EXPANDED_STATE_SQL, POSTINGS_CTE
from stellenspark.sources.postings import raw_postings, read_table, with_posting_day

# Relative standard deviation of the HyperLogLog++ sketches behind the estimates: about
# 1 %, so estimates stay well within 5 % of the exact value.
APPROX_RSD = 0.01


def _figures_by(rows: DataFrame, group: str) -> DataFrame:
    grouped = rows.where(F.col(group).isNotNull())
    first = keep_first(grouped, [group, "posting_id"], ["job_title", "company"])
    return headline_figures(first, [group])


def kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per posting month; a posting with rows in two months counts in both."""
    return _figures_by(with_posting_day(raw_postings(spark, data_dir)), "month")


def _figures_sql(source: str, group: str) -> str:
    return f"""f AS (
  SELECT * FROM {source} WHERE {group} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {group}, posting_id ORDER BY row_seq) = 1
)
SELECT {group}, count(*)::BIGINT AS n_postings, count(DISTINCT job_title)::BIGINT AS n_titles,
       count(DISTINCT company)::BIGINT AS n_companies
FROM f GROUP BY {group}"""


KPIS_BY_MONTH_SQL = f"WITH {POSTINGS_CTE}, " + _figures_sql("p", "month")


def kpis_by_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per job portal."""
    return _figures_by(raw_postings(spark, data_dir), "portal")


KPIS_BY_PORTAL_SQL = "WITH " + _figures_sql("job_postings_raw", "portal")


def top_companies_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job title, the ten companies with the most distinct postings."""
    rows = raw_postings(spark, data_dir).where(
        F.col("job_title").isNotNull() & F.col("company").isNotNull()
    )
    counts = count_postings(rows, ["job_title", "company"])
    return top_k(counts, ["job_title"], "company", 10)


TOP_COMPANIES_PER_TITLE_SQL = """
WITH c AS (
  SELECT job_title, company,
         count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END) AS n
  FROM job_postings_raw WHERE job_title IS NOT NULL AND company IS NOT NULL GROUP BY ALL
), r AS (
  SELECT job_title, (row_number() OVER (PARTITION BY job_title ORDER BY n DESC, company))::INT AS rank,
         company, n::BIGINT AS n_postings FROM c
)
SELECT * FROM r WHERE rank <= 10"""


def top_titles_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, the ten job titles with the most distinct postings.

    Rows are first reduced to distinct (state, title, posting), so a nationwide posting is
    copied to the 16 states once, not once per row.
    """
    rows = (
        raw_postings(spark, data_dir)
        .where(F.col("state").isNotNull() & F.col("job_title").isNotNull())
        .select("state", "job_title", "posting_id")
        .distinct()
    )
    counts = count_postings(expand_nationwide(rows), ["state", "job_title"])
    return top_k(counts, ["state"], "job_title", 10)


TOP_TITLES_PER_STATE_SQL = f"""
WITH e AS (SELECT {EXPANDED_STATE_SQL} AS state, job_title, posting_id FROM job_postings_raw
           WHERE state IS NOT NULL AND job_title IS NOT NULL),
c AS (SELECT state, job_title,
             count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END) AS n
      FROM e GROUP BY ALL),
r AS (SELECT state, (row_number() OVER (PARTITION BY state ORDER BY n DESC, job_title))::INT AS rank,
             job_title, n::BIGINT AS n_postings FROM c)
SELECT * FROM r WHERE rank <= 10"""


def watchlist_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist entry: matching rows, distinct postings, first and last posting day."""
    watch = read_table(spark, data_dir, "title_watchlist").select("ord", "title")
    titles = watch.select(F.col("title").alias("job_title")).distinct()
    rows = with_posting_day(raw_postings(spark, data_dir)).join(titles, "job_title", "left_semi")
    stats = rows.groupBy("job_title").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("posting_id") + F.max(F.col("posting_id").isNull().cast("int"))).alias(
            "n_postings"
        ),
        F.min("posted_on").alias("first_day"),
        F.max("posted_on").alias("last_day"),
    )
    return watch.join(stats, watch["title"] == stats["job_title"], "left").select(
        "ord",
        "title",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
        "first_day",
        "last_day",
    )


WATCHLIST_TITLE_COVERAGE_SQL = f"""
WITH {POSTINGS_CTE},
s AS (SELECT job_title, count(*) AS n_rows,
             count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END) AS n_postings,
             min(posted_on) AS first_day, max(posted_on) AS last_day
      FROM p GROUP BY job_title)
SELECT w.ord, w.title, coalesce(s.n_rows, 0)::BIGINT AS n_rows, coalesce(s.n_postings, 0)::BIGINT AS n_postings,
       s.first_day, s.last_day
FROM title_watchlist w LEFT JOIN s ON s.job_title = w.title"""


def approx_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated headline figures.

    The posting count is estimated straight from the rows; titles and companies are
    counted with mergeable sketches over each posting's first row, so no exact distinct
    aggregation over titles or companies is needed.
    """
    raw = raw_postings(spark, data_dir)
    postings = raw.agg(
        (
            F.approx_count_distinct("posting_id", APPROX_RSD)
            + F.max(F.col("posting_id").isNull().cast("int"))
        ).alias("n_postings_est")
    )
    first = keep_first(raw, ["posting_id"], ["job_title", "company"])
    distinct = first.agg(
        F.approx_count_distinct("job_title", APPROX_RSD).alias("n_titles_est"),
        F.approx_count_distinct("company", APPROX_RSD).alias("n_companies_est"),
    )
    # Two single-row results placed side by side.
    return postings.crossJoin(distinct).select(
        F.coalesce("n_postings_est", F.lit(0)).cast("long").alias("n_postings_est"),
        F.col("n_titles_est").cast("long"),
        F.col("n_companies_est").cast("long"),
    )


def approx_portal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily postings per portal: the first day of each (posting, portal) from one aggregate,
    counted per day and portal; the counts are exact, which the estimate allows."""
    rows = with_posting_day(raw_postings(spark, data_dir))
    first = keep_first(rows, ["posting_id", "portal"], ["posted_on"])
    return (
        first.where(F.col("posted_on").isNotNull() & F.col("portal").isNotNull())
        .groupBy("posted_on", "portal")
        .agg(F.count(F.lit(1)).alias("n_postings_est"))
    )


def approx_companies_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies per job title from one partial-then-final sketch aggregate."""
    return (
        raw_postings(spark, data_dir)
        .where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.approx_count_distinct("company", APPROX_RSD).cast("long").alias("n_companies_est"))
    )
