"""Load monitoring jobs over the raw postings: dates, validation, repeated and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellenspark.functions.dates import date_status, month_key, posting_day
from stellenspark.operators import quality as q
from stellenspark.operators.gaps import feed_gaps
from stellenspark.operators.overview import portal_trend
from stellenspark.plans.sql_parts import POSTING_DAY_SQL, POSTINGS_CTE, SIZES_SQL, STATES_SQL
from stellenspark.schema import BENEFITS, RAW_SCHEMA
from stellenspark.sources.postings import raw_postings, with_posting_day


def parse_posting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw row's date text, the parsed day and month, and ok / missing / invalid."""
    raw = raw_postings(spark, data_dir)
    return raw.select(
        "row_seq",
        "posted_date",
        posting_day("posted_date").alias("posted_on"),
        month_key(posting_day("posted_date")).alias("month"),
        date_status("posted_date").alias("date_status"),
    )


PARSE_POSTING_DATES_SQL = f"""
SELECT row_seq, posted_date, {POSTING_DAY_SQL} AS posted_on,
       strftime({POSTING_DAY_SQL}, '%Y-%m') AS month,
       CASE WHEN posted_date IS NULL OR posted_date = '' THEN 'missing'
            WHEN {POSTING_DAY_SQL} IS NOT NULL THEN 'ok' ELSE 'invalid' END AS date_status
FROM job_postings_raw"""


def postings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each of eight validation checks, with the table's row count."""
    return q.quality_report(raw_postings(spark, data_dir))


_ALL_FLAGS_NULL = " AND ".join(f"{b} IS NULL" for b in BENEFITS)

POSTINGS_QUALITY_REPORT_SQL = f"""
WITH c AS (
  SELECT count(*) AS n_total,
    count(*) FILTER (WHERE posting_id IS NULL) AS null_posting_id,
    count(*) FILTER (WHERE posted_date IS NULL OR posted_date = '') AS missing_date,
    count(*) FILTER (WHERE posted_date <> '' AND ({POSTING_DAY_SQL}) IS NULL) AS invalid_date,
    count(*) FILTER (WHERE state IS NOT NULL AND NOT list_contains({STATES_SQL} || ['bundesweit'], state)) AS unknown_state,
    count(*) FILTER (WHERE state IS NULL) AS null_state,
    count(*) FILTER (WHERE company_size IS NOT NULL AND NOT list_contains({SIZES_SQL}, company_size)) AS unknown_company_size,
    count(*) FILTER (WHERE job_title IS NULL) AS null_job_title,
    count(*) FILTER (WHERE {_ALL_FLAGS_NULL}) AS no_flags
  FROM job_postings_raw
)
SELECT "check", n_rows::BIGINT AS n_rows, n_total::BIGINT AS n_total FROM c
UNPIVOT (n_rows FOR "check" IN (null_posting_id, missing_date, invalid_date, unknown_state,
                                null_state, unknown_company_size, null_job_title, no_flags))"""


def duplicate_posting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column but the load order number."""
    return q.repeated_rows(raw_postings(spark, data_dir))


def _all_but_row_seq() -> str:
    return ", ".join(f for f in RAW_SCHEMA.fieldNames() if f != "row_seq")


DUPLICATE_POSTING_ROWS_SQL = f"""
WITH g AS (
  SELECT row_seq, min(row_seq) OVER w AS first_row_seq, count(*) OVER w AS n_copies
  FROM job_postings_raw WINDOW w AS (PARTITION BY {_all_but_row_seq()})
)
SELECT row_seq, first_row_seq, n_copies::BIGINT AS n_copies FROM g WHERE row_seq <> first_row_seq"""


def late_posting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose posting day is more than 7 days before the latest day loaded before them."""
    return q.late_rows(with_posting_day(raw_postings(spark, data_dir)))


LATE_POSTING_ROWS_SQL = f"""
WITH {POSTINGS_CTE},
h AS (SELECT row_seq, posted_on,
             max(posted_on) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
      FROM p)
SELECT row_seq, posted_on, high_water, (high_water - posted_on)::INT AS days_late
FROM h WHERE posted_on IS NOT NULL AND high_water - posted_on > 7"""


def company_size_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies stating different company sizes, for cleaning the size dimension."""
    return q.size_conflicts(raw_postings(spark, data_dir))


COMPANY_SIZE_CONFLICTS_SQL = """
SELECT company, list_sort(list(DISTINCT company_size)) AS sizes,
       count(DISTINCT company_size)::INT AS n_sizes, count(*)::BIGINT AS n_rows
FROM job_postings_raw WHERE company IS NOT NULL AND company_size IS NOT NULL
GROUP BY company HAVING count(DISTINCT company_size) >= 2"""


def portal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per combination of job portals they appear on."""
    return q.portal_combinations(raw_postings(spark, data_dir))


PORTAL_OVERLAP_SQL = """
WITH s AS (SELECT posting_id, list_sort(list(DISTINCT portal)) AS ps FROM job_postings_raw
           WHERE posting_id IS NOT NULL AND portal IS NOT NULL GROUP BY posting_id)
SELECT array_to_string(ps, '|') AS portals, len(ps)::INT AS n_portals, count(*)::BIGINT AS n_postings
FROM s GROUP BY ALL"""


def portal_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a portal delivered less than half of what is usual for the weekday."""
    return feed_gaps(portal_trend(with_posting_day(raw_postings(spark, data_dir))))


PORTAL_FEED_GAPS_SQL = f"""
WITH {POSTINGS_CTE},
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY posting_id, portal ORDER BY row_seq) = 1),
t AS (SELECT posted_on, portal, count(*) AS n FROM f WHERE posted_on IS NOT NULL AND portal IS NOT NULL GROUP BY ALL),
b AS (SELECT portal, min(posted_on) AS first, (SELECT max(posted_on) FROM t) AS last FROM t GROUP BY portal),
d AS (SELECT portal, first, unnest(range(first, last + 1, INTERVAL 1 DAY))::DATE AS posted_on FROM b),
n AS (SELECT d.*, coalesce(n, 0) AS n FROM d LEFT JOIN t USING (portal, posted_on)),
u AS (
  SELECT a.portal, a.posted_on, a.n, median(b.n) AS usual
  FROM n a JOIN n b ON a.portal = b.portal AND a.posted_on - b.posted_on IN (7, 14, 21, 28)
  WHERE a.posted_on - a.first >= 28 GROUP BY ALL
)
SELECT portal, posted_on, n::BIGINT AS n_postings, usual::DOUBLE AS usual FROM u WHERE n < usual / 2"""
