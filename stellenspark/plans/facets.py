"""Dropdown option jobs: per saved selection, the values each dropdown still offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.operators import requests as rq
from stellenspark.operators.facets import list_facet, list_facets, side_facet, side_facets
from stellenspark.plans.sql_parts import POSTINGS_CTE, SIZES_SQL, sql_list
from stellenspark.schema import GERMAN_MONTHS, HOME_COUNTRY, SIZES
from stellenspark.sources.postings import raw_postings, read_table, with_posting_day


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = with_posting_day(raw_postings(spark, data_dir))
    return rows, read_table(spark, data_dir, "dashboard_requests")


def facet_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portals still selectable under each selection's other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.PORTAL)


def facet_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """German states (rows in Germany only) still selectable under the other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.STATE)


def facet_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting months with German labels, in time order, under the other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.MONTH)


def facet_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industries still selectable under the other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.INDUSTRY)


def facet_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions still selectable under the other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.POSITION)


def facet_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known company sizes, in size order, still selectable under the other dropdowns."""
    return list_facet(*_inputs(spark, data_dir), rq.COMPANY_SIZE)


def facet_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side: companies selectable given the side's job title and all filters but position."""
    return side_facet(*_inputs(spark, data_dir), "company")


def facet_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side: job titles selectable given the side's company and all filters but position."""
    return side_facet(*_inputs(spark, data_dir), "job_title")


def request_facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dropdown options of every selection in one result, tagged by dropdown and side.

    One matcher serves both passes: one for all list dropdowns, one for both comparison dropdowns.
    """
    rows, requests = _inputs(spark, data_dir)
    matcher = rq.RequestMatcher(requests, rq.ALL_DIMS + tuple(rq.SIDE_DIMS.values()))
    lists = list_facets(rows, requests, matcher=matcher).select(
        "request_id", "facet", F.lit(None).cast("string").alias("side"), "value", "label", "sort_rank"
    )
    sides = side_facets(rows, requests, matcher=matcher).select(
        "request_id", "facet", "side", "value", "label", "sort_rank"
    )
    return lists.unionByName(sides)


# ---------------------------------------------------------------------------------------
# Reference SQL: each option list is the set of values of the rows passing the request's
# other dropdown filters (a brute-force join of requests and rows).

def _list_match(skip: str) -> str:
    conds = {
        "portal": "(r.portals IS NULL OR len(r.portals) = 0 OR (p.portal IS NOT NULL AND list_contains(r.portals, p.portal)))",
        "state": "(r.states IS NULL OR len(r.states) = 0 OR (p.state IS NOT NULL AND list_contains(r.states, p.state)))",
        "position": "(r.positions IS NULL OR len(r.positions) = 0 OR (p.job_position IS NOT NULL AND list_contains(r.positions, p.job_position)))",
        "company_size": "(r.company_sizes IS NULL OR len(r.company_sizes) = 0 OR (p.company_size IS NOT NULL AND list_contains(r.company_sizes, p.company_size)))",
        "industry": "(r.industries IS NULL OR len(r.industries) = 0 OR (p.industry IS NOT NULL AND list_contains(r.industries, p.industry)))",
        "month": "(r.months IS NULL OR len(r.months) = 0 OR (p.month IS NOT NULL AND list_contains(r.months, p.month)))",
    }
    return " AND ".join(v for k, v in conds.items() if k != skip)


def _list_facet_sql(skip: str, column: str, extra: str = "TRUE") -> str:
    return f"""WITH {POSTINGS_CTE},
o AS (SELECT DISTINCT r.request_id, p.{column} AS value
      FROM dashboard_requests r JOIN p ON {_list_match(skip)}
      WHERE p.{column} IS NOT NULL AND {extra})
SELECT request_id, value, value AS label,
       (row_number() OVER (PARTITION BY request_id ORDER BY value))::INT AS sort_rank
FROM o"""


FACET_PORTAL_SQL = _list_facet_sql("portal", "portal")
FACET_STATE_SQL = _list_facet_sql("state", "state", f"p.country = '{HOME_COUNTRY}'")
FACET_INDUSTRY_SQL = _list_facet_sql("industry", "industry")
FACET_POSITION_SQL = _list_facet_sql("position", "job_position")

FACET_MONTH_SQL = f"""WITH {POSTINGS_CTE},
o AS (SELECT DISTINCT r.request_id, p.month AS value
      FROM dashboard_requests r JOIN p ON {_list_match("month")} WHERE p.month IS NOT NULL)
SELECT request_id, value,
       {sql_list(GERMAN_MONTHS)}[month(strptime(value, '%Y-%m'))] || ' ' || substr(value, 1, 4) AS label,
       (row_number() OVER (PARTITION BY request_id ORDER BY value))::INT AS sort_rank
FROM o"""

FACET_COMPANY_SIZE_SQL = f"""WITH {POSTINGS_CTE},
o AS (SELECT DISTINCT r.request_id, p.company_size AS value
      FROM dashboard_requests r JOIN p ON {_list_match("company_size")}
      WHERE list_contains({SIZES_SQL}, p.company_size))
SELECT request_id, value, value AS label, list_position({SIZES_SQL}, value)::INT AS sort_rank FROM o"""

_COMPARISON_MATCH = _list_match("position") + """
    AND (r.work_time IS NULL OR r.work_time = '' OR p.work_time = r.work_time)
    AND (r.experience_required IS NULL OR p.experience_required = r.experience_required)
    AND (r.contract IS NULL OR r.contract = ''
         OR (r.contract = 'befristet' AND p.contract_type = 'befristet')
         OR (r.contract = 'unbefristet' AND p.contract_type = 'Feste Anstellung'))"""


def _side_facet_sql(value: str, other: str, left_sel: str, right_sel: str) -> str:
    return f"""WITH {POSTINGS_CTE},
m AS (SELECT r.request_id, r.{left_sel} AS left_sel, r.{right_sel} AS right_sel, p.{value} AS value, p.{other} AS other
      FROM dashboard_requests r JOIN p ON {_COMPARISON_MATCH} WHERE p.{value} IS NOT NULL),
o AS (
  SELECT DISTINCT request_id, 'left' AS side, value FROM m
  WHERE left_sel IS NULL OR left_sel = '' OR other = left_sel
  UNION
  SELECT DISTINCT request_id, 'right' AS side, value FROM m
  WHERE right_sel IS NULL OR right_sel = '' OR other = right_sel
)
SELECT request_id, side, value, value AS label,
       (row_number() OVER (PARTITION BY request_id, side ORDER BY value))::INT AS sort_rank
FROM o"""


FACET_COMPANY_SQL = _side_facet_sql("company", "job_title", "left_title", "right_title")
FACET_JOB_TITLE_SQL = _side_facet_sql("job_title", "company", "left_company", "right_company")


REQUEST_FACET_OPTIONS_SQL = " UNION ALL ".join(
    [
        f"SELECT request_id, '{name}' AS facet, NULL::VARCHAR AS side, value, label, sort_rank FROM ({sql})"
        for name, sql in (
            ("portal", FACET_PORTAL_SQL),
            ("state", FACET_STATE_SQL),
            ("month", FACET_MONTH_SQL),
            ("industry", FACET_INDUSTRY_SQL),
            ("position", FACET_POSITION_SQL),
            ("company_size", FACET_COMPANY_SIZE_SQL),
        )
    ]
    + [
        f"SELECT request_id, '{name}' AS facet, side, value, label, sort_rank FROM ({sql})"
        for name, sql in (("company", FACET_COMPANY_SQL), ("job_title", FACET_JOB_TITLE_SQL))
    ]
)


def dimension_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selectable value of every filter dimension over the whole table, in one scan.

    Each row yields one (facet, value) pair per dimension through `inline`; a single
    distinct aggregate then keeps each pair once.
    """
    rows = with_posting_day(raw_postings(spark, data_dir))
    pairs = {
        "portal": F.col("portal"),
        "state": F.when(F.col("country") == F.lit(HOME_COUNTRY), F.col("state")),
        "month": F.col("month"),
        "industry": F.col("industry"),
        "position": F.col("job_position"),
        "company_size": F.when(F.col("company_size").isin(list(SIZES)), F.col("company_size")),
        "company": F.col("company"),
        "job_title": F.col("job_title"),
        "contract_type": F.col("contract_type"),
        "experience_required": F.col("experience_required").cast("string"),
    }
    structs = F.array(
        *[F.struct(F.lit(k).alias("facet"), v.alias("value")) for k, v in pairs.items()]
    )
    return (
        rows.select(F.inline(structs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


DIMENSION_DOMAINS_SQL = f"""WITH {POSTINGS_CTE}
SELECT DISTINCT facet, value FROM (
  SELECT 'portal' AS facet, portal AS value FROM p
  UNION ALL SELECT 'state', state FROM p WHERE country = '{HOME_COUNTRY}'
  UNION ALL SELECT 'month', month FROM p
  UNION ALL SELECT 'industry', industry FROM p
  UNION ALL SELECT 'position', job_position FROM p
  UNION ALL SELECT 'company_size', company_size FROM p WHERE list_contains({SIZES_SQL}, company_size)
  UNION ALL SELECT 'company', company FROM p
  UNION ALL SELECT 'job_title', job_title FROM p
  UNION ALL SELECT 'contract_type', contract_type FROM p
  UNION ALL SELECT 'experience_required', experience_required::VARCHAR FROM p
) WHERE value IS NOT NULL"""
