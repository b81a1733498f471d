"""Dashboard jobs evaluated for every saved filter selection at once.

Each job reads the raw postings and the saved selections (`dashboard_requests`), matches
rows to selections with the per-dimension request index, and computes the dashboard figure
for every selection in one distributed pass. Deduplication happens after filtering and per
selection, because which row of a posting comes first depends on the filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellenspark.functions.shares import round2_even
from stellenspark.functions.text import segment_caption
from stellenspark.operators.benefits import (
    first_offered,
    offered_mask,
    present_benefits,
    shares_from_masks,
)
from stellenspark.operators.dedup import count_postings, keep_first
from stellenspark.operators.overview import headline_figures, size_rank, state_counts
from stellenspark.operators.requests import request_rows, requests_by_side, side_rows
from stellenspark.operators.star import key_of
from stellenspark.plans.sql_parts import (
    EXPANDED_STATE_SQL,
    POSTINGS_CTE,
    SIZES_SQL,
    benefit_share_sql,
)
from stellenspark.sources.postings import (
    benefit_catalog,
    raw_postings,
    read_table,
    with_posting_day,
)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_requests")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_posting_day(raw_postings(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    return request_rows(_rows(spark, data_dir), _requests(spark, data_dir), keep)


# Request rows: every request with every row passing all its set filters.
REQUEST_ROWS_CTE = f"""{POSTINGS_CTE},
m AS (
  SELECT r.request_id, r.left_title, r.left_company, r.right_title, r.right_company, p.*
  FROM dashboard_requests r JOIN p ON
    (r.portals IS NULL OR len(r.portals) = 0 OR (p.portal IS NOT NULL AND list_contains(r.portals, p.portal)))
    AND (r.states IS NULL OR len(r.states) = 0 OR (p.state IS NOT NULL AND list_contains(r.states, p.state)))
    AND (r.positions IS NULL OR len(r.positions) = 0 OR (p.job_position IS NOT NULL AND list_contains(r.positions, p.job_position)))
    AND (r.company_sizes IS NULL OR len(r.company_sizes) = 0 OR (p.company_size IS NOT NULL AND list_contains(r.company_sizes, p.company_size)))
    AND (r.industries IS NULL OR len(r.industries) = 0 OR (p.industry IS NOT NULL AND list_contains(r.industries, p.industry)))
    AND (r.months IS NULL OR len(r.months) = 0 OR (p.month IS NOT NULL AND list_contains(r.months, p.month)))
    AND (r.work_time IS NULL OR r.work_time = '' OR p.work_time = r.work_time)
    AND (r.experience_required IS NULL OR p.experience_required = r.experience_required)
    AND (r.contract IS NULL OR r.contract = ''
         OR (r.contract = 'befristet' AND p.contract_type = 'befristet')
         OR (r.contract = 'unbefristet' AND p.contract_type = 'Feste Anstellung'))
)"""


def filter_postings_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """(request_id, row_seq) for every saved selection and every row it keeps."""
    return _pairs(spark, data_dir, ["row_seq"])


FILTER_POSTINGS_BY_REQUEST_SQL = f"WITH {REQUEST_ROWS_CTE} SELECT request_id, row_seq FROM m"


def request_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per selection; a selection keeping no rows gets zeros."""
    # Titles and companies are only counted, so their 64-bit hashes are shuffled in place of their texts.
    rows = _rows(spark, data_dir).withColumns({c: key_of(c) for c in ("job_title", "company")})
    pairs = request_rows(rows, _requests(spark, data_dir), ["row_seq", "posting_id", "job_title", "company"])
    first = keep_first(pairs, ["request_id", "posting_id"], ["job_title", "company"])
    figures = headline_figures(first, ["request_id"])
    return (
        _requests(spark, data_dir)
        .select("request_id")
        .join(figures, "request_id", "left")
        .select(
            "request_id",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_postings", "n_titles", "n_companies")],
        )
    )


_REQUEST_FIRST_ROWS = """f AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY request_id, posting_id ORDER BY row_seq) = 1
)"""

REQUEST_KPIS_SQL = f"""WITH {REQUEST_ROWS_CTE}, {_REQUEST_FIRST_ROWS},
k AS (SELECT request_id, count(*) AS n_postings, count(DISTINCT job_title) AS n_titles,
             count(DISTINCT company) AS n_companies FROM f GROUP BY request_id)
SELECT r.request_id, coalesce(n_postings, 0)::BIGINT AS n_postings,
       coalesce(n_titles, 0)::BIGINT AS n_titles, coalesce(n_companies, 0)::BIGINT AS n_companies
FROM dashboard_requests r LEFT JOIN k ON k.request_id = r.request_id"""


def request_state_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection: rows per state (nationwide spread over 16), the maximum and shape presence."""
    pairs = _pairs(spark, data_dir, ["state"])
    counts = state_counts(pairs, ["request_id"])
    shapes = read_table(spark, data_dir, "state_shapes").select(
        F.col("name").alias("state"), F.lit(True).alias("has_shape")
    ).distinct()
    top = F.max("n_rows").over(Window.partitionBy("request_id"))
    return counts.join(shapes, "state", "left").select(
        "request_id",
        "state",
        "n_rows",
        top.alias("max_rows"),
        F.coalesce("has_shape", F.lit(False)).alias("has_shape"),
    )


REQUEST_STATE_MAP_SQL = f"""WITH {REQUEST_ROWS_CTE},
e AS (SELECT request_id, {EXPANDED_STATE_SQL} AS state FROM m),
c AS (SELECT request_id, state, count(*)::BIGINT AS n_rows FROM e WHERE state IS NOT NULL GROUP BY ALL)
SELECT request_id, state, n_rows, (max(n_rows) OVER (PARTITION BY request_id))::BIGINT AS max_rows,
       state IN (SELECT name FROM state_shapes) AS has_shape
FROM c"""


def request_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection: distinct postings per company size in display order."""
    pairs = _pairs(spark, data_dir, ["row_seq", "posting_id", "company_size"])
    first = keep_first(pairs, ["request_id", "posting_id"], ["company_size"])
    counts = (
        first.where(F.col("company_size").isNotNull())
        .groupBy("request_id", "company_size")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    return counts.select("request_id", "company_size", size_rank("company_size").alias("size_rank"), "n_postings")


REQUEST_SIZE_DISTRIBUTION_SQL = f"""WITH {REQUEST_ROWS_CTE}, {_REQUEST_FIRST_ROWS}
SELECT request_id, company_size, nullif(list_position({SIZES_SQL}, company_size), 0)::INT AS size_rank,
       count(*)::BIGINT AS n_postings
FROM f WHERE company_size IS NOT NULL GROUP BY request_id, company_size"""


def request_portal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection: daily postings per portal, each posting once per portal."""
    pairs = _pairs(spark, data_dir, ["row_seq", "posting_id", "portal", "posted_on"])
    first = keep_first(pairs, ["request_id", "posting_id", "portal"], ["posted_on"])
    return (
        first.where(F.col("posted_on").isNotNull() & F.col("portal").isNotNull())
        .groupBy("request_id", "posted_on", "portal")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


REQUEST_PORTAL_TREND_SQL = f"""WITH {REQUEST_ROWS_CTE},
f AS (
  SELECT * FROM m
  QUALIFY row_number() OVER (PARTITION BY request_id, posting_id, portal ORDER BY row_seq) = 1
)
SELECT request_id, posted_on, portal, count(*)::BIGINT AS n_postings
FROM f WHERE posted_on IS NOT NULL AND portal IS NOT NULL GROUP BY ALL"""


def _side_pairs(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    requests = _requests(spark, data_dir)
    pairs = request_rows(
        _rows(spark, data_dir), requests, ["row_seq", "posting_id", "job_title", "company", *extra]
    )
    return side_rows(pairs, requests)


_SIDE_ROWS_CTE = """s AS (
  SELECT m.*, 'left' AS side FROM m
  WHERE (left_title IS NULL OR left_title = '' OR job_title = left_title)
    AND (left_company IS NULL OR left_company = '' OR company = left_company)
  UNION ALL
  SELECT m.*, 'right' AS side FROM m
  WHERE (right_title IS NULL OR right_title = '' OR job_title = right_title)
    AND (right_company IS NULL OR right_company = '' OR company = right_company)
)"""


def request_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection and side: distinct postings of the segment and its caption."""
    counts = count_postings(_side_pairs(spark, data_dir, []), ["request_id", "side"])
    return (
        requests_by_side(_requests(spark, data_dir))
        .join(counts, ["request_id", "side"], "left")
        .select(
            "request_id",
            "side",
            F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"),
        )
        .withColumn("caption", segment_caption("n_postings"))
    )


REQUEST_SEGMENT_COUNTS_SQL = f"""WITH {REQUEST_ROWS_CTE}, {_SIDE_ROWS_CTE},
c AS (SELECT request_id, side,
             count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END) AS n
      FROM s GROUP BY request_id, side),
rs AS (SELECT request_id, unnest(['left', 'right']) AS side FROM dashboard_requests)
SELECT rs.request_id, rs.side, coalesce(c.n, 0)::BIGINT AS n_postings,
       'Betrifft hier ' || coalesce(c.n, 0) || ' Jobs' AS caption
FROM rs LEFT JOIN c ON c.request_id = rs.request_id AND c.side = rs.side"""


def request_benefit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection: benefit shares of the left and right segments side by side."""
    requests = _requests(spark, data_dir)
    rows = _rows(spark, data_dir)
    flags = present_benefits(rows)
    rows = rows.withColumn("offered", offered_mask(flags))
    pairs = request_rows(rows, requests, ["row_seq", "posting_id", "job_title", "company", "offered"])
    first = first_offered(side_rows(pairs, requests), ["request_id", "side", "posting_id"])
    return shares_from_masks(first, benefit_catalog(spark, data_dir), ["request_id", "side"], flags)


_SIDE_FIRST_ROWS = """f AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY request_id, side, posting_id ORDER BY row_seq) = 1
)"""

REQUEST_BENEFIT_COMPARISON_SQL = (
    f"WITH {REQUEST_ROWS_CTE}, {_SIDE_ROWS_CTE}, {_SIDE_FIRST_ROWS},"
    + benefit_share_sql("f", ["request_id", "side"])
)


def benefit_share_gap_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection and benefit: left share minus right share (missing shares count as 0)."""
    shares = request_benefit_comparison(spark, data_dir)
    wide = shares.groupBy("request_id", "benefit").agg(
        F.max(F.when(F.col("side") == "left", F.col("share_pct"))).alias("left_pct"),
        F.max(F.when(F.col("side") == "right", F.col("share_pct"))).alias("right_pct"),
    )
    names = benefit_catalog(spark, data_dir).agg(F.collect_set("benefit").alias("b"))
    grid = _requests(spark, data_dir).select("request_id", F.explode(names.scalar()).alias("benefit"))
    left = F.coalesce("left_pct", F.lit(0.0))
    right = F.coalesce("right_pct", F.lit(0.0))
    return grid.join(wide, ["request_id", "benefit"], "left").select(
        "request_id",
        "benefit",
        left.alias("left_pct"),
        right.alias("right_pct"),
        round2_even(left - right).alias("gap_pct"),
    )


BENEFIT_SHARE_GAP_BY_REQUEST_SQL = f"""WITH {REQUEST_ROWS_CTE}, {_SIDE_ROWS_CTE}, {_SIDE_FIRST_ROWS},
cmp AS (WITH {benefit_share_sql("f", ["request_id", "side"])}),
g AS (SELECT r.request_id, c.benefit FROM dashboard_requests r, benefit_catalog c)
SELECT g.request_id, g.benefit,
       coalesce(l.share_pct, 0.0) AS left_pct, coalesce(rt.share_pct, 0.0) AS right_pct,
       round_even((coalesce(l.share_pct, 0.0) - coalesce(rt.share_pct, 0.0)) * 100, 0) / 100 AS gap_pct
FROM g
LEFT JOIN cmp l ON l.request_id = g.request_id AND l.benefit = g.benefit AND l.side = 'left'
LEFT JOIN cmp rt ON rt.request_id = g.request_id AND rt.benefit = g.benefit AND rt.side = 'right'"""


def request_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, the ten job titles with the most distinct postings, equal ones in text order."""
    pairs = _pairs(spark, data_dir, ["posting_id", "job_title"]).where(F.col("job_title").isNotNull())
    counts = count_postings(pairs, ["request_id", "job_title"])
    order = Window.partitionBy("request_id").orderBy(F.desc("n_postings"), "job_title")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 10)
    return ranked.select("request_id", "rank", "job_title", "n_postings")


REQUEST_TOP_TITLES_SQL = f"""WITH {REQUEST_ROWS_CTE},
c AS (SELECT request_id, job_title,
             (count(DISTINCT posting_id) + max(CASE WHEN posting_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_postings
      FROM m WHERE job_title IS NOT NULL GROUP BY request_id, job_title)
SELECT request_id, (row_number() OVER o)::INT AS rank, job_title, n_postings
FROM c WINDOW o AS (PARTITION BY request_id ORDER BY n_postings DESC, job_title)
QUALIFY row_number() OVER o <= 10"""
