"""Benefit comparison jobs: shares over all postings, per segment and per dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stellenspark.functions.shares import share_pct
from stellenspark.operators.benefits import (
    first_offered,
    offered_mask,
    offering_counts,
    present_benefits,
    shares_from_masks,
)
from stellenspark.operators.packages import frequent_sets
from stellenspark.operators.nationwide import expand_nationwide
from stellenspark.operators.segments import (
    Segment,
    segment_benefit_shares,
    title_segment_counts,
    title_segment_rows,
)
from stellenspark.operators.selection import Selection
from stellenspark.plans.sql_parts import (
    EXPANDED_STATE_SQL,
    N_BENEFITS_SQL,
    POSTINGS_CTE,
    benefit_share_sql,
    share_pct_sql,
)
from stellenspark.schema import BENEFITS
from stellenspark.sources.postings import (
    benefit_catalog,
    raw_postings,
    read_table,
    with_posting_day,
)


def benefit_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of postings offering each benefit, over all postings."""
    raw = raw_postings(spark, data_dir)
    flags = present_benefits(raw)
    first = first_offered(raw.withColumn("offered", offered_mask(flags)), ["posting_id"])
    return shares_from_masks(first, benefit_catalog(spark, data_dir), [], flags)


_FIRST_ROWS = """f AS (
  SELECT * FROM job_postings_raw
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY row_seq) = 1
)"""

BENEFIT_SHARES_SQL = f"WITH {_FIRST_ROWS},{benefit_share_sql('f', [])}"


def first_offered_with_order(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the first row's load order and offered mask (kept for a later dedup)."""
    return rows.groupBy(*keys).agg(
        F.min("row_seq").alias("row_seq"), F.min_by("offered", "row_seq").alias("offered")
    )


def _grouped_shares(spark: SparkSession, data_dir: str, rows: DataFrame, group: str) -> DataFrame:
    flags = present_benefits(rows)
    grouped = rows.where(F.col(group).isNotNull()).withColumn("offered", offered_mask(flags))
    first = first_offered(grouped, [group, "posting_id"])
    return shares_from_masks(first, benefit_catalog(spark, data_dir), [group], flags)


def _grouped_sql(source: str, group: str) -> str:
    return f"""f AS (
  SELECT * FROM {source} WHERE {group} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {group}, posting_id ORDER BY row_seq) = 1
),{benefit_share_sql('f', [group])}"""


def benefit_shares_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares for every exact job title."""
    return _grouped_shares(spark, data_dir, raw_postings(spark, data_dir), "job_title")


BENEFIT_SHARES_BY_TITLE_SQL = "WITH " + _grouped_sql("job_postings_raw", "job_title")


def benefit_shares_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares for every exact company name."""
    return _grouped_shares(spark, data_dir, raw_postings(spark, data_dir), "company")


BENEFIT_SHARES_BY_COMPANY_SQL = "WITH " + _grouped_sql("job_postings_raw", "company")


def benefit_shares_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares for every industry."""
    return _grouped_shares(spark, data_dir, raw_postings(spark, data_dir), "industry")


BENEFIT_SHARES_BY_INDUSTRY_SQL = "WITH " + _grouped_sql("job_postings_raw", "industry")


def benefit_shares_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares for every company size value, unknown classes included."""
    return _grouped_shares(spark, data_dir, raw_postings(spark, data_dir), "company_size")


BENEFIT_SHARES_BY_COMPANY_SIZE_SQL = "WITH " + _grouped_sql("job_postings_raw", "company_size")


def benefit_shares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares per posting month (yyyy-MM); rows without a valid day are left out."""
    rows = with_posting_day(raw_postings(spark, data_dir)).drop("posted_on")
    return _grouped_shares(spark, data_dir, rows, "month")


BENEFIT_SHARES_BY_MONTH_SQL = f"WITH {POSTINGS_CTE}," + _grouped_sql("p", "month")


def benefit_shares_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares per state, a nationwide posting counting in each of the 16 states."""
    raw = raw_postings(spark, data_dir)
    flags = present_benefits(raw)
    rows = raw.where(F.col("state").isNotNull()).select(
        "row_seq", "posting_id", "state", offered_mask(flags).alias("offered")
    )
    # First rows per stored state value before spreading, so each nationwide posting is
    # copied 16 times once, not once per row; a second pass keeps the first per state.
    per_value = first_offered_with_order(rows, ["state", "posting_id"])
    spread = expand_nationwide(per_value)
    first = first_offered(spread, ["state", "posting_id"])
    return shares_from_masks(first, benefit_catalog(spark, data_dir), ["state"], flags)


BENEFIT_SHARES_BY_STATE_SQL = f"""WITH e AS (
  SELECT * REPLACE ({EXPANDED_STATE_SQL} AS state) FROM job_postings_raw
),""" + _grouped_sql("e", "state")


def compare_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares for one segment per distinct watchlist title."""
    raw = raw_postings(spark, data_dir)
    flags = present_benefits(raw)
    rows = title_segment_rows(
        raw.select("row_seq", "posting_id", "job_title", offered_mask(flags).alias("offered")),
        read_table(spark, data_dir, "title_watchlist"),
    )
    first = first_offered(rows, ["segment", "posting_id"])
    return shares_from_masks(first, benefit_catalog(spark, data_dir), ["segment"], flags)


COMPARE_SEGMENTS_SQL = """WITH s AS (SELECT DISTINCT title AS segment FROM title_watchlist),
r AS (SELECT p.*, s.segment FROM job_postings_raw p JOIN s ON p.job_title = s.segment),
""" + _grouped_sql("r", "segment")


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per watchlist title segment with its caption; 0 when none."""
    return title_segment_counts(
        raw_postings(spark, data_dir), read_table(spark, data_dir, "title_watchlist")
    )


SEGMENT_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT title AS segment FROM title_watchlist),
c AS (
  SELECT s.segment, count(DISTINCT p.posting_id) + max(CASE WHEN p.posting_id IS NULL THEN 1 ELSE 0 END) AS n
  FROM s JOIN job_postings_raw p ON p.job_title = s.segment GROUP BY s.segment
)
SELECT s.segment, coalesce(c.n, 0)::BIGINT AS n_postings,
       'Betrifft hier ' || coalesce(c.n, 0) || ' Jobs' AS caption
FROM s LEFT JOIN c ON c.segment = s.segment"""


def benefits_per_posting_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings offer 0, 1, 2, ... of the benefits, with each count's share."""
    raw = raw_postings(spark, data_dir)
    flags = present_benefits(raw)
    first = first_offered(raw.withColumn("offered", offered_mask(flags)), ["posting_id"])
    n_benefits = F.bit_count("offered").cast("int")
    counts = first.groupBy(n_benefits.alias("n_benefits")).agg(F.count(F.lit(1)).alias("n_postings"))
    # At most one row per possible benefit count, so the global window is tiny.
    total = F.sum("n_postings").over(Window.partitionBy())
    return counts.select("n_benefits", "n_postings", share_pct("n_postings", total).alias("share_pct"))


BENEFITS_PER_POSTING_DISTRIBUTION_SQL = f"""WITH {_FIRST_ROWS},
c AS (SELECT ({N_BENEFITS_SQL})::INT AS n_benefits, count(*)::BIGINT AS n_postings FROM f GROUP BY 1)
SELECT n_benefits, n_postings,
       {share_pct_sql('n_postings', '(SELECT sum(n_postings) FROM c)')} AS share_pct
FROM c"""

def benefit_share_trend_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit shares per month for each watchlist title; zeros stay, so the end of an offer shows."""
    raw = with_posting_day(raw_postings(spark, data_dir)).where(F.col("month").isNotNull())
    flags = present_benefits(raw)
    rows = title_segment_rows(
        raw.select("row_seq", "posting_id", "job_title", "month", offered_mask(flags).alias("offered")),
        read_table(spark, data_dir, "title_watchlist"),
    )
    first = first_offered(rows, ["job_title", "month", "posting_id"])
    counts = offering_counts(first, ["job_title", "month"], flags)
    long = counts.unpivot(["job_title", "month", "n_postings"], flags, "benefit", "n_offering")
    labelled = long.join(benefit_catalog(spark, data_dir), "benefit")
    columns = ["job_title", "month", "benefit", "label", "category", "n_offering", "n_postings"]
    return labelled.select(*columns, share_pct("n_offering", "n_postings").alias("share_pct"))


BENEFIT_SHARE_TREND_BY_TITLE_SQL = f"""WITH {POSTINGS_CTE},
f AS (
  SELECT * FROM p WHERE month IS NOT NULL AND job_title IN (SELECT title FROM title_watchlist)
  QUALIFY row_number() OVER (PARTITION BY job_title, month, posting_id ORDER BY row_seq) = 1
),
s AS (SELECT job_title, month, count(*) AS n, {", ".join(f"sum(coalesce(({b} = 1)::INT, 0)) AS {b}" for b in BENEFITS)}
      FROM f GROUP BY job_title, month),
l AS (UNPIVOT s ON {", ".join(BENEFITS)} INTO NAME benefit VALUE k)
SELECT job_title, month, benefit, label, category, k::BIGINT AS n_offering, n::BIGINT AS n_postings,
       {share_pct_sql("k", "n")} AS share_pct
FROM l JOIN benefit_catalog USING (benefit)"""

def benefit_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of benefits that at least a hundredth of all postings offer together, and how much more than by chance."""
    raw = raw_postings(spark, data_dir)
    order = {r.benefit: r.catalog_ord for r in benefit_catalog(spark, data_dir).where(F.col("benefit").isin(list(BENEFITS))).collect()}
    flags = sorted((b for b in present_benefits(raw) if b in order), key=order.get)
    first = first_offered(raw.withColumn("offered", offered_mask(flags)), ["posting_id"])
    return frequent_sets(first, flags, least=0.01)


def _packages_sql() -> str:
    bits = " + ".join(f"coalesce(({b} = 1)::BIGINT, 0) * (1 << {i})" for i, b in enumerate(BENEFITS))
    return f"""WITH RECURSIVE {_FIRST_ROWS},
o AS MATERIALIZED (SELECT {bits} AS m, count(*) AS c FROM f GROUP BY 1),
t AS (SELECT sum(c) AS n FROM o),
b AS (SELECT benefit, list_position({list(BENEFITS)}, benefit) - 1 AS bit, catalog_ord FROM benefit_catalog),
s AS (SELECT b.*, sum(c) AS k FROM b JOIN o ON (m >> bit) & 1 = 1 GROUP BY ALL),
r AS (
  SELECT (1::BIGINT << bit) AS m, catalog_ord AS last, benefit::VARCHAR AS benefits, 1 AS size, k::BIGINT AS k, k / n AS chance
  FROM s, t WHERE k >= 0.01 * n
  UNION ALL
  SELECT * FROM (
    SELECT r.m | (1::BIGINT << s.bit) AS m, s.catalog_ord, r.benefits || '|' || s.benefit, r.size + 1,
           (SELECT sum(c) FROM o WHERE o.m & (r.m | (1::BIGINT << s.bit)) = (r.m | (1::BIGINT << s.bit)))::BIGINT AS k,
           r.chance * s.k / n
    FROM r JOIN s ON s.catalog_ord > r.last, t
  ) WHERE k >= 0.01 * (SELECT n FROM t)
)
SELECT benefits, size::INT AS n_benefits, k AS n_offering, k / n * 100 AS share_pct, k / n / chance AS lift
FROM r, t WHERE size > 1"""


BENEFIT_PACKAGES_SQL = _packages_sql()

# The entry comparison: permanent postings for two job titles.
FLAGSHIP_CONTRACT = "Feste Anstellung"
FLAGSHIP_LEFT_TITLE = "Pflegefachkraft (m/w/d)"
FLAGSHIP_RIGHT_TITLE = "Softwareentwickler (m/w/d)"


def title_comparison(
    spark: SparkSession,
    data_dir: str,
    left_title: str,
    right_title: str,
    selection: Selection = Selection(contract="unbefristet"),
) -> DataFrame:
    """Benefit shares of two job titles side by side ('left', 'right'), over the selected postings."""
    raw = with_posting_day(raw_postings(spark, data_dir)).where(selection.condition())
    segments = [Segment("left", job_title=left_title), Segment("right", job_title=right_title)]
    return segment_benefit_shares(raw, segments, benefit_catalog(spark, data_dir), col="side")


def flagship_title_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefits of permanent nursing and software developer postings, side by side."""
    return title_comparison(spark, data_dir, FLAGSHIP_LEFT_TITLE, FLAGSHIP_RIGHT_TITLE)


FLAGSHIP_TITLE_COMPARISON_SQL = f"""WITH r AS (
  SELECT *, 'left' AS side FROM job_postings_raw
  WHERE contract_type = '{FLAGSHIP_CONTRACT}' AND job_title = '{FLAGSHIP_LEFT_TITLE}'
  UNION ALL
  SELECT *, 'right' AS side FROM job_postings_raw
  WHERE contract_type = '{FLAGSHIP_CONTRACT}' AND job_title = '{FLAGSHIP_RIGHT_TITLE}'
),""" + _grouped_sql("r", "side")
