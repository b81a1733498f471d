"""Overview jobs over the whole raw postings table: headline figures, map, sizes, trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellenspark.operators import overview as ov
from stellenspark.operators.dedup import keep_first
from stellenspark.operators.nationwide import expand_nationwide as expand
from stellenspark.operators.selection import Selection
from stellenspark.plans.ingest import ingest, read_postings
from stellenspark.plans.sql_parts import EXPANDED_STATE_SQL, POSTINGS_CTE, SIZES_SQL
from stellenspark.session import run_folder
from stellenspark.sources.postings import raw_postings, read_table, table_path, with_posting_day


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings, and distinct titles and companies on each posting's first row."""
    return ov.kpis(raw_postings(spark, data_dir))


KPIS_SQL = """
WITH f AS (
  SELECT * FROM job_postings_raw
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY row_seq) = 1
)
SELECT count(*)::BIGINT AS n_postings, count(DISTINCT job_title)::BIGINT AS n_titles,
       count(DISTINCT company)::BIGINT AS n_companies
FROM f"""


def size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per company size in display order; unknown sizes rank null."""
    return ov.size_distribution(raw_postings(spark, data_dir))


SIZE_DISTRIBUTION_SQL = f"""
WITH f AS (
  SELECT * FROM job_postings_raw
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY row_seq) = 1
)
SELECT company_size, nullif(list_position({SIZES_SQL}, company_size), 0)::INT AS size_rank,
       count(*)::BIGINT AS n_postings
FROM f WHERE company_size IS NOT NULL GROUP BY company_size"""


def portal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily postings per portal, each posting counted once per portal."""
    return ov.portal_trend(with_posting_day(raw_postings(spark, data_dir)))


PORTAL_TREND_SQL = f"""
WITH {POSTINGS_CTE},
f AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY posting_id, portal ORDER BY row_seq) = 1
)
SELECT posted_on, portal, count(*)::BIGINT AS n_postings
FROM f WHERE posted_on IS NOT NULL AND portal IS NOT NULL GROUP BY posted_on, portal"""


def portal_trend_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows per portal without deduplication."""
    return ov.portal_trend_raw(with_posting_day(raw_postings(spark, data_dir)))


PORTAL_TREND_RAW_SQL = f"""
WITH {POSTINGS_CTE}
SELECT posted_on, portal, count(*)::BIGINT AS n_rows
FROM p WHERE posted_on IS NOT NULL AND portal IS NOT NULL GROUP BY posted_on, portal"""


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per state for the map, nationwide rows counted in all 16 states."""
    return ov.state_counts(raw_postings(spark, data_dir))


STATE_COUNTS_SQL = f"""
WITH e AS (SELECT {EXPANDED_STATE_SQL} AS state FROM job_postings_raw)
SELECT state, count(*)::BIGINT AS n_rows FROM e WHERE state IS NOT NULL GROUP BY state"""


def state_count_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest per-state row count: the top of the map's colour scale."""
    return ov.state_count_max(ov.state_counts(raw_postings(spark, data_dir)))


STATE_COUNT_MAX_SQL = f"""
WITH e AS (SELECT {EXPANDED_STATE_SQL} AS state FROM job_postings_raw),
c AS (SELECT state, count(*) AS n FROM e WHERE state IS NOT NULL GROUP BY state)
SELECT max(n)::BIGINT AS max_rows FROM c"""


def state_counts_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """State counts with the region shape to draw them in."""
    counts = ov.state_counts(raw_postings(spark, data_dir))
    return ov.with_regions(counts, read_table(spark, data_dir, "state_shapes"))


STATE_COUNTS_WITH_REGIONS_SQL = f"""
WITH e AS (SELECT {EXPANDED_STATE_SQL} AS state FROM job_postings_raw),
c AS (SELECT state, count(*)::BIGINT AS n_rows FROM e WHERE state IS NOT NULL GROUP BY state)
SELECT c.state, c.n_rows, s.geometry_type, s.coordinates
FROM c JOIN state_shapes s ON s.name = c.state"""


def rows_with_state_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expanded row with its state's row count."""
    return ov.rows_with_state_count(raw_postings(spark, data_dir))


ROWS_WITH_STATE_COUNT_SQL = f"""
WITH e AS (SELECT row_seq, {EXPANDED_STATE_SQL} AS state FROM job_postings_raw),
c AS (SELECT state, count(*)::BIGINT AS n_rows FROM e WHERE state IS NOT NULL GROUP BY state)
SELECT e.row_seq, e.state, c.n_rows FROM e LEFT JOIN c ON c.state = e.state"""


def expand_nationwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_seq, state) with each nationwide row replaced by its 16 state rows."""
    return expand(raw_postings(spark, data_dir).select("row_seq", "state"))


EXPAND_NATIONWIDE_SQL = f"SELECT row_seq, {EXPANDED_STATE_SQL} AS state FROM job_postings_raw"


def first_row_per_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first loaded row of every posting (null ids as one posting)."""
    return keep_first(raw_postings(spark, data_dir), ["posting_id"], []).select(
        "row_seq", "posting_id"
    )


FIRST_ROW_PER_POSTING_SQL = """
SELECT min(row_seq) AS row_seq, posting_id FROM job_postings_raw GROUP BY posting_id"""


def first_row_per_posting_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first loaded row of every posting on every portal."""
    return keep_first(raw_postings(spark, data_dir), ["posting_id", "portal"], []).select(
        "row_seq", "posting_id", "portal"
    )


FIRST_ROW_PER_POSTING_PORTAL_SQL = """
SELECT min(row_seq) AS row_seq, posting_id, portal FROM job_postings_raw
GROUP BY posting_id, portal"""


def monthly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month and state, nationwide rows in all 16 states, for small-multiple maps."""
    rows = with_posting_day(raw_postings(spark, data_dir)).where(F.col("month").isNotNull())
    return ov.state_counts(rows, ["month"]).select("month", "state", "n_rows")


MONTHLY_STATE_COUNTS_SQL = f"""
WITH {POSTINGS_CTE},
e AS (SELECT month, {EXPANDED_STATE_SQL} AS state FROM p WHERE month IS NOT NULL)
SELECT month, state, count(*)::BIGINT AS n_rows FROM e WHERE state IS NOT NULL
GROUP BY month, state"""


# Permanent full-time jobs in the south that ask for experience, in one quarter.
SOUTHERN_SUMMER = Selection(
    portals=("stepstone", "indeed"),
    states=("Bayern", "Baden-Württemberg", "bundesweit"),
    months=("2025-07", "2025-08", "2025-09"),
    work_time="Vollzeit",
    experience_required=1,
    contract="unbefristet",
)


def selected_overview(spark: SparkSession, root: str, selection: Selection) -> DataFrame:
    """The overview page for one selection, from the postings table stored under `root`.

    A selection of months reads only their partitions. Rows whose date text is not a date are not
    in the stored table and count for no selection.
    """
    return ov.page_figures(read_postings(spark, root).where(selection.condition()))


def overview_for_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the postings by month and compute the overview page for experienced full-time jobs in the south."""
    root = run_folder(spark, "overview")
    ingest(spark, table_path(data_dir, "job_postings_raw"), root)
    return selected_overview(spark, root, SOUTHERN_SUMMER)


OVERVIEW_FOR_SELECTION_SQL = f"""
WITH {POSTINGS_CTE},
s AS (
  SELECT * FROM p
  WHERE portal IN ('stepstone', 'indeed') AND state IN ('Bayern', 'Baden-Württemberg', 'bundesweit')
    AND month IN ('2025-07', '2025-08', '2025-09') AND work_time = 'Vollzeit'
    AND experience_required = 1 AND contract_type = 'Feste Anstellung'
),
f AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY row_seq) = 1),
d AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY posting_id, portal ORDER BY row_seq) = 1)
SELECT 'kpi' AS figure, 'postings' AS category, NULL::DATE AS posted_on, count(*)::BIGINT AS n FROM f
UNION ALL SELECT 'kpi', 'titles', NULL, count(DISTINCT job_title) FROM f
UNION ALL SELECT 'kpi', 'companies', NULL, count(DISTINCT company) FROM f
UNION ALL SELECT 'state', state, NULL, count(*) FROM (SELECT {EXPANDED_STATE_SQL} AS state FROM s) GROUP BY state
UNION ALL SELECT 'company_size', company_size, NULL, count(*) FROM f WHERE company_size IS NOT NULL GROUP BY company_size
UNION ALL SELECT 'portal', portal, posted_on, count(*) FROM d GROUP BY portal, posted_on"""


def state_size_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per state and company size, nationwide postings counting in all states."""
    return ov.state_size_matrix(raw_postings(spark, data_dir))


STATE_SIZE_MATRIX_SQL = f"""
WITH e AS (SELECT row_seq, posting_id, company_size, {EXPANDED_STATE_SQL} AS state FROM job_postings_raw),
f AS (
  SELECT * FROM e WHERE state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, posting_id ORDER BY row_seq) = 1
)
SELECT state, company_size, nullif(list_position({SIZES_SQL}, company_size), 0)::INT AS size_rank,
       count(*)::BIGINT AS n_postings
FROM f WHERE company_size IS NOT NULL GROUP BY state, company_size"""
