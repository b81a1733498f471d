"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the tables registered as views under
their own names; the test suite runs it in DuckDB and compares it with the Spark job.
"""

from __future__ import annotations

from stellenspark.schema import BENEFITS, SIZES, STATES


def sql_list(values) -> str:
    """A DuckDB list literal of text values."""
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


STATES_SQL = sql_list(STATES)
SIZES_SQL = sql_list(SIZES)

# posted_date read as day.month.year, else NULL.
POSTING_DAY_SQL = (
    r"CASE WHEN regexp_full_match(posted_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') "
    r"THEN try_strptime(posted_date, '%d.%m.%Y')::DATE END"
)

# Raw postings with their parsed day and month.
POSTINGS_CTE = f"""p AS (
  SELECT *, {POSTING_DAY_SQL} AS posted_on,
         strftime({POSTING_DAY_SQL}, '%Y-%m') AS month
  FROM job_postings_raw
)"""

# States a row counts in: all 16 for a nationwide row, else its own.
EXPANDED_STATE_SQL = f"unnest(CASE WHEN state = 'bundesweit' THEN {STATES_SQL} ELSE [state] END)"

# Benefit count of one row: the number of flags equal to 1.
N_BENEFITS_SQL = " + ".join(f"coalesce(({b} = 1)::INT, 0)" for b in BENEFITS)


def share_pct_sql(k: str, n: str) -> str:
    """k / n as a percentage, rounded half-to-even to two decimals."""
    return f"(round_even({k}::DOUBLE / {n} * 100 * 100, 0) / 100)"


def benefit_share_sql(first_rows: str, group_cols: list[str]) -> str:
    """Labelled benefit shares over a relation of first rows, per group columns."""
    g = ", ".join(group_cols)
    gsel = g + ", " if g else ""
    sums = ", ".join(f"sum(CASE WHEN {b} = 1 THEN 1 ELSE 0 END) AS {b}" for b in BENEFITS)
    unpivot = ", ".join(BENEFITS)
    part = f"PARTITION BY {g}" if g else ""
    return f"""
sums AS (SELECT {gsel}count(*) AS n_postings, {sums} FROM {first_rows} {"GROUP BY " + g if g else ""}),
lng AS (UNPIVOT sums ON {unpivot} INTO NAME benefit VALUE n_offering),
shares AS (
  SELECT {gsel}l.benefit, c.label, c.category, c.catalog_ord,
         l.n_offering::BIGINT AS n_offering, l.n_postings::BIGINT AS n_postings,
         {share_pct_sql('l.n_offering', 'l.n_postings')} AS share_pct
  FROM lng l JOIN benefit_catalog c ON c.benefit = l.benefit
)
SELECT {gsel}benefit, label, category, n_offering, n_postings, share_pct,
       printf('%.2f%%', share_pct) AS share_text,
       (row_number() OVER ({part} ORDER BY share_pct DESC, catalog_ord))::INT AS share_rank
FROM shares WHERE share_pct > 0"""
