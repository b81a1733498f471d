"""Overview figures: headline counts, the state map, company sizes and the portal trend.

Three counting grains are used on purpose: headline figures and sizes count postings (the
first row of each posting), the trend counts a posting once per portal, and the map counts
rows. Every function takes rows that are already filtered; filtering first decides which
row of a posting is its first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellenspark.operators.dedup import keep_first
from stellenspark.operators.nationwide import counts_by_expanded_state, expand_nationwide
from stellenspark.schema import SIZES
from stellenspark.session import run_folder


def size_rank(c: str | Column = "company_size", sizes: Sequence[str] = SIZES) -> Column:
    """1-based position of a size class in the display order, null for unknown classes."""
    col = F.col(c) if isinstance(c, str) else c
    pos = F.array_position(F.array(*[F.lit(s) for s in sizes]), col)
    return F.when(pos > 0, pos.cast("int"))


def headline_figures(first_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Postings, distinct titles and distinct companies over one-row-per-posting input."""
    return first_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.count_distinct("job_title").alias("n_titles"),
        F.count_distinct("company").alias("n_companies"),
    )


def kpis(df: DataFrame) -> DataFrame:
    """One row: distinct postings, and distinct titles and companies on their first rows.

    Empty input gives zeros.
    """
    first = keep_first(df, ["posting_id"], ["job_title", "company"])
    return headline_figures(first)


def size_distribution(df: DataFrame, sizes: Sequence[str] = SIZES) -> DataFrame:
    """Postings per company size of their first row, with the class's display rank."""
    first = keep_first(df, ["posting_id"], ["company_size"])
    counts = (
        first.where(F.col("company_size").isNotNull())
        .groupBy("company_size")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    return counts.select("company_size", size_rank("company_size", sizes).alias("size_rank"), "n_postings")


def portal_trend(df: DataFrame) -> DataFrame:
    """Postings per day and portal, a posting counted once per portal on its first row's day.

    Expects a parsed `posted_on` column. Days without postings are absent.
    """
    first = keep_first(df, ["posting_id", "portal"], ["posted_on"])
    return (
        first.where(F.col("posted_on").isNotNull() & F.col("portal").isNotNull())
        .groupBy("posted_on", "portal")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def portal_trend_raw(df: DataFrame) -> DataFrame:
    """Rows per day and portal, without deduplication."""
    return (
        df.where(F.col("posted_on").isNotNull() & F.col("portal").isNotNull())
        .groupBy("posted_on", "portal")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def state_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per state with nationwide rows counted in every state; null states dropped.

    Rows are counted per stored state value first, so only the (at most one per key)
    nationwide count is copied 16 times, never the posting rows.
    """
    keys = list(keys)
    per_value = df.groupBy(*keys, "state").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts_by_expanded_state(per_value, keys)


def state_count_max(counts: DataFrame) -> DataFrame:
    """The largest state count: the top of the map's colour scale (null when empty)."""
    return counts.agg(F.max("n_rows").cast("long").alias("max_rows"))


def with_regions(counts: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach each counted state's region shape; states without a shape are dropped."""
    shapes = regions.select(
        F.col("name").alias("state"), "geometry_type", "coordinates"
    )
    return counts.join(shapes, "state", "inner").select(
        "state", "n_rows", "geometry_type", "coordinates"
    )


def rows_with_state_count(df: DataFrame) -> DataFrame:
    """Each expanded row with the row count of its state; null for a null state.

    The counts are written to a table of their own first, so their size is known when they are
    joined back: a small table is sent to the posting rows, which stay where they are, and only a
    table too large for that makes them move.
    """
    folder = run_folder(df.sparkSession, "state-counts")
    state_counts(df).write.parquet(folder)
    rows = expand_nationwide(df.select("row_seq", "state"))
    return rows.join(df.sparkSession.read.parquet(folder), "state", "left").select("row_seq", "state", "n_rows")


def page_figures(df: DataFrame) -> DataFrame:
    """All figures of the overview page over filtered rows: figure, category, posted_on and n.

    'kpi' has the headline counts, 0 for no rows; 'state', 'company_size' and 'portal' the counts
    behind the map, the size chart and the trend, the last one per day. Rows without a category
    count in none. Expects a parsed `posted_on` column.
    """
    names = {"postings": "n_postings", "titles": "n_titles", "companies": "n_companies"}
    headline = F.inline(F.array(*[F.struct(F.lit(k).alias("category"), F.col(c).alias("n")) for k, c in names.items()]))
    figures = {
        "kpi": kpis(df).select(headline),
        "state": state_counts(df).select(F.col("state").alias("category"), F.col("n_rows").alias("n")),
        "company_size": size_distribution(df).select(F.col("company_size").alias("category"), F.col("n_postings").alias("n")),
        "portal": portal_trend(df).select(F.col("portal").alias("category"), F.col("n_postings").alias("n"), "posted_on"),
    }
    parts = [rows.withColumn("figure", F.lit(figure)) for figure, rows in figures.items()]
    page = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return page.select("figure", "category", "posted_on", "n")


def state_size_matrix(df: DataFrame) -> DataFrame:
    """Postings per state and company size, a nationwide posting counting in every state.

    A posting counts once per state, with the size on its first row there. First rows are taken
    per stored state before nationwide ones are spread, so only those are copied 16 times.
    """
    rows = df.where(F.col("state").isNotNull())
    stored = keep_first(rows, ["state", "posting_id"], ["company_size"])
    first = keep_first(expand_nationwide(stored), ["state", "posting_id"], ["company_size"])
    counts = first.where(F.col("company_size").isNotNull()).groupBy("state", "company_size").agg(F.count(F.lit(1)).alias("n_postings"))
    return counts.select("state", "company_size", size_rank().alias("size_rank"), "n_postings")
