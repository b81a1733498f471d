"""Share of postings offering each benefit, per group of postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellenspark.functions.shares import share_pct, share_text
from stellenspark.schema import BENEFITS

def present_benefits(df: DataFrame, benefits: Sequence[str] = BENEFITS) -> list[str]:
    """The benefit flag columns that `df` actually has, in catalogue order."""
    return [b for b in benefits if b in df.columns]


def offered_count(flag: str):
    """1 when the flag says offered, else 0: a null flag adds nothing but still counts as a posting."""
    return F.when(F.col(flag) == 1, F.lit(1)).otherwise(F.lit(0))


def offered_mask(benefits: Sequence[str]):
    """All offered flags of a row packed into one number: bit i set when benefit i is offered."""
    mask = F.lit(0).cast("long")
    for i, b in enumerate(benefits):
        mask = mask.bitwiseOR(F.when(F.col(b) == 1, F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return mask


def first_offered(rows: DataFrame, keys: Sequence[str], mask: str = "offered", order: str = "row_seq") -> DataFrame:
    """Per key, the offered-flags mask of the row with the smallest `order`.

    `min_by` over two fixed-width values runs as a hash aggregate with map-side combining,
    so a hot key is reduced before the shuffle.
    """
    return rows.groupBy(*keys).agg(F.min_by(mask, order).alias(mask))


def offering_counts(first: DataFrame, group_cols: Sequence[str], benefits: Sequence[str], mask: str = "offered") -> DataFrame:
    """Per group, the number of postings and for each benefit how many offer it, from one mask per posting."""
    aggs = [F.count(F.lit(1)).alias("n_postings")] + [
        F.sum(F.col(mask).bitwiseAND(F.lit(1 << i)).cast("boolean").cast("long")).cast("long").alias(b)
        for i, b in enumerate(benefits)
    ]
    return first.groupBy(*group_cols).agg(*aggs)


def shares_from_masks(
    first: DataFrame,
    catalog: DataFrame,
    group_cols: Sequence[str],
    benefits: Sequence[str],
    mask: str = "offered",
) -> DataFrame:
    """Benefit shares from one offered-flags mask per posting (and group)."""
    return shares_from_sums(offering_counts(first, group_cols, benefits, mask), group_cols, catalog, benefits)


def benefit_sums(
    first_rows: DataFrame, group_cols: Sequence[str], benefits: Sequence[str]
) -> DataFrame:
    """Per group: the number of postings and, per benefit, how many of them offer it."""
    aggs = [F.count(F.lit(1)).alias("n_postings")] + [
        F.sum(offered_count(b)).cast("long").alias(b) for b in benefits
    ]
    return first_rows.groupBy(*group_cols).agg(*aggs)


def shares_from_sums(
    sums: DataFrame,
    group_cols: Sequence[str],
    catalog: DataFrame,
    benefits: Sequence[str],
) -> DataFrame:
    """Turn per-group sums into labelled share rows.

    Rows whose rounded share is not above zero are dropped; share_rank orders the rest by
    share, descending, ties by catalogue order. The catalogue is restricted to the flag
    columns that exist, so the broadcast side holds at most one row per flag column.
    """
    group_cols = list(group_cols)
    long = sums.unpivot(
        ids=group_cols + ["n_postings"],
        values=list(benefits),
        variableColumnName="benefit",
        valueColumnName="n_offering",
    )
    cat = catalog.where(F.col("benefit").isin(list(benefits))).select(
        "benefit", "label", "category", "catalog_ord"
    )
    rows = (
        long.join(F.broadcast(cat), "benefit", "inner")
        .withColumn("share_pct", share_pct("n_offering", "n_postings"))
        .where(F.col("share_pct") > 0)
    )
    rank = Window.partitionBy(*group_cols).orderBy(F.desc("share_pct"), F.asc("catalog_ord"))
    return rows.select(
        *group_cols,
        "benefit",
        "label",
        "category",
        F.col("n_offering").cast("long").alias("n_offering"),
        F.col("n_postings").cast("long").alias("n_postings"),
        "share_pct",
        share_text("share_pct").alias("share_text"),
        F.row_number().over(rank).alias("share_rank"),
    )


def benefit_shares(
    first_rows: DataFrame,
    catalog: DataFrame,
    group_cols: Sequence[str] = (),
    benefits: Sequence[str] | None = None,
) -> DataFrame:
    """Benefit shares over already deduplicated posting rows, per `group_cols`.

    `first_rows` holds one row per posting (and group) with the benefit flag columns.
    One partial-then-final aggregate computes all 20 sums at once; the 20 result rows per
    group are produced only after it, so the unpivot never touches posting rows.
    """
    if benefits is None:
        benefits = present_benefits(first_rows)
    sums = benefit_sums(first_rows, group_cols, benefits)
    return shares_from_sums(sums, group_cols, catalog, benefits)
