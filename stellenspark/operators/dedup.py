"""Keep the first loaded row of each key.

The first row is the one with the smallest load-order number. It is found with an
aggregate, `min(struct(order, cols...))`, rather than a window: the aggregate is combined
on the map side, so a key holding a third of all rows (all rows without a posting id, say)
leaves each map task as a single row instead of landing whole in one task.

Null key values compare equal here, as a group-by treats them, so all rows without a
posting id form one posting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMN = "row_seq"


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str] | None = None,
    order: str = ORDER_COLUMN,
) -> DataFrame:
    """One row per distinct `keys`: the row with the smallest `order`.

    Returns `keys`, `order` and `cols` (all other columns when `cols` is None). `order` must
    be unique within a key for the result to be deterministic.
    """
    keys = list(keys)
    if cols is None:
        cols = [c for c in df.columns if c not in keys and c != order]
    carried = [c for c in cols if c not in keys and c != order]
    first = F.min(F.struct(F.col(order).alias("__order"), *[F.col(c) for c in carried]))
    return df.groupBy(*keys).agg(first.alias("__first")).select(
        *keys,
        F.col("__first.__order").alias(order),
        *[F.col(f"__first.{c}").alias(c) for c in carried],
    )


def count_postings(df: DataFrame, keys: Sequence[str], posting: str = "posting_id") -> DataFrame:
    """Distinct postings per `keys`, all null posting ids counting as one posting.

    `count(DISTINCT x)` skips nulls, so a null-present flag is added to it.
    """
    return df.groupBy(*keys).agg(
        (
            F.count_distinct(posting)
            + F.max(F.col(posting).isNull().cast("int")).cast("long")
        ).alias("n_postings")
    )
