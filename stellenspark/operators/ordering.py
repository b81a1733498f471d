"""Positions and running totals over a global order without a single-task window.

A window with no partition key sorts the whole input in one task. Here rows are put into
ranges of the order instead: each range numbers (or sums) its own rows, and a table with one
row per range supplies what all earlier ranges contribute.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stellenspark.session import run_folder

SAMPLED_PER_RANGE = 20


def with_range(
    df: DataFrame, order: Sequence[str], n_ranges: int | None = None, sampled: DataFrame | None = None
) -> DataFrame:
    """`df` plus `__range`: the number of the range a row falls into, ascending in `order`.

    The borders are a short list taken from the rows with the smallest hashes, and the number is
    an expression over it, so a row gets the same range however often the plan computes it.
    They come from `sampled` where it is given, such as the distinct values of `df`.
    """
    n = n_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.struct(*order)
    sample = (df if sampled is None else sampled).select(at.alias("__at")).orderBy(F.xxhash64("__at"), "__at").limit(n * SAMPLED_PER_RANGE)
    borders = sample.agg(F.sort_array(F.collect_list("__at")).alias("__sorted")).select(
        F.filter("__sorted", lambda _, i: i % SAMPLED_PER_RANGE == SAMPLED_PER_RANGE - 1).alias("__borders")
    )
    # Every `step`-th border first, then those up to the next one: few comparisons for many borders.
    step = max(1, math.isqrt(n))
    heads = F.filter("__borders", lambda _, i: i % step == 0).alias("__heads")
    ranged = df.crossJoin(F.broadcast(borders.select("__borders", heads)))
    passed = F.size(F.filter("__heads", lambda border: border <= at))
    begin = F.greatest(passed - 1, F.lit(0)) * step
    number = begin + F.size(F.filter(F.slice("__borders", begin + 1, F.lit(step)), lambda border: border <= at))
    return ranged.withColumn("__range", number).drop("__borders", "__heads")


def earlier_ranges() -> WindowSpec:
    """All earlier ranges, for a table with one row per range."""
    return Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)


def positions(
    df: DataFrame, order: Sequence[str], col: str = "pos", n_ranges: int | None = None
) -> DataFrame:
    """`df` plus `col`: the 0-based position of each row in `order` (which must be unique)."""
    ranged = with_range(df, order, n_ranges)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__range").orderBy(*order)) - 1
    )
    sizes = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__range", F.coalesce(F.sum("__n").over(earlier_ranges()), F.lit(0)).alias("__offset"))
    return (
        local.join(F.broadcast(offsets), "__range", "inner")
        .withColumn(col, (F.col("__local") + F.col("__offset")).cast("int"))
        .drop("__range", "__local", "__offset")
    )


def ranks(
    df: DataFrame, groups: Sequence[str], value: str, values: DataFrame, col: str = "rank", n_ranges: int | None = None
) -> DataFrame:
    """`df` plus `col`: the 1-based place of `value` in its group, in which it must be unique.

    `values` has the distinct values of all groups as its only column `value`. All groups share
    their ranges, so a group with nearly every value is ranked by many tasks. The rows are
    written with their ranges first, as sizes and places both read them. Group columns must not
    be null.
    """
    folder = run_folder(df.sparkSession, "ranks")
    ranged = with_range(df, [value], n_ranges, values)
    ranged.write.parquet(folder)
    rows = df.sparkSession.read.schema(ranged.schema).parquet(folder)
    keys = [*groups, "__range"]
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).select(
        *keys, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset")
    )
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(value))
    return (
        rows.withColumn("__local", local)
        .join(offsets, keys)
        .select(*df.columns, (F.col("__local") + F.col("__offset")).cast("int").alias(col))
    )


def running_count(
    df: DataFrame,
    order: Sequence[str],
    predicate,
    col: str,
    n_ranges: int | None = None,
) -> DataFrame:
    """`df` plus `col`: how many rows up to and including this one (in `order`) satisfy `predicate`."""
    ranged = with_range(df, order, n_ranges).withColumn("__hit", F.when(predicate, 1).otherwise(0))
    upto = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__local", F.sum("__hit").over(upto))
    sums = ranged.groupBy("__range").agg(F.sum("__hit").alias("__n"))
    carry = sums.select("__range", F.coalesce(F.sum("__n").over(earlier_ranges()), F.lit(0)).alias("__carry"))
    return (
        local.join(F.broadcast(carry), "__range", "inner")
        .withColumn(col, (F.col("__local") + F.col("__carry")).cast("long"))
        .drop("__range", "__local", "__carry", "__hit")
    )
