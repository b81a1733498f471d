"""A star schema: dimension tables of distinct values, and a fact table that refers to them by key.

A value's key is its 64-bit hash, so facts get their keys without a join. Writing a dimension
checks that no two values share a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_of(column: str):
    """The key of a value; null for null."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def write_star(rows: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write `folder`/<dimension> (key, value) for each dimension and `folder`/facts.

    A fact has all columns of `rows`, with `<dimension>_key` in place of each dimension.
    """
    for name in dimensions:
        values = rows.where(F.col(name).isNotNull()).groupBy(key_of(name).alias("key")).agg(F.min(name).alias("value"), F.max(name).alias("other"))
        clash = F.raise_error(F.concat(F.lit(f"two values of {name} share a key: "), F.col("value").cast("string")))
        values.select("key", F.when(F.col("value") == F.col("other"), F.col("value")).otherwise(clash).alias("value")).write.parquet(f"{folder}/{name}")
    others = [c for c in rows.columns if c not in dimensions]
    rows.select(*others, *[key_of(d).alias(f"{d}_key") for d in dimensions]).write.parquet(f"{folder}/facts")


def with_values(spark: SparkSession, rows: DataFrame, dimensions: Sequence[str], folder: str) -> DataFrame:
    """`rows` with the values of `dimensions` in place of their keys."""
    for name in dimensions:
        values = spark.read.parquet(f"{folder}/{name}").select(F.col("key").alias(f"{name}_key"), F.col("value").alias(name))
        rows = rows.join(values, f"{name}_key", "left").drop(f"{name}_key")
    return rows


def postings_with_subtotals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct postings for every subset of `keys`, those outside it null.

    A fact without a value in one of a subset's keys doesn't count there, so null always means all.
    The combinations of each posting are gathered first, and cut down to each subset one posting at
    a time, so that only counts remain to be grouped. Facts without a posting id, which count as one
    posting, are gathered by combination instead, as there can be many.
    """
    combination = F.struct(*keys)
    unnamed = F.when(F.col("posting_id").isNull(), combination).alias("unnamed")
    postings = facts.groupBy("posting_id", unnamed).agg(F.collect_set(combination).alias("found"))

    def cut(subset: Sequence[str]) -> Column:
        kept = F.filter("found", lambda c: reduce(Column.__and__, [c[k].isNotNull() for k in subset], F.lit(True)))
        return F.array_distinct(F.transform(kept, lambda c: F.struct(*[F.when(F.lit(k in subset), c[k]).alias(k) for k in keys])))

    subsets = [s for n in range(len(keys) + 1) for s in combinations(keys, n)]
    # Null means all, so the subset of a row can be told from its keys.
    rows = postings.select("posting_id", F.inline(F.flatten(F.array(*map(cut, subsets)))))
    n = F.count("posting_id") + F.max(F.col("posting_id").isNull().cast("long"))
    return rows.groupBy(*keys).agg(n.alias("n_postings"))
