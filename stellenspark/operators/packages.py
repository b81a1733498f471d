"""Sets of benefits that postings offer together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETS = "benefits string, n_benefits int, n_offering long, share_pct double, lift double"


def frequent_sets(first: DataFrame, benefits: Sequence[str], least: float, mask: str = "offered") -> DataFrame:
    """All sets of two or more benefits that at least the share `least` of the rows offer together.

    `first` has one offered-flags mask per posting. However many postings there are, n benefits give
    at most 2^n different masks; their counts are what one task adds up for all sets at once. `lift`
    compares a set's share with the product of its benefits' own shares.
    """
    n, names = len(benefits), list(benefits)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(1 << n, np.int64)
        for batch in batches:
            held[batch["mask"]] = batch["times"]
        total = held.sum()
        for i in range(n):
            # A set without benefit i is also offered where the same set with it is.
            halves = held.reshape(-1, 2, 1 << i)
            halves[:, 0] += halves[:, 1]
        rows = []
        for found in np.flatnonzero(held >= max(1, least * total)).tolist():
            items = [i for i in range(n) if found >> i & 1]
            if len(items) > 1:
                share = held[found] / total
                chance = np.prod([held[1 << i] / total for i in items])
                rows.append(("|".join(names[i] for i in items), len(items), held[found], share * 100, share / chance))
        yield pd.DataFrame(rows, columns=["benefits", "n_benefits", "n_offering", "share_pct", "lift"])

    counts = first.groupBy(F.col(mask).alias("mask")).agg(F.count("*").alias("times"))
    return counts.repartition(1).mapInPandas(add_up, SETS)
