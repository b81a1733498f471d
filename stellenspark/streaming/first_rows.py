"""A streaming operator keeping the first loaded row of every key.

Rows may arrive in any batches. For each key the state holds the row with the smallest
row_seq seen so far. When a batch brings a key's first row, the operator emits it with
sign +1; when a later batch brings a row with a smaller row_seq (a late row), it emits the
previous first row with sign -1 and the new one with +1. Downstream aggregates add the
signed rows, so they always equal the aggregate over the first rows of all data so far.

Keys are dealt by their hash into a fixed number of groups, and the state holds the first rows of
a group as one compressed table. So Python is called once per group and batch, on many rows at a
time, instead of once per key.

The state lives in Spark's checkpointed state store, so a restarted query resumes with it
and nothing is counted twice.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A checkpoint holds the state of these groups, so another number needs a new checkpoint.
GROUPS = 1024


def first_row_changes(
    stream: DataFrame, keys: Sequence[str], carried: Sequence[str], order: str = "row_seq"
) -> DataFrame:
    """Signed first-row changes: (sign, *keys, order, *carried) per key whose first row changed."""
    keys, columns = list(keys), [*keys, order, *carried]
    rows = stream.select(*columns)
    out_schema = T.StructType([T.StructField("sign", T.IntegerType()), *rows.schema.fields])

    def update(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Rows counted in earlier batches have sign -1: they are taken back if another comes before them.
        first = [pd.read_feather(io.BytesIO(state.get[0])).assign(sign=-1)] if state.exists else []
        changes = []
        for arrived in batches:
            if len(arrived) == 0:
                continue
            known = pd.concat([*first, arrived[columns].assign(sign=1)]).sort_values(order, kind="stable", ignore_index=True)
            later = known.duplicated(keys)
            changes.append(known[later & (known["sign"] == -1)])
            first = [known[~later]]
        if not changes:
            return
        changed = pd.concat([*changes, first[0][first[0]["sign"] == 1]])
        if len(changed):
            stored = io.BytesIO()
            first[0][columns].reset_index(drop=True).to_feather(stored, compression="zstd")
            state.update((stored.getvalue(),))
            yield changed[out_schema.fieldNames()]

    group = F.pmod(F.xxhash64(*keys), F.lit(GROUPS)).alias("__group")
    return rows.select(group, *columns).groupBy("__group").applyInPandasWithState(
        update, out_schema, "first_rows binary", "append", GroupStateTimeout.NoTimeout
    )
