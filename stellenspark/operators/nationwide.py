"""Spread nationwide postings over the states they stand for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellenspark.schema import NATIONWIDE, STATES


def expanded_state(
    state: str | Column = "state",
    states: Sequence[str] = STATES,
    nationwide: str = NATIONWIDE,
) -> Column:
    """Array of the states a row counts in: all `states` for a nationwide row, else itself.

    A null state gives a one-element array holding null, so the row is kept by `explode`.
    """
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s == F.lit(nationwide), F.array(*[F.lit(x) for x in states])).otherwise(
        F.array(s)
    )


def expand_nationwide(
    df: DataFrame,
    state: str = "state",
    states: Sequence[str] = STATES,
    nationwide: str = NATIONWIDE,
) -> DataFrame:
    """Replace each nationwide row by one copy per state; other rows pass unchanged.

    Row count law: output rows = input rows + (len(states) - 1) x nationwide rows.
    """
    cols = [F.col(c) for c in df.columns if c != state]
    return df.select(*cols, F.explode(expanded_state(state, states, nationwide)).alias(state)).select(
        *df.columns
    )


def counts_by_expanded_state(
    counts: DataFrame,
    keys: Sequence[str] = (),
    n: str = "n_rows",
    state: str = "state",
    states: Sequence[str] = STATES,
    nationwide: str = NATIONWIDE,
) -> DataFrame:
    """Spread already aggregated per-state counts over the states and add them up.

    Counting first and expanding afterwards copies one row per (keys, state) group instead
    of every nationwide posting row.
    """
    keys = list(keys)
    spread = counts.select(
        *keys, F.explode(expanded_state(state, states, nationwide)).alias(state), F.col(n)
    )
    return spread.where(F.col(state).isNotNull()).groupBy(*keys, state).agg(
        F.sum(n).cast("long").alias(n)
    )
