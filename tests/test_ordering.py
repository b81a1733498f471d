"""Positions, running counts and running maxima computed across several ranges equal a
plain sequential computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stellenspark.operators.ordering import positions, ranks, running_count
from stellenspark.operators.quality import running_max_before


def _made_up_rows(n: int, seed: int):
    rnd = random.Random(seed)
    keys = rnd.sample(range(10 * n), n)
    return [(k, rnd.choice(["a", "clear", "b"]), dt.date(2025, 1, 1) + dt.timedelta(days=rnd.randint(0, 90)) if rnd.random() > 0.1 else None) for k in keys]


def test_positions_match_sorted_order(spark):
    rows = _made_up_rows(500, 1)
    df = spark.createDataFrame(rows, "k long, action string, day date")
    got = {r.k: r.pos for r in positions(df, ["k"], n_ranges=7).collect()}
    assert got == {k: i for i, k in enumerate(sorted(r[0] for r in rows))}


def test_ranks_match_sorted_groups_of_very_different_size(spark):
    rnd = random.Random(4)
    names = ["", "Ä", "z", "Zoo", "é", "日本"] + [f"firm {i}" for i in range(900)]
    groups = {"all": names, "few": rnd.sample(names, 5), "one": ["z"]}
    rows = [(g, v, 1) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v string, other int")
    values = df.select("v").distinct()
    got = {(r.g, r.v): r.place for r in ranks(df, ["g"], "v", values, "place", n_ranges=9).collect()}
    assert got == {(g, v): i for g, values in groups.items() for i, v in enumerate(sorted(values), 1)}
    assert ranks(df.where("g = 'none'"), ["g"], "v", values).count() == 0


def test_running_count_matches_sequential(spark):
    rows = _made_up_rows(400, 2)
    df = spark.createDataFrame(rows, "k long, action string, day date")
    got = {r.k: r.segment for r in running_count(df, ["k"], F.col("action") == "clear", "segment", n_ranges=5).collect()}
    seen, want = 0, {}
    for k, action, _ in sorted(rows):
        seen += action == "clear"
        want[k] = seen
    assert got == want


def test_running_max_before_matches_sequential(spark):
    rows = _made_up_rows(400, 3)
    df = spark.createDataFrame(rows, "row_seq long, action string, posted_on date")
    got = {r.row_seq: r.high_water for r in running_max_before(df, "posted_on", n_ranges=6).collect()}
    best, want = None, {}
    for k, _, day in sorted(rows):
        want[k] = best
        if day is not None and (best is None or day > best):
            best = day
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_large_tables_get_exact_positions_and_maxima(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(60_000).selectExpr("(id * 7919) % 60013 as row_seq", "repeat('x', 50) as other")
        placed = positions(rows, ["row_seq"]).select("row_seq", "pos").toPandas().sort_values("row_seq")
        assert (placed.pos.to_numpy() == range(60_000)).all()
        counted = running_count(rows, ["row_seq"], F.col("row_seq") % 3 == 0, "n").toPandas().sort_values("row_seq")
        assert (counted.n == (counted.row_seq % 3 == 0).cumsum()).all()
        highest = running_max_before(rows.withColumn("v", F.hash("row_seq")), "v").toPandas().sort_values("row_seq")
        assert (highest.high_water.iloc[1:].to_numpy() == highest.v.cummax().iloc[:-1].to_numpy()).all()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
