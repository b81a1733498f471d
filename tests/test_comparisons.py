"""Laws of the jobs on employers, the star schema, single selections and phrases, on small rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stellenspark.operators.overview import rows_with_state_count
from stellenspark.operators.phrases import stated_values
from stellenspark.operators.selection import Selection
from stellenspark.operators.star import postings_with_subtotals, with_values, write_star
from stellenspark.plans.employers import counts_per_group, market_benchmark, merger_comparison
from stellenspark.plans.ingest import ingest, read_postings
from stellenspark.plans.overview import SOUTHERN_SUMMER, selected_overview
from stellenspark.plans.star import FILTERED
from stellenspark.session import run_folder
from stellenspark.sources.postings import raw_postings, table_path, with_posting_day

# Made-up postings: row_seq, posting_id, industry, company, job_title, bonus, meals.
ROWS = [
    (1, "p1", "IT", "A", "Koch", 1, 0),
    (2, "p1", "IT", "A", "Koch", 0, 1),  # a later row of p1
    (3, "p2", "IT", "A", "Koch", None, 1),
    (4, "p3", "IT", "B", "Koch", 1, 1),
    (5, "p4", "IT", "B", "Arzt", 0, 1),
    (6, None, "IT", "C", "Arzt", 1, 0),
    (7, None, "IT", "C", "Arzt", 0, 0),  # the same posting, as both lack an id
    (8, "p5", "Bau", "A", "Maler", 1, 1),
]
SCHEMA = "row_seq long, posting_id string, industry string, company string, job_title string, bonus int, meals int"
BENEFITS = ["bonus", "meals"]


def benchmark(spark, rows) -> dict:
    counts = counts_per_group(spark.createDataFrame(rows, SCHEMA), ["industry", "company"], BENEFITS)
    return {(r.industry, r.company, r.benefit): r for r in market_benchmark(counts, BENEFITS).collect()}


def test_employer_is_compared_with_all_others(spark):
    found = benchmark(spark, ROWS)
    a = found["IT", "A", "bonus"]
    assert (a.n_postings, a.share_pct, a.market_postings, a.market_share_pct, a.gap_pct) == (2, 50.0, 3, 66.67, -16.67)
    alone = found["Bau", "A", "meals"]
    assert (alone.share_pct, alone.market_postings, alone.market_share_pct, alone.gap_pct) == (100.0, 0, None, None)


def test_own_postings_never_change_the_market(spark):
    more = ROWS + [(100 + i, f"new{i}", "IT", "A", "Koch", 1, 1) for i in range(9)]
    before, after = benchmark(spark, ROWS), benchmark(spark, more)
    for benefit in BENEFITS:
        old, new = before["IT", "A", benefit], after["IT", "A", benefit]
        assert old.n_postings != new.n_postings
        assert (old.market_postings, old.market_share_pct) == (new.market_postings, new.market_share_pct)


def test_merger_weighs_the_buyers_rates_by_the_targets_postings(spark):
    counts = counts_per_group(spark.createDataFrame(ROWS, SCHEMA), ["company", "job_title"], BENEFITS)
    found = {(r.company, r.benefit): tuple(r)[2:] for r in merger_comparison(counts, "B", BENEFITS).collect()}
    # A shares one title with B and has two postings of it; C shares the other one.
    assert found == {
        ("A", "bonus"): (1, 2, 50.0, 100.0),
        ("A", "meals"): (1, 2, 50.0, 100.0),
        ("C", "bonus"): (1, 1, 100.0, 0.0),
        ("C", "meals"): (1, 1, 0.0, 100.0),
    }


def test_facts_and_dimensions_give_back_the_postings(spark, odd_dir):
    rows, folder = with_posting_day(raw_postings(spark, odd_dir)), run_folder(spark, "star-test")
    write_star(rows, FILTERED, folder)
    for name in FILTERED:
        table = spark.read.parquet(f"{folder}/{name}")
        assert table.count() == table.select("key").distinct().count() == rows.select(name).dropna().distinct().count()
    back = with_values(spark, spark.read.parquet(f"{folder}/facts"), FILTERED, folder).select(rows.columns)
    assert back.exceptAll(rows).count() == rows.exceptAll(back).count() == 0


def test_selected_months_are_all_that_is_read(spark, tiny_dir):
    root = run_folder(spark, "selection-test")
    ingest(spark, table_path(tiny_dir, "job_postings_raw"), root)
    rows = read_postings(spark, root).where(SOUTHERN_SUMMER.condition())
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [month" in plan and "2025-07" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "In(portal" in plan.split("PushedFilters")[1]
    files = read_postings(spark, root).where(SOUTHERN_SUMMER.condition()).select(F.input_file_name().alias("f")).distinct().collect()
    assert files and all(any(f"month={m}/" in r.f for m in SOUTHERN_SUMMER.months) for r in files)


def test_selection_without_rows_or_filters(spark, tiny_dir):
    root = run_folder(spark, "selection-test")
    ingest(spark, table_path(tiny_dir, "job_postings_raw"), root)
    nothing = selected_overview(spark, root, Selection(contract="unknown alias")).collect()
    assert sorted((r.figure, r.category, r.n) for r in nothing) == [("kpi", c, 0) for c in ("companies", "postings", "titles")]
    stored = read_postings(spark, root)
    assert stored.where(Selection().condition()).count() == stored.count()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Homeoffice ist nicht möglich", "0"),
        ("HOME-OFFICE!", "1"),
        ("Bonität, kein Homeofficeplatz", None),
        ("Homeoffice ist\n- nicht\u00a0möglich, Homeoffice", "0"),
        ("Homeoffice ist<br>nicht möglich", "1"),
        ("home office, Homeoffice ist nicht möglich", "1"),
        ("", None),
        (None, None),
    ],
)
def test_first_and_longest_phrase_decides(spark, text, expected):
    # Made-up wordings; the last one has no words and never occurs.
    phrases = [(1, "home_office", "1", "Homeoffice"), (2, "home_office", "0", "Homeoffice ist nicht möglich"), (3, "home_office", "1", "Home-Office"), (4, "home_office", "9", "--")]
    found = stated_values(
        spark.createDataFrame([(1, text)], "ad_id long, ad_text string"),
        spark.createDataFrame(phrases, "phrase_id long, field string, value string, phrase string"),
        "ad_id",
        "ad_text",
        ["home_office"],
    ).collect()
    assert (found[0].home_office if found else None) == expected


def test_rows_stay_where_they_are_for_few_states(spark):
    rows = spark.createDataFrame([(1, "Bayern"), (2, "bundesweit"), (3, None)], "row_seq long, state string")
    counted = rows_with_state_count(rows)
    assert {(r.state, r.n_rows) for r in counted.where("row_seq != 2").collect()} == {("Bayern", 2), (None, None)}
    assert "BroadcastHashJoin" in counted._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        large = rows_with_state_count(rows)
        assert "SortMergeJoin" in large._jdf.queryExecution().executedPlan().toString()
        assert sorted(large.collect(), key=str) == sorted(counted.collect(), key=str)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_subtotals_count_each_posting_once_without_copying_facts(spark):
    facts = spark.createDataFrame(
        [("a", 1, 5), ("a", 1, 6), ("a", 2, 5), ("b", 1, None), (None, 1, 5), (None, 1, 5), (None, 3, None)],
        "posting_id string, x long, y long",
    )
    counts = postings_with_subtotals(facts, ["x", "y"])
    assert {tuple(r) for r in counts.collect()} == {
        (None, None, 3), (1, None, 3), (2, None, 1), (3, None, 1), (None, 5, 2), (None, 6, 1), (1, 5, 2), (1, 6, 1), (2, 5, 1),
    }
    assert counts.count() == 9
    # Expand would copy every fact once per subset before any of them is dropped.
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
