"""Golden tests on a nine-row hand-made table of postings (made-up rows), checking the
semantics each operator must keep: which row of a posting survives, the three counting
grains, nationwide spreading, rounding of shares and the meaning of unset filters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stellenspark.functions.dates import posting_day
from stellenspark.functions.shares import share_pct
from stellenspark.operators import overview as ov
from stellenspark.operators.benefits import benefit_shares
from stellenspark.operators.dedup import keep_first
from stellenspark.operators.facets import side_facet
from stellenspark.operators.quality import repeated_rows
from stellenspark.operators.requests import PORTAL, RequestMatcher, request_rows
from stellenspark.schema import STATES

COLUMNS = (
    "row_seq long, posting_id string, portal string, posted_date string, country string, state string, "
    "contract_type string, work_time string, experience_required int, job_position string, company string, "
    "company_size string, industry string, job_title string, bonus int, thirteenth_salary int, "
    "home_office int, meals int"
)

# Made-up postings; an empty field is null.
ROWS = [
    (1, "A", "stepstone", "03.03.2025", "Deutschland", "Bayern", "Feste Anstellung", "Vollzeit", 1, "Senior", "Alpha GmbH", "51-250", "IT", "Software Engineer", 1, 0, 1, 0),
    (2, "A", "stepstone", "04.03.2025", "Deutschland", "Berlin", "Feste Anstellung", "Vollzeit", 1, "Senior", "Alpha GmbH", "51-250", "IT", "Architekt", 0, 0, 1, 0),
    (3, "A", "indeed", "04.03.2025", "Deutschland", "Bayern", "Feste Anstellung", "Vollzeit", 1, "Senior", "Alpha GmbH", "51-250", "IT", "Software Engineer", 1, 0, 1, 0),
    (4, "B", "indeed", "1.4.2025", "Deutschland", "bundesweit", "befristet", "Teilzeit", 0, "Junior", "beta AG", "10000+", "Pflege", "Pflegekraft", 0, 1, 0, 0),
    (5, "C", "stepstone", "01.04.2025", "Österreich", "Wien", "Feste Anstellung", "Vollzeit", 1, "Senior", "Öko KG", "0-10", "IT", "Tester", 1, 0, None, 0),
    (6, "D", "stepstone", "15.04.2025", "Deutschland", None, "Praktikum", "Vollzeit, Teilzeit", None, None, None, None, None, "Tester", 0, 0, 1, 0),
    (7, "E", "indeed", "15.04.2025", "Deutschland", "Hessen", "befristet", "Vollzeit", 0, "Junior", "Zeta SE", "unbekannt", "Handel", "Marketing Manager", 0, 0, 0, 0),
    (8, None, "indeed", "02.05.2025", "Deutschland", "Berlin", "Feste Anstellung", "Vollzeit", 1, "Senior", "Zeta SE", "Keine Angaben", "Handel", "Tester", 0, 0, 1, 0),
    (9, None, "indeed", "03.05.2025", "Deutschland", "Berlin", "Feste Anstellung", "Teilzeit", 0, "Junior", "Gamma UG", "11-50", "Handel", "Pädagogik", 1, 1, 1, 1),
]


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(ROWS, COLUMNS).withColumn("posted_on", posting_day("posted_date"))


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [
            ("bonus", "Boni", "Finanzielle Vergütung", 4),
            ("thirteenth_salary", "13. Gehalt", "Finanzielle Vergütung", 6),
            ("home_office", "Homeoffice", "Arbeitsumfeld", 9),
            ("meals", "Verpflegung", "Zusatzleistungen", 15),
        ],
        "benefit string, label string, category string, catalog_ord int",
    )


def _seqs(df):
    return sorted(r.row_seq for r in df.select("row_seq").collect())


def test_one_and_four_digit_dates_agree(mini):
    days = {r.row_seq: r.posted_on for r in mini.collect()}
    assert days[4] == days[5] == dt.date(2025, 4, 1)


def test_first_row_per_posting_and_per_portal(mini):
    assert _seqs(keep_first(mini, ["posting_id"], [])) == [1, 4, 5, 6, 7, 8]
    assert _seqs(keep_first(mini, ["posting_id", "portal"], [])) == [1, 3, 4, 5, 6, 7, 8]


def test_filter_first_then_keep_first(mini):
    berlin = mini.where(F.col("state") == "Berlin")
    assert _seqs(keep_first(berlin, ["posting_id"], [])) == [2, 8]


def test_headline_figures(mini):
    r = ov.kpis(mini).first()
    assert (r.n_postings, r.n_titles, r.n_companies) == (6, 4, 4)


def test_state_counts_spread_nationwide_rows(mini):
    counts = {r.state: r.n_rows for r in ov.state_counts(mini).collect()}
    expected = {s: 1 for s in STATES}
    expected.update({"Berlin": 4, "Bayern": 3, "Hessen": 2, "Wien": 1})
    assert counts == expected
    assert ov.state_count_max(ov.state_counts(mini)).first().max_rows == 4
    only_berlin = {r.state: r.n_rows for r in ov.state_counts(mini.where(F.col("state") == "Berlin")).collect()}
    assert only_berlin == {"Berlin": 3}
    nationwide = ov.state_counts(mini.where(F.col("state") == "bundesweit")).collect()
    assert sorted(r.state for r in nationwide) == sorted(STATES) and all(r.n_rows == 1 for r in nationwide)


def test_size_distribution_keeps_unknown_sizes_unranked(mini):
    got = {r.company_size: (r.size_rank, r.n_postings) for r in ov.size_distribution(mini).collect()}
    assert got == {"0-10": (1, 1), "51-250": (3, 1), "10000+": (8, 1), "Keine Angaben": (9, 1), "unbekannt": (None, 1)}


def test_trend_grains(mini):
    assert ov.portal_trend(mini).count() == 7
    assert ov.portal_trend_raw(mini).count() == 9


def test_benefit_shares_round_and_drop_zero(mini, catalog):
    first = keep_first(mini, ["posting_id"], ["bonus", "thirteenth_salary", "home_office", "meals"])
    got = {r.benefit: (r.share_pct, r.share_text, r.share_rank) for r in benefit_shares(first, catalog).collect()}
    assert got == {
        "home_office": (50.0, "50.00%", 1),
        "bonus": (33.33, "33.33%", 2),
        "thirteenth_salary": (16.67, "16.67%", 3),
    }


def test_share_rounding_ties_to_even(spark):
    row = spark.range(1).select(share_pct(F.lit(1), F.lit(32)).alias("a"), share_pct(F.lit(1), F.lit(0)).alias("b")).first()
    assert row.a == 3.12 and row.b is None


def _requests(spark, **filters):
    base = {
        "request_id": 1, "portals": None, "states": None, "positions": None, "company_sizes": None,
        "industries": None, "months": None, "work_time": None, "experience_required": None, "contract": None,
        "left_title": None, "left_company": None, "right_title": None, "right_company": None,
    }
    base.update(filters)
    schema = (
        "request_id long, portals array<string>, states array<string>, positions array<string>, "
        "company_sizes array<string>, industries array<string>, months array<string>, work_time string, "
        "experience_required int, contract string, left_title string, left_company string, "
        "right_title string, right_company string"
    )
    return spark.createDataFrame([tuple(base.values())], schema)


@pytest.mark.parametrize(
    "filters,expected",
    [
        ({}, [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ({"work_time": "Vollzeit"}, [1, 2, 3, 5, 7, 8]),
        ({"experience_required": 0}, [4, 7, 9]),
        ({"contract": "unbefristet"}, [1, 2, 3, 5, 8, 9]),
        ({"contract": "freelance"}, []),
        ({"months": ["2025-04"]}, [4, 5, 6, 7]),
        ({"states": [], "portals": [], "work_time": ""}, [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ({"states": ["Berlin"], "portals": ["indeed"]}, [8, 9]),
    ],
)
def test_saved_selection_filters(spark, mini, filters, expected):
    rows = mini.withColumn("month", F.date_format("posted_on", "yyyy-MM"))
    got = request_rows(rows, _requests(spark, **filters), ["row_seq"])
    assert _seqs(got) == expected


def test_repeated_rows_are_found_without_joining_their_texts(spark):
    rows = [(1, "a", None), (2, None, "a"), (3, "a", None), (4, "a", ""), (5, "A", None), (6, "a", None), (7, None, "a")]
    found = repeated_rows(spark.createDataFrame(rows, "row_seq long, title string, state string"))
    assert sorted(map(tuple, found.collect())) == [(3, 1, 3), (6, 1, 3), (7, 2, 2)]
    node = found._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    assert "string" not in node.schema().simpleString()


def test_values_offered_by_many_rows_are_matched_once(spark, mini):
    """Rows with one value are combined, so what is matched grows with the values only."""
    requests = _requests(spark, portals=["indeed"])
    often = mini.withColumn("portal", F.lit("indeed")).crossJoin(spark.range(20).select("id"))
    found = RequestMatcher(requests).match_variants(often, [("country", [PORTAL], F.lit("x"))])
    assert [r[1:] for r in found.collect()] == [("country", "x")]


def test_job_titles_offered_by_the_company_of_each_side(spark, mini):
    rows = mini.withColumn("month", F.date_format("posted_on", "yyyy-MM"))
    requests = _requests(spark, positions=["Senior"], industries=["IT", "Handel"], left_company="Alpha GmbH", right_company="")
    found = {(r.side, r.sort_rank, r.value) for r in side_facet(rows, requests, "job_title").collect()}
    right = ["Architekt", "Marketing Manager", "Pädagogik", "Software Engineer", "Tester"]
    left = ["Architekt", "Software Engineer"]
    assert found == {("left", i, v) for i, v in enumerate(left, 1)} | {("right", i, v) for i, v in enumerate(right, 1)}


def test_companies_offered_to_more_requests_than_one_word_holds(spark, mini):
    rows = mini.withColumn("month", F.date_format("posted_on", "yyyy-MM"))
    titles = {0: "Tester", 1: "Architekt", 2: "nobody"}
    one = _requests(spark).drop("request_id", "left_title", "right_title")
    sides = [(i, titles[i % 3], titles[(i + 1) % 3]) for i in range(130)]
    requests = spark.createDataFrame(sides, "request_id long, left_title string, right_title string").crossJoin(one)
    companies = {"Tester": ["Zeta SE", "Öko KG"], "Architekt": ["Alpha GmbH"], "nobody": []}
    found = {(r.request_id, r.side, r.sort_rank, r.value) for r in side_facet(rows, requests, "company").collect()}
    assert found == {
        (i, side, rank, company)
        for i, *chosen in sides
        for side, title in zip(("left", "right"), chosen)
        for rank, company in enumerate(companies[title], 1)
    }
