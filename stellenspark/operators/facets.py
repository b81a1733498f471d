"""Cross-filtered dropdown options: the values a dropdown still offers under the other filters.

The six multi-select dropdowns ignore their own selection and also contract, working time
and experience. The company and job-title dropdowns of the comparison page apply every
filter but position, plus the other dropdown of their side.

Every posting row is matched once against all saved selections at a time, and the matches are
combined per offered value before anything is shuffled. All six list dropdowns come from one
match over the rows, and both comparison dropdowns from another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellenspark.functions.dates import month_label_from_key
from stellenspark.operators.ordering import ranks
from stellenspark.operators.overview import size_rank
from stellenspark.operators.requests import (
    CONTRACT,
    EXPERIENCE,
    LIST_DIMS,
    POSITION,
    SIDE_DIMS,
    SIDES,
    STATE,
    WORK_TIME,
    FilterDim,
    RequestMatcher,
)
from stellenspark.schema import HOME_COUNTRY, SIZES

LIST_FACET_NAMES = tuple(d.name for d in LIST_DIMS)


def _code_point_rank(keys: Sequence[str]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("value").asc()))


def _offered_value(dim: FilterDim) -> Column:
    """The value a row offers in `dim`'s dropdown (null when it offers none)."""
    v = F.col(dim.row_column)
    if dim is STATE:
        return F.when(F.col("country") == HOME_COUNTRY, v)
    if dim.name == "company_size":
        return F.when(v.isin(list(SIZES)), v)
    return v


def list_facets(
    rows: DataFrame,
    requests: DataFrame,
    names: Sequence[str] = LIST_FACET_NAMES,
    matcher: RequestMatcher | None = None,
) -> DataFrame:
    """Options of the multi-select dropdowns `names`: (request_id, facet, value, label, sort_rank).

    Values sort by code point, except months (by key, with German labels) and company
    sizes (the nine known classes only, in size order).
    """
    matcher = matcher or RequestMatcher(requests)
    variants = [
        (d.name, [o for o in LIST_DIMS if o is not d], _offered_value(d))
        for d in LIST_DIMS
        if d.name in names
    ]
    options = matcher.match_variants(rows, variants).withColumnRenamed("variant", "facet")
    label = F.when(F.col("facet") == "month", month_label_from_key("value")).otherwise(F.col("value"))
    rank = F.when(F.col("facet") == "company_size", size_rank("value")).otherwise(
        _code_point_rank(["request_id", "facet"])
    )
    return options.select(
        "request_id", "facet", "value", label.alias("label"), rank.cast("int").alias("sort_rank")
    )


def list_facet(rows: DataFrame, requests: DataFrame, dim: FilterDim) -> DataFrame:
    """Options of one multi-select dropdown per request: (request_id, value, label, sort_rank)."""
    return list_facets(rows, requests, [dim.name]).drop("facet")


# Filters the comparison dropdowns apply: everything but position.
COMPARISON_DIMS: tuple[FilterDim, ...] = tuple(d for d in LIST_DIMS if d is not POSITION) + (
    WORK_TIME,
    EXPERIENCE,
    CONTRACT,
)


def side_facets(
    rows: DataFrame,
    requests: DataFrame,
    values: Sequence[str] = ("company", "job_title"),
    matcher: RequestMatcher | None = None,
) -> DataFrame:
    """Options of the comparison dropdowns: (request_id, facet, side, value, label, sort_rank).

    facet 'company': companies given the side's job title; facet 'job_title': job titles
    given the side's company. The other dropdown's selection applies only when set.
    """
    matcher = matcher or RequestMatcher(requests, COMPARISON_DIMS + tuple(SIDE_DIMS.values()))
    other = {"company": "job_title", "job_title": "company"}
    variants = [
        (f"{side} {facet}", [*COMPARISON_DIMS, SIDE_DIMS[side, other[facet]]], F.col(facet))
        for facet in values
        for side in SIDES
    ]
    side_and_facet = F.split("variant", " ")
    options = matcher.match_variants(rows, variants).select(
        "request_id", side_and_facet[1].alias("facet"), side_and_facet[0].alias("side"), "value"
    )
    offered = rows.select(F.explode(F.array(*values)).alias("value")).where("value is not null").distinct()
    ranked = ranks(options, ["request_id", "facet", "side"], "value", offered, "sort_rank")
    return ranked.select("request_id", "facet", "side", "value", F.col("value").alias("label"), "sort_rank")


def side_facet(rows: DataFrame, requests: DataFrame, value: str) -> DataFrame:
    """Options of one comparison dropdown per request and side."""
    return side_facets(rows, requests, [value]).drop("facet")
