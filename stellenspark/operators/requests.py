"""Saved dashboard filter selections ("requests") applied to posting rows in bulk.

A request sets any of nine filters. Rather than pairing every posting row with every
request and testing the predicate (a cross join), each filter dimension gets a small
index built from the requests table alone:

* `wild`: the ids of requests that leave the dimension unset, and
* `by_value`: for each value some request selects, the ids of the requests selecting it.

A row's value is looked up in each dimension's index, giving the requests that accept it
on that dimension; the requests that accept the row are the intersection over all
dimensions. The index size depends only on the requests table (its ids and selected
values), never on the postings, and it is computed once per query as a scalar subquery.
Rows matching no request drop out before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellenspark.schema import CONTRACT_ALIASES


@dataclass(frozen=True)
class FilterDim:
    """One filter of a saved selection: the request column and the row column it tests."""

    name: str
    request_column: str
    row_column: str
    kind: str  # 'list', 'text', 'int' or 'contract'

    def accepted_values(self) -> Column:
        """Values the request lets pass, as array<string>; null when the filter is unset.

        An unknown contract alias gives an empty array: the filter is set and keeps nothing.
        """
        c = F.col(self.request_column)
        if self.kind == "list":
            return F.when(c.isNotNull() & (F.size(c) > 0), c)
        if self.kind == "text":
            return F.when(c.isNotNull() & (c != ""), F.array(c))
        if self.kind == "int":
            return F.when(c.isNotNull(), F.array(c.cast("string")))
        if self.kind == "contract":
            mapped = F.array().cast(T.ArrayType(T.StringType()))
            for alias, stored in reversed(list(CONTRACT_ALIASES.items())):
                mapped = F.when(c == F.lit(alias), F.array(*[F.lit(s) for s in stored])).otherwise(
                    mapped
                )
            return F.when(c.isNotNull() & (c != ""), mapped)
        raise ValueError(f"unknown filter kind {self.kind}")

    def row_value(self) -> Column:
        c = F.col(self.row_column)
        return c.cast("string") if self.kind == "int" else c


PORTAL = FilterDim("portal", "portals", "portal", "list")
STATE = FilterDim("state", "states", "state", "list")
MONTH = FilterDim("month", "months", "month", "list")
INDUSTRY = FilterDim("industry", "industries", "industry", "list")
POSITION = FilterDim("position", "positions", "job_position", "list")
COMPANY_SIZE = FilterDim("company_size", "company_sizes", "company_size", "list")
WORK_TIME = FilterDim("work_time", "work_time", "work_time", "text")
EXPERIENCE = FilterDim("experience_required", "experience_required", "experience_required", "int")
CONTRACT = FilterDim("contract", "contract", "contract_type", "contract")

# The six multi-select dropdowns, each offering the values left by the other five.
LIST_DIMS: tuple[FilterDim, ...] = (PORTAL, STATE, MONTH, INDUSTRY, POSITION, COMPANY_SIZE)
ALL_DIMS: tuple[FilterDim, ...] = LIST_DIMS + (WORK_TIME, EXPERIENCE, CONTRACT)

SIDES = ("left", "right")

# What the two sides of the comparison page select, by (side, row column).
SIDE_DIMS: dict[tuple[str, str], FilterDim] = {
    (side, column): FilterDim(f"{side}_{name}", f"{side}_{name}", column, "text")
    for side in SIDES
    for name, column in (("title", "job_title"), ("company", "company"))
}

INDEX_COLUMN = "__request_index"
_WORD = 64


def request_positions(requests: DataFrame) -> DataFrame:
    """Requests numbered 0.. by id: each request's bit position in the masks."""
    # One window over the saved selections only; the postings never pass through it.
    order = Window.orderBy("request_id")
    return requests.withColumn("__pos", (F.row_number().over(order) - 1).cast("int"))


def request_index(requests: DataFrame, n_words: int, dims: Sequence[FilterDim] = ALL_DIMS) -> DataFrame:
    """The request index: one row with one struct column, `__request_index`.

    Request k owns bit k % 64 of word k // 64. For each dimension d the struct's `masks`
    hold `d_wild`, the words of the requests leaving d unset, and `d_by_value`, a map from
    each selected value to the words of the requests accepting it (those selecting it plus
    the wild ones). It is computed from one scan of the requests table, so it grows with the
    requests and their selected values only, never with the postings.
    """
    req = request_positions(requests)
    entries = F.array(
        *[F.struct(F.lit(d.name).alias("dim"), d.accepted_values().alias("vals")) for d in dims]
    )
    long = req.select("request_id", "__pos", F.inline(entries))
    keyed = long.select(
        "dim",
        "__pos",
        F.explode(
            F.when(F.col("vals").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
                F.col("vals")
            )
        ).alias("value"),
        F.col("vals").isNull().alias("wild"),
    ).where(F.col("wild") | F.col("value").isNotNull())
    groups = keyed.groupBy("dim", "value", "wild").agg(F.collect_set("__pos").alias("pos"))
    # Each dimension's wild requests accept every value; at most one row per (dimension,
    # selected value), so this window stays within the small index.
    wild_pos = F.max(F.when(F.col("wild"), F.col("pos"))).over(Window.partitionBy("dim"))
    groups = groups.withColumn(
        "pos",
        F.when(F.col("wild"), F.col("pos")).otherwise(
            F.array_union("pos", F.coalesce(wild_pos, F.array().cast("array<int>")))
        ),
    )
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    words = F.transform(
        F.sequence(F.lit(0), F.lit(n_words - 1)),
        lambda w: F.aggregate(
            F.col("pos"),
            zero,
            lambda acc, p: acc.bitwiseOR(
                F.when(
                    F.floor(p / _WORD) == w, F.call_function("shiftleft", one, p % _WORD)
                ).otherwise(zero)
            ),
        ),
    )
    groups = groups.withColumn("words", words)
    no_words = F.array(*[zero for _ in range(n_words)])
    fields = []
    for d in dims:
        is_d = F.col("dim") == F.lit(d.name)
        fields.append(
            F.coalesce(F.max(F.when(is_d & F.col("wild"), F.col("words"))), no_words).alias(
                f"{d.name}_wild"
            )
        )
        fields.append(
            F.map_from_entries(
                F.collect_list(F.when(is_d & ~F.col("wild"), F.struct("value", "words")))
            ).alias(f"{d.name}_by_value")
        )
    return groups.agg(F.struct(F.struct(*fields).alias("masks")).alias(INDEX_COLUMN))


def accepting_words(dims: Sequence[FilterDim], n_words: int, index: Column) -> list[Column]:
    """Per mask word, the AND over `dims` of the words of the requests accepting the row.

    A row's value picks its words from each dimension's map, falling back to the wild
    words for values no request selects and for null values. The lookups and ANDs are
    plain expressions, compiled into the scan's generated code.
    """
    per_dim = []
    for dim in dims:
        v = dim.row_value()
        hit = F.when(v.isNotNull(), F.element_at(index["masks"][f"{dim.name}_by_value"], v))
        per_dim.append(F.coalesce(hit, index["masks"][f"{dim.name}_wild"]))
    result = []
    for w in range(n_words):
        word = None
        for arr in per_dim:
            x = F.element_at(arr, w + 1)
            word = x if word is None else word.bitwiseAND(x)
        result.append(word)
    return result


class RequestMatcher:
    """Matches posting rows to saved selections; the index is built once per matcher.

    Every match made by one matcher shares the same broadcast index and positions table,
    so a job matching several row sets (the dropdowns of one page) builds them once. It knows
    the filters `dims`.
    """

    def __init__(self, requests: DataFrame, dims: Sequence[FilterDim] = ALL_DIMS):
        # The number of saved selections fixes the mask width; only a count reaches the driver.
        self.n_words = max(1, -(-requests.count() // _WORD))
        self.index = F.broadcast(request_index(requests, self.n_words, dims))
        self.positions = request_positions(requests).select("__pos", "request_id")

    def match(
        self,
        rows: DataFrame,
        dims: Sequence[FilterDim] = ALL_DIMS,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """(request_id, *keep) for every selection and row passing the selection's `dims` filters.

        The one-row index is broadcast to every task (a join with a single row adds
        columns and multiplies nothing). Each row ANDs one word per dimension; rows whose
        words are all zero drop out at once, and the set bits of the others become bit
        positions, then request ids by joining the selections' positions (one row per
        selection; adaptive execution broadcasts it when its measured size allows).
        """
        keep = list(rows.columns if keep is None else keep)
        indexed = rows.crossJoin(self.index)
        words = F.array(*accepting_words(dims, self.n_words, F.col(INDEX_COLUMN)))
        nonzero = indexed.select(*keep, F.posexplode(words).alias("__w", "__mask")).where(
            F.col("__mask") != 0
        )
        bits = nonzero.select(
            *keep, "__w", "__mask", F.explode(F.sequence(F.lit(0), F.lit(_WORD - 1))).alias("__b")
        ).where(F.call_function("shiftright", F.col("__mask"), F.col("__b")).bitwiseAND(F.lit(1)) == 1)
        at = bits.select((F.col("__w") * _WORD + F.col("__b")).alias("__pos"), *keep)
        return at.join(self.positions, "__pos", "inner").select("request_id", *keep)


    def match_variants(
        self,
        rows: DataFrame,
        variants: Sequence[tuple[str, Sequence[FilterDim], Column]],
    ) -> DataFrame:
        """Distinct (request_id, variant, value) for several filter variants in one pass over `rows`.

        Each variant names the dimensions it applies and the row value it reports. The
        words of each dimension are looked up once per row and ANDed per variant, so one
        scan and one match serve every variant (for instance the six dropdowns, each
        ignoring its own dimension). Rows whose value is null report nothing.

        The words of all rows with one value are ORed before they become request ids, so
        memory and shuffles grow with the distinct values, not with the rows.
        """
        index = F.col(INDEX_COLUMN)
        used = {d.name: d for _, dims, _ in variants for d in dims}
        per_dim = rows.crossJoin(self.index).select(
            "*",
            *[
                F.coalesce(
                    F.when(d.row_value().isNotNull(), F.element_at(index["masks"][f"{d.name}_by_value"], d.row_value())),
                    index["masks"][f"{d.name}_wild"],
                ).alias(f"__d_{name}")
                for name, d in used.items()
            ],
        )
        words = [f"__w{w}" for w in range(self.n_words)]
        entries = []
        for vname, dims, value in variants:
            accepted = [
                reduce(Column.bitwiseAND, [F.element_at(F.col(f"__d_{d.name}"), w + 1) for d in dims]).alias(word)
                for w, word in enumerate(words)
            ]
            entries.append(F.struct(F.lit(vname).alias("variant"), value.cast("string").alias("value"), *accepted))
        found = per_dim.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
        by_value = found.groupBy("variant", "value").agg(*[F.bit_or(word).alias(word) for word in words])
        # A value can be offered to every request: few bytes here, many rows below.
        n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = by_value.select("variant", "value", F.array(*words).alias("__words")).repartition(n, "variant", "value")
        in_order = F.array_sort(F.collect_list(F.struct("__pos", "request_id")))
        ids = self.positions.agg(in_order["request_id"].alias("__ids"))

        def accepts(_: Column, pos: Column) -> Column:
            word = F.element_at("__words", F.shiftright(pos, 6) + 1)
            return F.call_function("shiftright", word, pos % _WORD).bitwiseAND(F.lit(1)) == 1

        accepting = F.array_distinct(F.filter("__ids", accepts))
        return spread.crossJoin(F.broadcast(ids)).select(F.explode(accepting).alias("request_id"), "variant", "value")


def match_requests(
    rows: DataFrame,
    requests: DataFrame,
    dims: Sequence[FilterDim] = ALL_DIMS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """(request_id, *keep) for every selection and row passing the selection's `dims` filters."""
    return RequestMatcher(requests).match(rows, dims, keep)


def request_rows(
    rows: DataFrame, requests: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """The rows each saved selection keeps under all nine filters, tagged with request_id."""
    return match_requests(rows, requests, ALL_DIMS, keep)


def side_rows(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Request rows tagged with each comparison side ('left', 'right') they belong to.

    A side keeps the request's rows whose job title and company equal the side's, each
    only when set (non-null, non-empty); the sides may overlap, so a row can be tagged
    twice. The requests table is joined by id; adaptive execution broadcasts it when its
    measured size allows.
    """
    def cond(title: str, company: str) -> Column:
        t, c = F.col(title), F.col(company)
        t_ok = t.isNull() | (t == "") | (F.col("job_title") == t)
        c_ok = c.isNull() | (c == "") | (F.col("company") == c)
        return t_ok & c_ok

    segs = requests.select("request_id", "left_title", "left_company", "right_title", "right_company")
    tagged = pairs.join(segs, "request_id", "inner")
    sides = F.array_compact(
        F.array(
            F.when(cond("left_title", "left_company"), F.lit("left")),
            F.when(cond("right_title", "right_company"), F.lit("right")),
        )
    )
    return tagged.select(*pairs.columns, F.explode(sides).alias("side"))


def requests_by_side(requests: DataFrame) -> DataFrame:
    """(request_id, side) for both sides of every request."""
    return requests.select(
        "request_id", F.explode(F.array(*[F.lit(s) for s in SIDES])).alias("side")
    )
