"""Checks on raw posting loads: dates, validation counts, repeated rows and late rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellenspark.functions.dates import date_status
from stellenspark.operators.benefits import present_benefits
from stellenspark.operators.ordering import earlier_ranges, with_range
from stellenspark.schema import NATIONWIDE, SIZES, STATES


def quality_checks(raw: DataFrame) -> dict[str, Column]:
    """Validation checks as predicates that are true for a failing row."""
    flags = present_benefits(raw)
    all_flags_null = F.lit(True)
    for b in flags:
        all_flags_null = all_flags_null & F.col(b).isNull()
    known_states = list(STATES) + [NATIONWIDE]
    status = date_status("posted_date")
    return {
        "null_posting_id": F.col("posting_id").isNull(),
        "missing_date": status == "missing",
        "invalid_date": status == "invalid",
        "unknown_state": F.col("state").isNotNull() & ~F.col("state").isin(known_states),
        "null_state": F.col("state").isNull(),
        "unknown_company_size": F.col("company_size").isNotNull()
        & ~F.col("company_size").isin(list(SIZES)),
        "null_job_title": F.col("job_title").isNull(),
        "no_flags": all_flags_null,
    }


def quality_report(raw: DataFrame) -> DataFrame:
    """Rows failing each check, with the total row count: one aggregate over the table."""
    checks = quality_checks(raw)
    sums = raw.agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.sum(F.when(pred, 1).otherwise(0)).cast("long").alias(name) for name, pred in checks.items()],
    )
    return sums.unpivot(
        ids=["n_total"], values=list(checks), variableColumnName="check", valueColumnName="n_rows"
    ).select("check", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.col("n_total").cast("long"))


def repeated_rows(raw: DataFrame, order: str = "row_seq") -> DataFrame:
    """Rows equal to an earlier row in every column but `order`.

    Rows are compared by a 128-bit digest of all other columns (null fields compare equal), so
    no text is shuffled. A digest's first `order` value and number of rows are computed by a
    partial-then-final aggregate, and digests of two or more rows are joined back to their rows.
    A group of copies holding a large share of the table is split by adaptive execution's
    skew-join handling rather than landing in one task, as a window over the group would.
    """
    # JSON names every field that is not null, so different rows have different texts.
    text = F.to_json(F.struct(*[c for c in raw.columns if c != order]))
    keyed = raw.select(order, F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("__digest"))
    groups = (
        keyed.groupBy("__digest")
        .agg(F.min(order).alias("first_row_seq"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    return (
        keyed.join(groups, "__digest", "inner")
        .where(F.col(order) != F.col("first_row_seq"))
        .select(order, "first_row_seq", F.col("n_copies").cast("long"))
    )


def running_max_before(
    df: DataFrame, value: str, order: str = "row_seq", n_ranges: int | None = None
) -> DataFrame:
    """`df` plus `high_water`: the largest `value` among rows with a smaller `order`.

    A single window over the whole table would run in one task. Instead rows are put into
    ranges of `order`; each range computes its own running maximum, and the maxima of
    all earlier ranges are carried in from a table with one row per range.
    """
    ranged = with_range(df, [order], n_ranges)
    within = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("__local", F.max(value).over(within))
    per_range = ranged.groupBy("__range").agg(F.max(value).alias("__range_max"))
    carry = per_range.select("__range", F.max("__range_max").over(earlier_ranges()).alias("__carry"))
    return (
        local.join(F.broadcast(carry), "__range", "inner")
        .withColumn("high_water", F.greatest("__local", "__carry"))
        .drop("__range", "__local", "__carry")
    )


def late_rows(days: DataFrame, max_days: int = 7) -> DataFrame:
    """Rows whose posting day lies more than `max_days` before the latest day loaded earlier."""
    hw = running_max_before(days.select("row_seq", "posted_on"), "posted_on")
    late = F.datediff("high_water", "posted_on")
    return (
        hw.where(F.col("posted_on").isNotNull() & (late > max_days))
        .select("row_seq", "posted_on", "high_water", late.cast("int").alias("days_late"))
    )


def size_conflicts(raw: DataFrame) -> DataFrame:
    """Companies whose rows state two or more different company sizes."""
    return (
        raw.where(F.col("company").isNotNull() & F.col("company_size").isNotNull())
        .groupBy("company")
        .agg(
            F.array_sort(F.collect_set("company_size")).alias("sizes"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.size("sizes") >= 2)
        .select("company", "sizes", F.size("sizes").cast("int").alias("n_sizes"), F.col("n_rows").cast("long"))
    )


def portal_combinations(raw: DataFrame) -> DataFrame:
    """Postings per combination of portals they appear on ('indeed|stepstone')."""
    per_posting = (
        raw.where(F.col("posting_id").isNotNull() & F.col("portal").isNotNull())
        .groupBy("posting_id")
        .agg(F.array_sort(F.collect_set("portal")).alias("ps"))
    )
    return per_posting.groupBy(
        F.array_join("ps", "|").alias("portals"), F.size("ps").cast("int").alias("n_portals")
    ).agg(F.count(F.lit(1)).alias("n_postings"))


def top_k(counts: DataFrame, group: Sequence[str], item: str, k: int = 10) -> DataFrame:
    """The k items with the largest n_postings per group, ties by item in code point order."""
    order = Window.partitionBy(*group).orderBy(F.desc("n_postings"), F.asc(item))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*group, F.col("rank").cast("int"), item, F.col("n_postings").cast("long"))
    )
