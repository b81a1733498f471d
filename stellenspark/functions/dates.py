"""Posting-day parsing and month formatting as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stellenspark.schema import GERMAN_MONTHS

# day.month.year: 1-2 digit day and month, 4-digit year, single dots, nothing else.
GERMAN_DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def posting_day(text: str | Column) -> Column:
    """The date written in German day.month.year form, or null.

    `try_to_date` returns null for impossible calendar dates such as 31.02.2025 instead of
    failing the job under ANSI mode; the pattern check rejects two-digit years and any other
    layout that the lenient parser would otherwise accept.
    """
    t = _col(text)
    return F.when(t.rlike(GERMAN_DATE_PATTERN), F.try_to_date(t, "d.M.yyyy"))


def date_status(text: str | Column) -> Column:
    """'missing' for null or empty text, 'ok' for a valid date, 'invalid' otherwise."""
    t = _col(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing"))
        .when(posting_day(t).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def month_key(day: str | Column) -> Column:
    """The month of a date as yyyy-MM text."""
    return F.date_format(_col(day), "yyyy-MM")


def month_label(day: str | Column) -> Column:
    """German label of a date's month, such as 'März 2025'.

    Spark's MMMM pattern follows the JVM locale, so the names come from a fixed array.
    """
    d = _col(day)
    names = F.array(*[F.lit(m) for m in GERMAN_MONTHS])
    return F.concat_ws(" ", F.element_at(names, F.month(d)), F.date_format(d, "yyyy"))


def month_label_from_key(key: str | Column) -> Column:
    """German label of a yyyy-MM month key."""
    return month_label(F.to_date(F.concat(_col(key), F.lit("-01"))))
