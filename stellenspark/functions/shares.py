"""Percentages as the dashboard shows them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_pct(part: str | Column, whole: str | Column) -> Column:
    """part / whole as a percentage rounded half-to-even to two decimals (1/32 gives 3.12).

    The two multiplications by 100 stay separate so the double matches the one a pandas
    `(k / n * 100).round(2)` produces before rounding; `rint` rounds ties to even. A zero or
    null whole gives null rather than failing under ANSI mode.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.rint(ratio * F.lit(100.0) * F.lit(100.0)) / F.lit(100.0)


def round2_even(x: str | Column) -> Column:
    """Round a double half-to-even to two decimals."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def share_text(pct: str | Column) -> Column:
    """A percentage with two decimals and a percent sign, such as '3.10%'."""
    return F.format_string("%.2f%%", _col(pct))
