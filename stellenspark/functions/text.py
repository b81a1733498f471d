"""Text predicates and captions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not Unicode white space; (?U) makes Java's \S follow the Unicode
# White_Space property, so spaces, tabs and no-break spaces all count as blank.
_NON_BLANK = r"(?U)\S"


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds nothing but white space."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | ~col.rlike(_NON_BLANK)


def segment_caption(n: str | Column) -> Column:
    """Caption shown above a comparison chart: 'Betrifft hier N Jobs'."""
    col = F.col(n) if isinstance(n, str) else n
    return F.format_string("Betrifft hier %d Jobs", col)
