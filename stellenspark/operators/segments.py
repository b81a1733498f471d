"""Comparison segments: postings of a job title and/or a company, side by side.

Segments may overlap, so a row is tagged with every segment it belongs to (one scan, an
`explode` of the matching names) and deduplication is keyed by (segment, posting).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellenspark.functions.text import segment_caption
from stellenspark.operators.benefits import first_offered, offered_mask, present_benefits, shares_from_masks
from stellenspark.operators.dedup import count_postings


@dataclass(frozen=True)
class Segment:
    """A named set of postings: an exact job title and/or an exact company; both optional."""

    name: str
    job_title: str | None = None
    company: str | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.job_title:
            cond = cond & (F.col("job_title") == F.lit(self.job_title))
        if self.company:
            cond = cond & (F.col("company") == F.lit(self.company))
        return cond


def tag_segments(df: DataFrame, segments: Sequence[Segment], col: str = "segment") -> DataFrame:
    """Rows of `df` once per segment they belong to, with the segment's name in `col`."""
    names = F.array_compact(
        F.array(*[F.when(s.predicate(), F.lit(s.name)) for s in segments])
    )
    # Rows in no segment are dropped by a plain filter first, which reaches the scan.
    in_any = reduce(lambda a, b: a | b, [s.predicate() for s in segments])
    return df.where(in_any).select("*", F.explode(names).alias(col))


def segment_benefit_shares(
    df: DataFrame, segments: Sequence[Segment], catalog: DataFrame, col: str = "segment"
) -> DataFrame:
    """Benefit shares of each segment's first rows per posting; empty segments give no rows."""
    flags = present_benefits(df)
    rows = df.select("row_seq", "posting_id", "job_title", "company", offered_mask(flags).alias("offered"))
    first = first_offered(tag_segments(rows, segments, col), [col, "posting_id"])
    return shares_from_masks(first, catalog, [col], flags)


def title_segment_rows(df: DataFrame, titles: DataFrame, col: str = "segment") -> DataFrame:
    """Rows whose job title equals one of the distinct `titles` exactly, tagged with it.

    Distinct titles cannot overlap under exact equality, so an equi-join tags each row
    with at most one segment and no row is copied.
    """
    segs = titles.select(F.col("title").alias(col)).distinct()
    return df.join(segs, df["job_title"] == segs[col], "inner")


def title_segment_counts(df: DataFrame, titles: DataFrame, col: str = "segment") -> DataFrame:
    """Distinct postings per title segment, 0 for a segment without rows, with its caption."""
    segs = titles.select(F.col("title").alias(col)).distinct()
    counts = count_postings(title_segment_rows(df.select("posting_id", "job_title"), titles, col), [col])
    return (
        segs.join(counts, col, "left")
        .select(col, F.coalesce("n_postings", F.lit(0)).cast("long").alias("n_postings"))
        .withColumn("caption", segment_caption("n_postings"))
    )
