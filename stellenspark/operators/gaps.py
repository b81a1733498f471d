"""Days on which a job portal delivered far fewer postings than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKS = (7, 14, 21, 28)


def feed_gaps(trend: DataFrame) -> DataFrame:
    """Days with less than half the median of the same weekday in the four weeks before.

    `trend` has posted_on, portal and n_postings. A portal is judged from four weeks after its first
    day to the last day of any portal; days without postings count 0, so a portal that has stopped
    is still judged. Every day is sent to the four days it is compared with, so days need no order.
    """
    last = trend.agg(F.max("posted_on").alias("last"))
    firsts = trend.groupBy("portal").agg(F.min("posted_on").alias("first")).crossJoin(F.broadcast(last))
    judged = firsts.where(F.date_add("first", WEEKS[-1]) <= F.col("last")).select(
        "portal", F.explode(F.sequence(F.date_add("first", WEEKS[-1]), "last")).alias("posted_on")
    )
    ahead = F.explode(F.array(*[F.lit(d) for d in (0, *WEEKS)])).alias("days")
    sent = trend.select("portal", "posted_on", "n_postings", ahead).select(
        "portal", F.date_add("posted_on", F.col("days")).alias("posted_on"), "days", "n_postings"
    )
    counts = [F.coalesce(F.sum(F.when(F.col("days") == d, F.col("n_postings"))), F.lit(0)).alias(f"before_{d}") for d in (0, *WEEKS)]
    days = judged.join(sent, ["portal", "posted_on"], "left").groupBy("portal", "posted_on").agg(*counts)
    ordered = F.array_sort(F.array(*[F.col(f"before_{d}") for d in WEEKS]))
    usual = (ordered[1] + ordered[2]) / F.lit(2.0)
    return days.select("portal", "posted_on", F.col("before_0").alias("n_postings"), usual.alias("usual")).where(F.col("n_postings") < F.col("usual") / 2)
