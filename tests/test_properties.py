"""Laws the operators keep on real tables: idempotent first rows, the nationwide row
count, segment shares equal to single shares, partition independence, and plans without
Python row functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellenspark.operators.benefits import benefit_shares, present_benefits
from stellenspark.operators.dedup import keep_first
from stellenspark.operators.nationwide import expand_nationwide
from stellenspark.operators.overview import kpis
from stellenspark.operators.segments import Segment, segment_benefit_shares
from stellenspark.plans import benefits as benefit_jobs
from stellenspark.plans import requests as request_jobs
from stellenspark.sources.postings import benefit_catalog, raw_postings


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keep_first_is_idempotent(spark, odd_dir):
    raw = raw_postings(spark, odd_dir)
    once = keep_first(raw, ["posting_id"], ["job_title"])
    twice = keep_first(once, ["posting_id"], ["job_title"])
    assert _rows(once) == _rows(twice)
    assert once.count() == raw.select("posting_id").distinct().count()


def test_nationwide_rows_add_fifteen_each(spark, odd_dir):
    raw = raw_postings(spark, odd_dir)
    n_nationwide = raw.where(F.col("state") == "bundesweit").count()
    assert expand_nationwide(raw.select("row_seq", "state")).count() == raw.count() + 15 * n_nationwide


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = raw_postings(spark, odd_dir)
    assert _rows(kpis(raw)) == _rows(kpis(raw.repartition(13, "company")))
    assert _rows(kpis(raw)) == _rows(kpis(raw.coalesce(1)))


def test_segment_shares_equal_single_shares(spark, odd_dir):
    raw = raw_postings(spark, odd_dir)
    catalog = benefit_catalog(spark, odd_dir)
    title = raw.where(F.col("job_title").isNotNull()).groupBy("job_title").count().orderBy(F.desc("count"), "job_title").first().job_title
    company = raw.where(F.col("company").isNotNull()).groupBy("company").count().orderBy(F.desc("count"), "company").first().company
    segs = [Segment("t", job_title=title), Segment("c", company=company), Segment("all")]
    together = segment_benefit_shares(raw, segs, catalog)
    flags = present_benefits(raw)
    for seg in segs:
        alone = benefit_shares(keep_first(raw.where(seg.predicate()), ["posting_id"], flags), catalog, [], flags)
        assert _rows(together.where(F.col("segment") == seg.name).drop("segment")) == _rows(alone)


def test_batch_plans_run_no_python_per_row(spark, odd_dir):
    for job in (benefit_jobs.benefit_shares, request_jobs.request_kpis, request_jobs.request_benefit_comparison):
        plan = job(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
