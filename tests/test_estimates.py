"""Estimating jobs stay within their error bounds of the exact figures."""

from __future__ import annotations

from stellenspark.plans import explore, overview


def _close(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


def test_approx_kpis_within_five_percent(spark, tiny_dir):
    exact = overview.kpis(spark, tiny_dir).first()
    est = explore.approx_kpis(spark, tiny_dir).first()
    assert _close(est.n_postings_est, exact.n_postings)
    assert _close(est.n_titles_est, exact.n_titles)
    assert _close(est.n_companies_est, exact.n_companies)


def test_approx_portal_trend_keys_exact_and_counts_close(spark, odd_dir):
    exact = {(r.posted_on, r.portal): r.n_postings for r in overview.portal_trend(spark, odd_dir).collect()}
    est = {(r.posted_on, r.portal): r.n_postings_est for r in explore.approx_portal_trend(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[k], exact[k]) for k in exact)


def test_approx_companies_per_title(spark, odd_dir):
    from stellenspark.sources.postings import raw_postings
    from pyspark.sql import functions as F

    exact = {
        r.job_title: r.n
        for r in raw_postings(spark, odd_dir)
        .where(F.col("job_title").isNotNull())
        .groupBy("job_title")
        .agg(F.count_distinct("company").alias("n"))
        .collect()
    }
    est = {r.job_title: r.n_companies_est for r in explore.approx_companies_per_title(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[k], exact[k]) for k in exact)
