"""Approximate queries stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from exportlake import jobs


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_learners_within_5_percent(spark, folder):
    est = jobs.approx_distinct_learners(spark, folder)
    exact = (spark.read.parquet(f"{folder}/access_log.parquet")
             .groupBy("orgunitid").agg(F.countDistinct("userid").alias("n")))
    for r in est.join(exact, "orgunitid", "full_outer").collect():
        assert abs(r.visitors_estimate - r.n) <= 0.05 * r.n


def test_daily_visitors_within_5_percent(spark, folder):
    log = spark.read.parquet(f"{folder}/access_log.parquet").withColumn(
        "day", F.to_date("accessed"))
    exact_day = log.groupBy("day").agg(F.countDistinct("userid").alias("d"))
    exact_week = (log.withColumn("week", F.to_date(F.date_trunc("week", "day")))
                  .groupBy("week").agg(F.countDistinct("userid").alias("w")))
    got = (jobs.approx_daily_visitors(spark, folder)
           .withColumn("week", F.to_date(F.date_trunc("week", "day")))
           .join(exact_day, "day").join(exact_week, "week").collect())
    assert got
    for r in got:
        assert abs(r.visitors_estimate - r.d) <= 0.05 * r.d
        assert abs(r.week_estimate - r.w) <= 0.05 * r.w


def test_top_courses_bounds(spark, folder):
    log = spark.read.parquet(f"{folder}/access_log.parquet")
    n = log.count()
    exact = {r.orgunitid: r["count"] for r in log.groupBy("orgunitid").count().collect()}
    got = {r.orgunitid: r.visits_estimate for r in jobs.approx_top_courses(spark, folder).collect()}
    assert {c for c, count in exact.items() if count > 0.01 * n} <= set(got)
    for course, est in got.items():
        assert exact[course] >= 0.005 * n
        assert abs(est - exact[course]) <= 0.001 * n


def test_score_quantiles_rank_error(spark, folder):
    subs = spark.read.parquet(f"{folder}/submissions.parquet").where(F.col("score").isNotNull())
    groups = {}
    for r in subs.select("dropboxid", "score").collect():
        groups.setdefault(r.dropboxid, []).append(r.score)
    for r in jobs.approx_score_quantiles(spark, folder).collect():
        values = sorted(groups[r.dropboxid])
        n = len(values)
        assert r.scored == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert got in values[lo - 1:hi]
