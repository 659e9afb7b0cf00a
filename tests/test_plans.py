"""Physical plans keep the properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from exportlake import jobs
from exportlake.llm import spelling
from exportlake.operators import access
from exportlake.plans.loading import only_archives
from exportlake.sources.archives import csv_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_several_tasks_parse_archives(spark, sf001):
    files = spark.read.parquet(f"{sf001}/export_files.parquet")
    assert csv_records(files).select(F.spark_partition_id()).distinct().count() > 1
    plan = _plan(csv_records(only_archives(files, [1, 2, 3])))
    assert re.search(r"FileScan parquet \[file_id#\d+L?,content#\d+\]", plan)
    assert "IN (1,2,3)" in plan


def test_post_counts_leave_message_text_alone(spark, sf001):
    for job in (jobs.thread_stats, jobs.course_posting_activity, jobs.top_posters_per_course, jobs.reply_latency,
                jobs.course_engagement_summary):
        assert "message" not in _plan(job(spark, sf001))


def test_aggregations_are_partial_and_stay_in_the_jvm(spark, sf001):
    log = spark.read.parquet(f"{sf001}/access_log.parquet")
    for df in (access.daily_course_access(log), access.user_sessions(log),
               jobs.approx_daily_visitors(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_" in plan or "HashAggregate" in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(jobs.posts_report_all_courses(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    posts = [s for s in schemas if "postid" in s][0]
    assert "message" not in posts and "lasteditdate" not in posts


def test_session_windows_partition_by_user_and_hour(spark, sf001):
    plan = _plan(access.user_sessions(spark.read.parquet(f"{sf001}/access_log.parquet")))
    assert re.search(r"hashpartitioning\(userid#\d+L, bucket#\d+", plan)


def test_sessions_with_tied_visit_times(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 9, 1, 8, 0)
    t1 = t0 + dt.timedelta(hours=2)
    # Made-up visits: two at the same time (different source) open a session.
    rows = [(1, 7, t1, "Web"), (1, 7, t1, None), (1, 7, t0, "Web"),
            (1, 8, t1 + dt.timedelta(minutes=30), "Mobile")]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        df = spark.createDataFrame(order, "userid bigint, orgunitid bigint, "
                                          "accessed timestamp_ntz, source string")
        got = sorted(tuple(r) for r in access.user_sessions(df.repartition(3)).collect())
        assert got == [(1, t0, t0, 1, 1), (1, t1, t1 + dt.timedelta(minutes=30), 3, 2)]


def test_neighbourhoods_of_words_are_shuffled(spark, tmp_path):
    spark.createDataFrame([("harbour", 9), ("harbor", 2)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert "Broadcast" not in _plan(pairs)
    assert sorted(map(tuple, pairs.collect())) == [("harbor", "harbour", 9), ("harbour", "harbor", 2)]
