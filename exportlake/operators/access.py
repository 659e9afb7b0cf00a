"""Course-visit analytics over the access log.

The access log is the largest table and is skewed: one course can hold a
large share of all rows and a few integration accounts visit every course.
Every aggregation here is a hash aggregate with a partial (map-side) step, so
a hot course or user is combined inside each task before the shuffle; the
session split avoids a window over a whole user's history (see
``user_sessions``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlake.functions.formats import week_start

SESSION_GAP_MINUTES = 30

# Start of the last thirty days of the term.
INACTIVITY_CUTOFF = dt.datetime(2026, 11, 18, 0, 0, 0)


def enrolled_learners(enrollments: DataFrame) -> DataFrame:
    """Distinct (orgunitid, userid) of learners enrolled in a course."""
    return (enrollments
            .where((F.col("enrollmenttype") == "Enrolled")
                   & (F.lower(F.trim("rolename")) == "learner"))
            .select("orgunitid", "userid").distinct())


def daily_course_access(access_log: DataFrame) -> DataFrame:
    """Visits (distinct rows) and distinct visitors per course and day."""
    visits = access_log.distinct().withColumn("day", F.to_date("accessed"))
    return visits.groupBy("orgunitid", "day").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("userid").alias("visitors"))


def learner_last_access(access_log: DataFrame) -> DataFrame:
    """First and last visit and the number of visits per user and course."""
    return access_log.distinct().groupBy("userid", "orgunitid").agg(
        F.min("accessed").alias("first_access"),
        F.max("accessed").alias("last_access"),
        F.count(F.lit(1)).alias("visits"))


def inactive_learners(enrollments: DataFrame, access_log: DataFrame,
                      cutoff: dt.datetime = INACTIVITY_CUTOFF) -> DataFrame:
    """Enrolled learners with no visit to their course at or after ``cutoff``."""
    last = access_log.groupBy("orgunitid", "userid").agg(
        F.max("accessed").alias("last_access"))
    cut = F.to_timestamp_ntz(F.lit(cutoff.isoformat(sep=" ")))
    return (enrolled_learners(enrollments)
            .join(last, ["orgunitid", "userid"], "left")
            .where(F.col("last_access").isNull() | (F.col("last_access") < cut))
            .select("orgunitid", "userid", "last_access"))


def weekly_active_learners(access_log: DataFrame) -> DataFrame:
    """Distinct visitors per course and Monday-started week."""
    return (access_log
            .select("orgunitid", "userid", week_start(F.col("accessed")).alias("week_start"))
            .groupBy("orgunitid", "week_start")
            .agg(F.countDistinct("userid").alias("active_users")))


def user_sessions(access_log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES,
                  bucket: str = "hour") -> DataFrame:
    """Split each user's visits into sessions broken by gaps over ``gap_minutes``.

    A window over a user's whole history would put every visit of a hot
    account into one task.  Instead the visits are cut into time buckets
    (``bucket``, a ``date_trunc`` unit): windows run per (user, bucket), and
    the only cross-bucket facts needed, the last visit and the last session
    start before each bucket, come from a window over the small per-bucket
    summary.  The session of a visit is named by its start time.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    # One shuffle by (user, bucket) serves both the removal of repeated rows
    # (the bucket is a function of the row) and the per-bucket windows.
    visits = (access_log
              .select("userid", "orgunitid", "accessed", "source",
                      F.date_trunc(bucket, "accessed").alias("bucket"))
              .repartition("userid", "bucket")
              .distinct()
              .drop("source"))
    in_bucket = Window.partitionBy("userid", "bucket").orderBy("accessed")
    marked = visits.withColumn("prev", F.lag("accessed").over(in_bucket))

    per_bucket = marked.groupBy("userid", "bucket").agg(
        F.max("accessed").alias("bucket_last"),
        F.min("accessed").alias("bucket_first"))
    across = Window.partitionBy("userid").orderBy("bucket")
    carried = per_bucket.select(
        "userid", "bucket",
        F.lag("bucket_last").over(across).alias("carried_prev"))

    starts = (marked.join(carried, ["userid", "bucket"])
              .withColumn("prev", F.coalesce("prev", "carried_prev"))
              .withColumn("is_start",
                          F.col("prev").isNull() | (F.col("accessed") > F.col("prev") + gap)))
    # A RANGE frame gives visits with equal times the same frame, so a start
    # among tied visits labels all of them whatever order the ties come in.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn(
        "open_start", F.max(F.when(F.col("is_start"), F.col("accessed"))).over(running))

    bucket_starts = starts.groupBy("userid", "bucket").agg(
        F.max(F.when(F.col("is_start"), F.col("accessed"))).alias("last_start"))
    prior = across.rowsBetween(Window.unboundedPreceding, -1)
    carried_start = bucket_starts.select(
        "userid", "bucket", F.max("last_start").over(prior).alias("carried_start"))

    labelled = (starts.join(carried_start, ["userid", "bucket"])
                .withColumn("session_start", F.coalesce("open_start", "carried_start")))
    return labelled.groupBy("userid", "session_start").agg(
        F.max("accessed").alias("session_end"),
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("orgunitid").alias("courses"),
    ).select("userid", "session_start", "session_end", "visits", "courses")


DAILY_COURSE_ACCESS_SQL = """
SELECT orgunitid, CAST(accessed AS DATE) AS day, count(*) AS visits,
       count(DISTINCT userid) AS visitors
FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1, 2
"""

LEARNER_LAST_ACCESS_SQL = """
SELECT userid, orgunitid, min(accessed) AS first_access, max(accessed) AS last_access,
       count(*) AS visits
FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1, 2
"""

INACTIVE_LEARNERS_SQL = """
WITH l AS (SELECT DISTINCT orgunitid, userid FROM enrollments
           WHERE enrollmenttype = 'Enrolled' AND lower(trim(rolename)) = 'learner'),
     a AS (SELECT orgunitid, userid, max(accessed) AS last_access FROM access_log GROUP BY 1, 2)
SELECT l.orgunitid, l.userid, a.last_access FROM l
LEFT JOIN a ON l.orgunitid = a.orgunitid AND l.userid = a.userid
WHERE a.last_access IS NULL OR a.last_access < TIMESTAMP '2026-11-18 00:00:00'
"""

WEEKLY_ACTIVE_LEARNERS_SQL = """
SELECT orgunitid, CAST(date_trunc('week', accessed) AS DATE) AS week_start,
       count(DISTINCT userid) AS active_users
FROM access_log GROUP BY 1, 2
"""

USER_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM access_log),
     g AS (SELECT *, CASE WHEN lag(accessed) OVER (PARTITION BY userid ORDER BY accessed) IS NULL
                    OR accessed > lag(accessed) OVER (PARTITION BY userid ORDER BY accessed)
                                  + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s FROM d),
     n AS (SELECT *, sum(s) OVER (PARTITION BY userid ORDER BY accessed
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT userid, min(accessed) AS session_start, max(accessed) AS session_end,
       count(*) AS visits, count(DISTINCT orgunitid) AS courses
FROM n GROUP BY userid, sid
"""
