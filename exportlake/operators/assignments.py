"""Assignment analytics: completion, lateness, feedback, score statistics.

Submissions carry whole-row repeats and rows whose course differs from their
folder's, so statistics first remove repeats and then match folders on both
``dropboxid`` and ``orgunitid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlake.functions.formats import hours_between

SCORE_BUCKETS = 10
# Relative accuracy parameter of percentile_approx: rank error <= n / accuracy.
QUANTILE_ACCURACY = 10_000


def _learner_pairs(enrollments: DataFrame) -> DataFrame:
    return (enrollments
            .where((F.col("enrollmenttype") == "Enrolled")
                   & (F.lower(F.trim("rolename")) == "learner"))
            .select("orgunitid", "userid").distinct())


def _matched(submissions: DataFrame, assignment_summary: DataFrame,
             *folder_cols: str) -> DataFrame:
    folders = assignment_summary.select("dropboxid", "orgunitid", *folder_cols)
    return submissions.distinct().join(folders, ["dropboxid", "orgunitid"])


def assignment_completion(assignment_summary: DataFrame, submissions: DataFrame,
                          enrollments: DataFrame) -> DataFrame:
    """Enrolled learners, submitters and learners who submitted, per live folder."""
    folders = assignment_summary.where(~F.col("isdeleted")).select("dropboxid", "orgunitid")
    learners = _learner_pairs(enrollments)
    learner_counts = learners.groupBy("orgunitid").agg(F.count(F.lit(1)).alias("learners"))
    submitters = (submissions.where(F.col("submittertype") == "User")
                  .select("dropboxid", "orgunitid", F.col("submitterid").alias("userid"))
                  .distinct())
    submitter_counts = submitters.groupBy("dropboxid", "orgunitid").agg(
        F.count(F.lit(1)).alias("submitters"))
    both = (submitters.join(learners, ["orgunitid", "userid"])
            .groupBy("dropboxid", "orgunitid")
            .agg(F.count(F.lit(1)).alias("submitted_learners")))
    out = (folders.join(learner_counts, "orgunitid", "left")
           .join(submitter_counts, ["dropboxid", "orgunitid"], "left")
           .join(both, ["dropboxid", "orgunitid"], "left")
           .fillna(0, ["learners", "submitters", "submitted_learners"]))
    return out.select(
        "dropboxid", "orgunitid", "learners", "submitters", "submitted_learners",
        F.when(F.col("learners") > 0, F.col("submitted_learners") / F.col("learners"))
        .alias("completion_rate"))


def late_submissions(assignment_summary: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per folder with a due date: submissions, late ones and the worst delay."""
    subs = submissions.where(F.col("lastsubmissiondate").isNotNull())
    matched = _matched(subs, assignment_summary.where(F.col("duedate").isNotNull()),
                       "duedate")
    is_late = F.col("lastsubmissiondate") > F.col("duedate")
    return (matched.groupBy("dropboxid", "orgunitid", "duedate").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count(F.when(is_late, 1)).alias("late"),
        F.max(F.when(is_late, hours_between(F.col("duedate"),
                                            F.col("lastsubmissiondate")))).alias("max_hours_late"))
        .select("dropboxid", "orgunitid", "duedate", "submissions", "late",
                (F.col("late") / F.col("submissions")).alias("late_share"),
                "max_hours_late"))


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of each key's non-null values, as (key, median).

    Values are first counted by their whole part, which tells in which whole part
    the middle values lie; only the values there are put in order.  So no task
    sorts or holds all values of a frequent key.
    """
    values = values.where(F.col(value).isNotNull()).select(key, F.floor(value).alias("whole"), value)
    in_order = Window.partitionBy(key).orderBy("whole")
    counts = (values.groupBy(key, "whole").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(in_order) - F.col("n"))
              .withColumn("total", F.sum("n").over(Window.partitionBy(key))))
    # Ranks from 0 of the one or two values in the middle.
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = (counts.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low))
              .select(key, "whole", "before", low.alias("low"), high.alias("high")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy(key, "whole").orderBy(value)) - 1
    return (values.join(middle, [key, "whole"]).withColumn("rank", rank)
            .where(F.col("rank").between(F.col("low"), F.col("high")))
            .groupBy(key).agg(F.avg(value).alias("median")))


def feedback_read_rate(submissions: DataFrame) -> DataFrame:
    """Graded submissions per course split by whether feedback was read."""
    graded = submissions.distinct().where(F.col("isgraded") & F.col("orgunitid").isNotNull())
    read = F.col("feedbackisread")
    hours = F.when(read & F.col("feedbackreaddate").isNotNull()
                   & F.col("lastsubmissiondate").isNotNull(),
                   hours_between(F.col("lastsubmissiondate"), F.col("feedbackreaddate")))
    out = graded.groupBy("orgunitid").agg(
        F.count(F.lit(1)).alias("graded"),
        F.count(F.when(read, 1)).alias("read"),
        F.count(F.when(~read, 1)).alias("unread"),
        F.count(F.when(read.isNull(), 1)).alias("unknown"))
    medians = exact_medians(graded.withColumn("hours", hours), "orgunitid", "hours")
    return out.join(medians, "orgunitid", "left").select(
        "orgunitid", "graded", "read", "unread", "unknown",
        F.when((F.col("read") + F.col("unread")) > 0,
               F.col("read") / (F.col("read") + F.col("unread"))).alias("read_rate"),
        F.col("median").alias("median_hours_to_read"))


def score_distribution(assignment_summary: DataFrame, submissions: DataFrame) -> DataFrame:
    """Ten-bucket histogram of score percentages per folder; over-scores in 10."""
    matched = _matched(submissions.where(F.col("score").isNotNull()),
                       assignment_summary.where(F.col("possiblescore") > 0),
                       "possiblescore")
    pct = F.lit(100.0) * F.col("score") / F.col("possiblescore")
    bucket = (F.when(pct < 100, F.floor(pct / 10))
              .when(pct == 100, F.lit(SCORE_BUCKETS - 1))
              .otherwise(F.lit(SCORE_BUCKETS)))
    return (matched.withColumn("bucket", bucket.cast("int"))
            .groupBy("dropboxid", "bucket").agg(F.count(F.lit(1)).alias("submissions")))


def assignment_score_stats(assignment_summary: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count, mean, min, max and sample deviation of scores per folder."""
    matched = _matched(submissions.where(F.col("score").isNotNull()), assignment_summary,
                       "possiblescore")
    out = matched.groupBy("dropboxid").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp("score").alias("stddev_score"),
        F.first("possiblescore").alias("possiblescore"))
    return out.select(
        "dropboxid", "scored", "mean_score", "min_score", "max_score", "stddev_score",
        F.when(F.col("possiblescore") != 0,
               F.lit(100.0) * F.col("mean_score") / F.col("possiblescore")).alias("mean_pct"))


def approx_score_quantiles(submissions: DataFrame,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile score per folder in one aggregation pass.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    returns values that occur in the data, with rank error at most
    n / ``accuracy``.
    """
    scored = submissions.where(F.col("score").isNotNull())
    q = scored.groupBy("dropboxid").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return q.select("dropboxid", "scored", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"))


ASSIGNMENT_COMPLETION_SQL = """
WITH f AS (SELECT dropboxid, orgunitid FROM assignment_summary WHERE NOT isdeleted),
     l AS (SELECT DISTINCT orgunitid, userid FROM enrollments
           WHERE enrollmenttype = 'Enrolled' AND lower(trim(rolename)) = 'learner'),
     s AS (SELECT DISTINCT dropboxid, orgunitid, submitterid AS userid FROM submissions
           WHERE submittertype = 'User'),
     lc AS (SELECT orgunitid, count(*) AS n FROM l GROUP BY 1),
     sc AS (SELECT dropboxid, orgunitid, count(*) AS n FROM s GROUP BY 1, 2),
     bc AS (SELECT s.dropboxid, s.orgunitid, count(*) AS n FROM s
            JOIN l ON s.orgunitid = l.orgunitid AND s.userid = l.userid GROUP BY 1, 2)
SELECT f.dropboxid, f.orgunitid, coalesce(lc.n, 0) AS learners, coalesce(sc.n, 0) AS submitters,
       coalesce(bc.n, 0) AS submitted_learners,
       CASE WHEN coalesce(lc.n, 0) > 0 THEN coalesce(bc.n, 0) / lc.n END AS completion_rate
FROM f LEFT JOIN lc ON f.orgunitid = lc.orgunitid
LEFT JOIN sc ON f.dropboxid = sc.dropboxid AND f.orgunitid = sc.orgunitid
LEFT JOIN bc ON f.dropboxid = bc.dropboxid AND f.orgunitid = bc.orgunitid
"""

LATE_SUBMISSIONS_SQL = """
WITH m AS (SELECT s.*, a.duedate FROM (SELECT DISTINCT * FROM submissions) s
           JOIN assignment_summary a ON s.dropboxid = a.dropboxid AND s.orgunitid = a.orgunitid
           WHERE s.lastsubmissiondate IS NOT NULL AND a.duedate IS NOT NULL)
SELECT dropboxid, orgunitid, duedate, count(*) AS submissions,
       count(*) FILTER (WHERE lastsubmissiondate > duedate) AS late,
       count(*) FILTER (WHERE lastsubmissiondate > duedate) / count(*) AS late_share,
       max((epoch_us(lastsubmissiondate) - epoch_us(duedate)) / 3600000000.0)
           FILTER (WHERE lastsubmissiondate > duedate) AS max_hours_late
FROM m GROUP BY 1, 2, 3
"""

FEEDBACK_READ_RATE_SQL = """
WITH g AS (SELECT * FROM (SELECT DISTINCT * FROM submissions)
           WHERE isgraded AND orgunitid IS NOT NULL)
SELECT orgunitid, count(*) AS graded,
       count(*) FILTER (WHERE feedbackisread) AS read,
       count(*) FILTER (WHERE NOT feedbackisread) AS unread,
       count(*) FILTER (WHERE feedbackisread IS NULL) AS unknown,
       CASE WHEN count(feedbackisread) > 0
            THEN count(*) FILTER (WHERE feedbackisread) / count(feedbackisread) END AS read_rate,
       median((epoch_us(feedbackreaddate) - epoch_us(lastsubmissiondate)) / 3600000000.0)
           FILTER (WHERE feedbackisread AND feedbackreaddate IS NOT NULL
                   AND lastsubmissiondate IS NOT NULL) AS median_hours_to_read
FROM g GROUP BY orgunitid
"""

SCORE_DISTRIBUTION_SQL = """
WITH m AS (SELECT 100.0 * s.score / a.possiblescore AS pct, s.dropboxid
           FROM (SELECT DISTINCT * FROM submissions) s
           JOIN assignment_summary a ON s.dropboxid = a.dropboxid AND s.orgunitid = a.orgunitid
           WHERE s.score IS NOT NULL AND a.possiblescore > 0)
SELECT dropboxid,
       CAST(CASE WHEN pct < 100 THEN floor(pct / 10) WHEN pct = 100 THEN 9 ELSE 10 END AS INTEGER)
           AS bucket,
       count(*) AS submissions
FROM m GROUP BY 1, 2
"""

ASSIGNMENT_SCORE_STATS_SQL = """
SELECT s.dropboxid, count(*) AS scored, avg(s.score) AS mean_score, min(s.score) AS min_score,
       max(s.score) AS max_score, stddev_samp(s.score) AS stddev_score,
       CASE WHEN any_value(a.possiblescore) <> 0
            THEN 100.0 * avg(s.score) / any_value(a.possiblescore) END AS mean_pct
FROM (SELECT DISTINCT * FROM submissions) s
JOIN assignment_summary a ON s.dropboxid = a.dropboxid AND s.orgunitid = a.orgunitid
WHERE s.score IS NOT NULL GROUP BY s.dropboxid
"""
