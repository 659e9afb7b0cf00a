"""How likely each enrolled learner is not to return to a course."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exportlake.operators.access import INACTIVITY_CUTOFF, enrolled_learners

PERIOD_DAYS = 30
#: Learners' worth of weight that wider averages have: all courses for a course, a course for its groups.
COURSE_WEIGHT = 2.0
GROUP_WEIGHT = 40.0


def silence_chances(enrollments: DataFrame, access_log: DataFrame, cutoff: dt.datetime = INACTIVITY_CUTOFF,
                    days: int = PERIOD_DAYS) -> DataFrame:
    """(orgunitid, userid, silence_chance): the chance of no visit at or after ``cutoff``.

    Only visits before the cutoff are used.  The last two periods of ``days`` show how
    many of a course's learners stayed away, and how many did so after a period with or
    without a visit; each learner gets the share of those who were in the same position a
    period ago.  Shares of few learners lean on the course's, and those of small
    courses on all courses'.
    """
    def moment(back: int) -> Column:
        return F.to_timestamp_ntz(F.lit((cutoff - dt.timedelta(days=back)).isoformat(sep=" ")))

    recent = access_log.where((F.col("accessed") < moment(0)) & (F.col("accessed") >= moment(2 * days)))
    seen = recent.groupBy("orgunitid", "userid").agg(F.bool_or(F.col("accessed") >= moment(days)).alias("late"),
                                                     F.bool_or(F.col("accessed") < moment(days)).alias("early"))
    learners = (enrolled_learners(enrollments).join(seen, ["orgunitid", "userid"], "left")
                .withColumns({c: (~F.coalesce(c, F.lit(False))).cast("int") for c in ("late", "early")}))
    # From here on, 1 means silent in that period.  Courses are few, so their sums are small tables.
    groups = learners.groupBy("orgunitid", "early").agg(F.sum("late").alias("silent"), F.count("*").alias("n"))
    courses = groups.groupBy("orgunitid").agg((F.sum("silent") + F.sum(F.col("early") * F.col("n"))).alias("silent"),
                                              (2 * F.sum("n")).alias("n"))
    overall = courses.agg((F.sum("silent") / F.sum("n")).alias("overall"))
    course = (courses.join(overall).select("orgunitid", (
        (F.col("silent") + 2 * COURSE_WEIGHT * F.col("overall")) / (F.col("n") + 2 * COURSE_WEIGHT)).alias("course")))
    same = groups.select("orgunitid", F.col("early").alias("late"), "silent", "n")
    own = F.coalesce("silent", F.lit(0)) + GROUP_WEIGHT * F.col("course")
    return (learners.select("orgunitid", "userid", "late").join(course, "orgunitid").join(same, ["orgunitid", "late"], "left")
            .select("orgunitid", "userid", (own / (F.coalesce("n", F.lit(0)) + GROUP_WEIGHT)).alias("silence_chance")))
