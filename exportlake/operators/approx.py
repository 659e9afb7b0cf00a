"""Approximate, mergeable visit statistics for frequent runs over the whole log.

Distinct counts use HyperLogLog sketches: ``approx_count_distinct`` for a
single grouping, and DataSketches HLL binaries (``hll_sketch_agg`` /
``hll_union_agg``) where per-day sketches are merged into weeks without
rescanning the log.  Sketches are built with partial aggregation, so a hot
course or day is combined inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exportlake.functions.formats import week_start

# Relative standard deviation of approx_count_distinct (1% -> ~3% at 3 sigma).
DISTINCT_RSD = 0.01
# log2 of the HLL sketch's bucket count: 2^14 buckets, ~0.8% standard error.
HLL_LG_K = 14
# Courses at or above this share of all visits are reported.
TOP_COURSE_MIN_SHARE = 0.01


def approx_distinct_learners(access_log: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors per course."""
    return access_log.groupBy("orgunitid").agg(
        F.approx_count_distinct("userid", rsd).cast("double").alias("visitors_estimate"))


def approx_daily_visitors(access_log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per day and per the day's Monday-started week.

    One HLL sketch is built per day; the week estimate merges the sketches of
    the week's days, so weeks (or any range of days) never rescan the log.
    """
    daily = (access_log.select(F.to_date("accessed").alias("day"), "userid")
             .groupBy("day").agg(F.hll_sketch_agg("userid", lg_k).alias("sketch")))
    weekly = (daily.withColumn("week", week_start(F.col("day")))
              .groupBy("week").agg(F.hll_union_agg("sketch", True).alias("week_sketch")))
    return (daily.withColumn("week", week_start(F.col("day")))
            .join(weekly, "week")
            .select("day",
                    F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"),
                    F.hll_sketch_estimate("week_sketch").cast("double").alias("week_estimate")))


def approx_top_courses(access_log: DataFrame, min_share: float = TOP_COURSE_MIN_SHARE) -> DataFrame:
    """All courses with at least ``min_share`` of the visits, and their visit counts.

    Visits are counted with a partially aggregated group-by: each task keeps
    one counter per course it has seen, so memory is bounded by the number of
    courses, not rows, and the counts are exact (zero estimation error).  The
    total is summed over these counters, never over the log again.
    """
    counts = access_log.groupBy("orgunitid").agg(F.count(F.lit(1)).alias("visits"))
    total = counts.agg(F.sum("visits")).scalar()
    return (counts.where(F.col("visits") >= total * F.lit(min_share))
            .select("orgunitid", F.col("visits").cast("double").alias("visits_estimate")))
