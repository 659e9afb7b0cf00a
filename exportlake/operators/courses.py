"""Course-level summaries: engagement, dormant topics, enrollment roles.

Every fact table is aggregated to one row per course before it meets the
course list, so the joins are between small per-course tables and a hot
course never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COURSE_TYPE = "Course Offering"


def course_engagement_summary(org_units: DataFrame, enrollments: DataFrame,
                              access_log: DataFrame, posts: DataFrame,
                              submissions: DataFrame) -> DataFrame:
    """Learners, visits, visitors, posts and submissions per course offering."""
    courses = org_units.where(F.col("type") == COURSE_TYPE).select("orgunitid", "code", "name")
    learners = (enrollments
                .where((F.col("enrollmenttype") == "Enrolled")
                       & (F.lower(F.trim("rolename")) == "learner"))
                .groupBy("orgunitid").agg(F.countDistinct("userid").alias("learners")))
    visits = access_log.distinct().groupBy("orgunitid").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("userid").alias("visitors"))
    post_counts = (posts.dropDuplicates(["postid"]).where(~F.col("isdeleted"))
                   .groupBy("orgunitid").agg(F.count(F.lit(1)).alias("posts")))
    sub_counts = submissions.distinct().groupBy("orgunitid").agg(
        F.count(F.lit(1)).alias("submissions"))
    out = (courses.join(learners, "orgunitid", "left")
           .join(visits, "orgunitid", "left")
           .join(post_counts, "orgunitid", "left")
           .join(sub_counts, "orgunitid", "left")
           .fillna(0, ["learners", "visits", "visitors", "posts", "submissions"]))
    return out.select("orgunitid", "code", "name", "learners", "visits", "visitors", "posts",
                      "submissions")


def learner_course_profile(enrollments: DataFrame, access_log: DataFrame, posts: DataFrame,
                           assignment_summary: DataFrame, submissions: DataFrame) -> DataFrame:
    """Visits, posts, submitted folders, mean score and last activity of every learner in every course.

    Only submissions to the course's live folders count.  Each table is
    brought down to one row per learner and course before they are joined.
    """
    pair = ["orgunitid", "userid"]
    learners = (enrollments.where((F.col("enrollmenttype") == "Enrolled") & (F.lower(F.trim("rolename")) == "learner"))
                .select(*pair).distinct())
    visits = access_log.distinct().groupBy(*pair).agg(F.count("*").alias("visits"), F.max("accessed").alias("visited"))
    # Rows of one post are copies, so its text needn't be read.
    written = (posts.select("postid", *pair, "dateposted", "isdeleted").dropDuplicates(["postid"])
               .where(~F.col("isdeleted")).groupBy(*pair)
               .agg(F.count("*").alias("posts"), F.max("dateposted").alias("posted")))
    live = assignment_summary.where(~F.col("isdeleted")).distinct()
    folders = live.groupBy("orgunitid").agg(F.count("*").alias("folders"))
    percent = F.when(F.col("possiblescore") > 0, 100 * F.col("score") / F.col("possiblescore"))
    handed_in = (submissions.where(F.col("submittertype") == "User").distinct()
                 .join(live.select("orgunitid", "dropboxid", "possiblescore"), ["orgunitid", "dropboxid"])
                 .groupBy("orgunitid", F.col("submitterid").alias("userid"))
                 .agg(F.countDistinct("dropboxid").alias("submitted"), F.avg(percent).alias("mean_pct"),
                      F.max("lastsubmissiondate").alias("handed_in")))
    return (learners.join(visits, pair, "left").join(written, pair, "left").join(handed_in, pair, "left")
            .join(folders, "orgunitid", "left").fillna(0, ["visits", "posts", "folders", "submitted"])
            .select(*pair, "visits", "posts", "folders", "submitted", "mean_pct",
                    F.greatest("visited", "posted", "handed_in").alias("last_activity")))


def dormant_topics(topics: DataFrame, posts: DataFrame) -> DataFrame:
    """Open topics without any live post."""
    live = posts.where(~F.col("isdeleted")).select("topicid", "orgunitid")
    return (topics.where(~F.col("isdeleted"))
            .join(live, ["topicid", "orgunitid"], "left_anti")
            .select("topicid", "orgunitid", "name"))


def enrollment_role_counts(enrollments: DataFrame) -> DataFrame:
    """Enrollment events and enrolled/unenrolled users per course and role."""
    role = F.coalesce(F.lower(F.trim("rolename")), F.lit("unknown"))
    return (enrollments.distinct().withColumn("role", role)
            .groupBy("orgunitid", "role").agg(
                F.count(F.lit(1)).alias("events"),
                F.countDistinct(F.when(F.col("enrollmenttype") == "Enrolled", F.col("userid")))
                .alias("enrolled_users"),
                F.countDistinct(F.when(F.col("enrollmenttype") == "Unenrolled", F.col("userid")))
                .alias("unenrolled_users")))


COURSE_ENGAGEMENT_SUMMARY_SQL = """
WITH c AS (SELECT orgunitid, code, name FROM org_units WHERE type = 'Course Offering'),
     l AS (SELECT orgunitid, count(DISTINCT userid) AS n FROM enrollments
           WHERE enrollmenttype = 'Enrolled' AND lower(trim(rolename)) = 'learner' GROUP BY 1),
     v AS (SELECT orgunitid, count(*) AS n, count(DISTINCT userid) AS u
           FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1),
     p AS (SELECT orgunitid, count(*) AS n FROM (SELECT DISTINCT * FROM posts)
           WHERE NOT isdeleted GROUP BY 1),
     s AS (SELECT orgunitid, count(*) AS n FROM (SELECT DISTINCT * FROM submissions) GROUP BY 1)
SELECT c.orgunitid, c.code, c.name, coalesce(l.n, 0) AS learners, coalesce(v.n, 0) AS visits,
       coalesce(v.u, 0) AS visitors, coalesce(p.n, 0) AS posts, coalesce(s.n, 0) AS submissions
FROM c LEFT JOIN l USING (orgunitid) LEFT JOIN v USING (orgunitid)
LEFT JOIN p USING (orgunitid) LEFT JOIN s USING (orgunitid)
"""

LEARNER_COURSE_PROFILE_SQL = """
WITH l AS (SELECT DISTINCT orgunitid, userid FROM enrollments
           WHERE enrollmenttype = 'Enrolled' AND lower(trim(rolename)) = 'learner'),
     v AS (SELECT orgunitid, userid, count(*) AS n, max(accessed) AS last
           FROM (SELECT DISTINCT * FROM access_log) GROUP BY 1, 2),
     p AS (SELECT orgunitid, userid, count(*) AS n, max(dateposted) AS last
           FROM (SELECT DISTINCT * FROM posts) WHERE NOT isdeleted GROUP BY 1, 2),
     f AS (SELECT DISTINCT * FROM assignment_summary WHERE NOT isdeleted),
     c AS (SELECT orgunitid, count(*) AS n FROM f GROUP BY 1),
     s AS (SELECT s.orgunitid, s.submitterid AS userid, count(DISTINCT s.dropboxid) AS n,
                  avg(100 * s.score / f.possiblescore) FILTER (WHERE f.possiblescore > 0) AS pct,
                  max(s.lastsubmissiondate) AS last
           FROM (SELECT DISTINCT * FROM submissions) s JOIN f USING (orgunitid, dropboxid)
           WHERE s.submittertype = 'User' GROUP BY 1, 2)
SELECT l.orgunitid, l.userid, coalesce(v.n, 0) AS visits, coalesce(p.n, 0) AS posts,
       coalesce(c.n, 0) AS folders, coalesce(s.n, 0) AS submitted, s.pct AS mean_pct,
       greatest(v.last, p.last, s.last) AS last_activity
FROM l LEFT JOIN v USING (orgunitid, userid) LEFT JOIN p USING (orgunitid, userid)
LEFT JOIN s USING (orgunitid, userid) LEFT JOIN c USING (orgunitid)
"""

DORMANT_TOPICS_SQL = """
SELECT t.topicid, t.orgunitid, t.name FROM topics t
WHERE NOT t.isdeleted AND NOT EXISTS (
    SELECT 1 FROM posts p WHERE p.topicid = t.topicid AND p.orgunitid = t.orgunitid
    AND NOT p.isdeleted)
"""

ENROLLMENT_ROLE_COUNTS_SQL = """
SELECT orgunitid, coalesce(lower(trim(rolename)), 'unknown') AS role, count(*) AS events,
       count(DISTINCT userid) FILTER (WHERE enrollmenttype = 'Enrolled') AS enrolled_users,
       count(DISTINCT userid) FILTER (WHERE enrollmenttype = 'Unenrolled') AS unenrolled_users
FROM (SELECT DISTINCT * FROM enrollments) GROUP BY 1, 2
"""
