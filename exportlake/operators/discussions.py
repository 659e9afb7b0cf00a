"""Discussion analytics: posting activity, threads, top posters, latency.

Posts carry whole-row repeats (a repeated postid is always a full copy), so
every query first removes them with ``distinct`` (or ``dropDuplicates`` on
``postid`` where only one copy per id matters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlake.functions.formats import hours_between
from exportlake.functions.text import html_to_text

TOP_POSTERS = 5


def _live_posts(posts: DataFrame) -> DataFrame:
    return posts.dropDuplicates(["postid"]).where(~F.col("isdeleted"))


def course_posting_activity(posts: DataFrame) -> DataFrame:
    """Posts, threads, posters, replies and the posting span per course."""
    return _live_posts(posts).groupBy("orgunitid").agg(
        F.count(F.lit(1)).alias("posts"),
        F.countDistinct("threadid").alias("threads"),
        F.countDistinct("userid").alias("posters"),
        F.count(F.when(F.col("isreply"), 1)).alias("replies"),
        F.min("dateposted").alias("first_post"),
        F.max("dateposted").alias("last_post"))


def thread_stats(posts: DataFrame) -> DataFrame:
    """Size, replies, participants and active span of each thread."""
    stats = posts.dropDuplicates(["postid"]).groupBy("threadid").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("parentpostid").alias("replies"),
        F.countDistinct("userid").alias("participants"),
        F.min("dateposted").alias("started"),
        F.max("dateposted").alias("last_post"))
    return stats.withColumn("active_hours", hours_between(F.col("started"), F.col("last_post")))


def top_posters_per_course(posts: DataFrame, top: int = TOP_POSTERS) -> DataFrame:
    """The ``top`` most active posters of each course (ties: smaller userid).

    Posts are counted per (course, user) first; the ranking window then runs
    over one row per poster, and Spark applies the rank limit inside each
    window partition before the full sort.
    """
    counts = (_live_posts(posts).where(F.col("userid").isNotNull())
              .groupBy("orgunitid", "userid").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("orgunitid").orderBy(F.desc("posts"), F.asc("userid"))
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("orgunitid", F.col("rank").cast("int").alias("rank"), "userid", "posts"))


def reply_latency(posts: DataFrame) -> DataFrame:
    """Time from a thread's first post to its first reply."""
    unique = posts.dropDuplicates(["postid"])
    starts = unique.where(F.col("postid") == F.col("threadid")).select(
        "threadid", "orgunitid", F.col("dateposted").alias("started"))
    replies = (unique.where(F.col("parentpostid").isNotNull()
                            & (F.col("postid") != F.col("threadid")))
               .groupBy("threadid").agg(F.min("dateposted").alias("first_reply")))
    return starts.join(replies, "threadid").select(
        "threadid", "orgunitid", "first_reply",
        hours_between(F.col("started"), F.col("first_reply")).alias("first_reply_hours"))


def html_cleanup_posts(posts: DataFrame) -> DataFrame:
    """Every message as plain, normalized text (one row per postid).

    Text extraction needs an HTML tokenizer, so it runs in an Arrow-batched
    pandas UDF; empty messages skip it.
    """
    unique = posts.select("postid", "message").dropDuplicates(["postid"])
    needs_parse = unique.where(F.col("message").isNotNull() & (F.col("message") != ""))
    empty = unique.where(F.col("message").isNull() | (F.col("message") == ""))
    return (needs_parse.select("postid", html_to_text(F.col("message")).alias("text"))
            .unionByName(empty.select("postid", F.lit("").alias("text"))))


COURSE_POSTING_ACTIVITY_SQL = """
SELECT orgunitid, count(*) AS posts, count(DISTINCT threadid) AS threads,
       count(DISTINCT userid) AS posters, count(*) FILTER (WHERE isreply) AS replies,
       min(dateposted) AS first_post, max(dateposted) AS last_post
FROM (SELECT DISTINCT * FROM posts) WHERE NOT isdeleted GROUP BY orgunitid
"""

THREAD_STATS_SQL = """
SELECT threadid, count(*) AS posts, count(parentpostid) AS replies,
       count(DISTINCT userid) AS participants, min(dateposted) AS started,
       max(dateposted) AS last_post,
       (epoch_us(max(dateposted)) - epoch_us(min(dateposted))) / 3600000000.0 AS active_hours
FROM (SELECT DISTINCT * FROM posts) GROUP BY threadid
"""

TOP_POSTERS_PER_COURSE_SQL = """
WITH c AS (SELECT orgunitid, userid, count(*) AS posts
           FROM (SELECT DISTINCT * FROM posts)
           WHERE NOT isdeleted AND userid IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY orgunitid ORDER BY posts DESC, userid) AS rank
           FROM c)
SELECT orgunitid, CAST(rank AS INTEGER) AS rank, userid, posts FROM r WHERE rank <= 5
"""

REPLY_LATENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM posts),
     s AS (SELECT threadid, orgunitid, dateposted AS started FROM d WHERE postid = threadid),
     r AS (SELECT threadid, min(dateposted) AS first_reply FROM d
           WHERE parentpostid IS NOT NULL AND postid <> threadid GROUP BY threadid)
SELECT s.threadid, s.orgunitid, r.first_reply,
       (epoch_us(r.first_reply) - epoch_us(s.started)) / 3600000000.0 AS first_reply_hours
FROM s JOIN r ON s.threadid = r.threadid
"""
