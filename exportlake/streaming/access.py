"""Streaming jobs over the access log.

Each job reads the access log as a file stream (any split of the rows into
files and micro-batches gives the same final result) and keeps its output
current after every micro-batch.  Stateful operators keep their state in the
checkpoint, so a restarted job resumes where it stopped without counting a
row twice; outputs are either Spark's exactly-once file sink or a table whose
folders are named by batch id, so a repeated batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exportlake.operators.access import SESSION_GAP_MINUTES
from exportlake.streaming.core import DEFAULT_LATENESS, AppendLog, KeyedLog, VersionedTable, run_to_end

ACCESS_COLUMNS = ("userid", "orgunitid", "accessed", "source")


def access_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> KeyedLog:
    """Per-course daily visit counts (repeats included), updated every batch.

    The aggregation has no watermark: a row is counted however late it
    arrives.  Its state holds one counter per course and day.
    """
    counts = (stream.groupBy("orgunitid", F.to_date("accessed").alias("day"))
              .agg(F.count(F.lit(1)).alias("visits")))
    table = KeyedLog(stream.sparkSession, out_dir, "orgunitid bigint, day date, visits bigint",
                     ["orgunitid", "day"])
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)
    return table


def access_dedup(stream: DataFrame, out_dir: str, checkpoint: str) -> str:
    """Append each distinct access row once.

    A repeat is dropped however late it arrives, and no other row is, so the
    state holds every distinct row seen (use the RocksDB state store for large
    logs).  The file sink commits each batch exactly once.
    """
    distinct = stream.dropDuplicates(list(ACCESS_COLUMNS))
    run_to_end(distinct.writeStream.outputMode("append").format("parquet")
               .option("path", out_dir), checkpoint)
    return out_dir


def hourly_course_access(stream: DataFrame, out_dir: str, checkpoint: str) -> KeyedLog:
    """Hourly visits (distinct rows) and visitors per course, corrected by late rows.

    No row is too late: there is no watermark, so the state remembers every
    distinct row.  Each batch writes the windows it opened or changed.
    """
    windows = (stream.dropDuplicates(list(ACCESS_COLUMNS))
               .groupBy("orgunitid", F.date_trunc("hour", "accessed").cast("timestamp_ntz").alias("window_start"))
               .agg(F.count(F.lit(1)).alias("visits"),
                    F.size(F.collect_set("userid")).cast("long").alias("visitors")))
    table = KeyedLog(stream.sparkSession, out_dir,
                     "orgunitid bigint, window_start timestamp_ntz, visits bigint, visitors bigint",
                     ["orgunitid", "window_start"])
    run_to_end(windows.writeStream.outputMode("update").foreachBatch(table.write), checkpoint)
    return table


def _merge_sessions(known: DataFrame, visits: DataFrame) -> DataFrame:
    """Sessions that new visits start, extend or join; those they replace come back with no visits.

    Visits of one half hour always share a session, so they are reduced to one
    span first.  A user then has at most 48 spans a day, however many visits.
    """
    spans = (visits.groupBy("userid", F.date_trunc("hour", "accessed"), F.minute("accessed") < 30)
             .agg(F.min("accessed").alias("session_start"), F.max("accessed").alias("session_end"),
                  F.count(F.lit(1)).alias("visits"), F.collect_set("orgunitid").alias("course_ids"))
             .select("userid", "session_start", "session_end", "visits", "course_ids", F.lit(False).alias("known")))
    spans = spans.unionByName(known.join(visits.select("userid").distinct(), "userid", "left_semi")
                              .withColumn("known", F.lit(True)))
    in_order = Window.partitionBy("userid").orderBy("session_start", "session_end", "known")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("session_start") > reached + F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"))
    merged = (spans.withColumn("apart", apart.cast("int"))
              .withColumn("number", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("userid", "number")
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                   F.sum("visits").alias("visits"),
                   F.array_distinct(F.flatten(F.collect_list("course_ids"))).alias("course_ids"),
                   F.collect_set(F.when(F.col("known"), F.col("session_start"))).alias("before"),
                   F.bool_and("known").alias("unchanged"))
              .where(~F.col("unchanged")))
    # One row for the session, and one for each earlier session that began later than it does now.
    starts = F.array_union(F.array("session_start"), "before")
    current = F.col("start") == F.col("session_start")
    return (merged.withColumn("start", F.explode(starts))
            .select("userid", F.col("start").alias("session_start"), "session_end",
                    F.when(current, F.col("visits")).otherwise(0).alias("visits"),
                    F.when(current, F.col("course_ids")).otherwise(F.array().cast("array<bigint>")).alias("course_ids")))


def user_sessions(stream: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Sessions of each user's visits, split by gaps over thirty minutes.

    A visit may arrive however late: it extends the session it belongs to, or
    joins two, and the new session replaces them.  Each batch reads only the
    sessions within reach of its visits, and writes only those it changed.
    The state remembers every distinct row, to drop repeats.
    """
    table = KeyedLog(stream.sparkSession, out_dir,
                     "userid bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
                     "visits bigint, course_ids array<bigint>", ["userid", "session_start"])
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")

    def merge(visits: DataFrame, batch: int) -> None:
        visits = visits.where("userid is not null and accessed is not null").persist()
        first, last = visits.agg(F.min("accessed") - gap, F.max("accessed") + gap).first()
        moment = lambda t: F.to_timestamp_ntz(F.lit(t.isoformat(sep=" ") if t else None))
        near = table.read(before=batch).where((F.col("visits") > 0) & (F.col("session_end") >= moment(first))
                                              & (F.col("session_start") <= moment(last)))
        table.write(_merge_sessions(near, visits), batch)
        visits.unpersist()

    run_to_end(stream.dropDuplicates(list(ACCESS_COLUMNS)).writeStream.foreachBatch(merge), checkpoint)
    return table.read().where("visits > 0").select("userid", "session_start", "session_end", "visits",
                                                   F.size("course_ids").cast("long").alias("courses"))


def late_row_audit(stream: DataFrame, out_dir: str, checkpoint: str,
                   lateness: str = DEFAULT_LATENESS) -> VersionedTable:
    """Set aside rows that arrive later than ``lateness`` behind the stream.

    A row is late when its visit time is older than the watermark, the
    newest visit time of all earlier batches minus ``lateness`` (Spark's
    watermark rule).  Late rows are kept with their batch, the watermark they
    missed and by how many hours.
    """
    spark = stream.sparkSession
    table = AppendLog(spark, out_dir,
                      "userid bigint, orgunitid bigint, accessed timestamp_ntz, "
                      "source string, batch bigint, watermark timestamp_ntz, hours_late double")
    marks = VersionedTable(spark, out_dir.rstrip("/") + "_watermark", "newest timestamp_ntz")
    interval = F.expr(f"INTERVAL {lateness}")

    def audit(df: DataFrame, batch: int) -> None:
        # The newest visit time of earlier batches is one value per batch.
        newest_before = marks.read(before=batch).first()
        if newest_before is None or newest_before["newest"] is None:
            late = df.limit(0).select(*ACCESS_COLUMNS, F.lit(batch).cast("long").alias("batch"),
                                      F.lit(None).cast("timestamp_ntz").alias("watermark"),
                                      F.lit(None).cast("double").alias("hours_late"))
        else:
            newest_seen = F.to_timestamp_ntz(F.lit(newest_before["newest"].isoformat(sep=" ")))
            watermark = newest_seen - interval
            late = (df.where(F.col("accessed") < watermark)
                    .select(*ACCESS_COLUMNS, F.lit(batch).cast("long").alias("batch"),
                            watermark.alias("watermark"),
                            (F.timestamp_diff("MICROSECOND", F.col("accessed"), watermark)
                             / F.lit(3.6e9)).alias("hours_late")))
        table.write(late, batch)
        newest = df.agg(F.max("accessed").alias("newest"))
        if newest_before is not None and newest_before["newest"] is not None:
            newest = newest.select(F.greatest(
                "newest", F.to_timestamp_ntz(F.lit(newest_before["newest"].isoformat(sep=" "))))
                .alias("newest"))
        marks.write(newest, batch)

    run_to_end(stream.writeStream.foreachBatch(audit), checkpoint)
    return table
