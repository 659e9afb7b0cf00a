"""Streaming feeds of the report and of the mirror."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportlake.functions.text import table_name_slug
from exportlake.operators.reports import DEFAULT_COURSE_IDS, posts_report
from exportlake.plans.loading import load_archives, only_archives
from exportlake.sources.archives import archive_members, csv_member
from exportlake.streaming.core import AppendLog, VersionedTable, run_to_end


def posts_report_stream(posts: DataFrame, topics: DataFrame, org_units: DataFrame,
                        out_dir: str, checkpoint: str,
                        course_ids: Iterable[int] | None = DEFAULT_COURSE_IDS) -> str:
    """Append report lines as posts arrive (stream-static inner joins).

    Topics and units are fixed tables; each post joins them when it arrives.
    The file sink commits every batch exactly once, so a restart never
    duplicates lines.
    """
    lines = posts_report(posts, topics, org_units, course_ids)
    run_to_end(lines.writeStream.outputMode("append").format("parquet").option("path", out_dir),
               checkpoint)
    return out_dir


REGISTRY_SCHEMA = ("tenant string, side string, table_name string, generation int, "
                   "file_name string, row_count bigint, location string")


def archive_ingest(files: DataFrame, root: str, checkpoint: str) -> VersionedTable:
    """Load archives into the mirror as they land; newer copies replace older.

    Each micro-batch loads its archives (those with a CSV member and a
    non-empty table name) into tables named by archive, then updates the
    registry of current tables: per (tenant, side, table_name) the archive
    with the highest generation, ties to the greater file name.  Archives
    already in the registry's processed list are skipped, so a replayed
    batch never loads twice.  Archives that can't be read load nothing and don't
    stop the stream.
    """
    spark, base = files.sparkSession, root.rstrip("/")
    registry = VersionedTable(spark, f"{base}/registry", REGISTRY_SCHEMA)
    processed = AppendLog(spark, f"{base}/processed", "file_id bigint")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.join(processed.read(before=batch_id), "file_id", "left_anti")
        members = csv_member(archive_members(fresh))
        named = (fresh.select("file_id", "tenant", "side", "generation", "file_name",
                              table_name_slug(F.col("file_name")).alias("table_name"))
                 .join(members, "file_id").where(F.col("table_name") != "").cache())
        ids = [r[0] for r in named.select("file_id").collect()]
        stats = load_archives(spark, only_archives(batch, ids), f"{base}/tables/{batch_id}-{uuid.uuid4().hex}")
        loaded = (named.join(stats, "file_id")
                  .select("tenant", "side", "table_name", "generation", "file_name",
                          "row_count", "location"))
        best = Window.partitionBy("tenant", "side", "table_name").orderBy(
            F.desc("generation"), F.desc("file_name"))
        current = (registry.read(before=batch_id).unionByName(loaded)
                   .withColumn("rank", F.row_number().over(best))
                   .where(F.col("rank") == 1).drop("rank"))
        registry.write(current, batch_id)
        processed.write(fresh.select("file_id"), batch_id)
        named.unpersist()

    run_to_end(files.writeStream.foreachBatch(ingest), checkpoint)
    return registry


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTable(spark, f"{root.rstrip('/')}/registry", REGISTRY_SCHEMA).read()
