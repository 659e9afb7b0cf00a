"""Audits of snapshot folders before and after loading.

What each folder holds (members, sizes, fingerprints), record counts taken
three ways, problems that would make an archive load badly, and the records
that loading drops.  All of them read the archive directories or the staged
text records; none inflates an archive more than once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exportlake.functions.text import table_name_slug
from exportlake.plans.loading import stage_archives
from exportlake.sources.archives import (ARCHIVE_KEY, archive_members, csv_member, extract_members,
                                         shell_record_counts, unreadable_archives)

FOLDER = ("tenant", "side", "generation")


def _keys(files: DataFrame) -> DataFrame:
    return files.select("file_id", *ARCHIVE_KEY)


def archive_inventory(files: DataFrame) -> DataFrame:
    """Every member of every archive with sizes and the archive's MD5."""
    fingerprints = files.select("file_id", *ARCHIVE_KEY,
                                F.lower(F.md5("content")).alias("archive_md5"))
    return (archive_members(files).where(F.col("member").isNotNull()).join(fingerprints, "file_id")
            .select(*ARCHIVE_KEY, "ordinal", "member", "compressed", "size", "is_csv",
                    "archive_md5"))


def archive_record_count(files: DataFrame) -> DataFrame:
    """Records per archive counted from raw lines (one header per CSV member)."""
    return _keys(files).join(shell_record_counts(files), "file_id").select(
        *ARCHIVE_KEY, "records")


def _catalog(files: DataFrame) -> DataFrame:
    members = archive_members(files)
    named = _keys(files).withColumn("table_name", table_name_slug(F.col("file_name")))
    sharing = F.count(F.lit(1)).over(Window.partitionBy(*FOLDER, "table_name"))
    return (named.join(csv_member(members), "file_id", "left")
            .join(unreadable_archives(members), "file_id", "left")).withColumn("sharing", sharing)


def snapshot_validation(spark: SparkSession, files: DataFrame,
                        staged_path: str | None = None) -> DataFrame:
    """One row per archive and problem found; clean archives give no rows.

    Problems: unreadable (the archive can't be opened, or its CSV is damaged), no_csv, extra_members (detail: how many), empty_name,
    name_clash (detail: archives sharing the name), header_only, bom,
    blank_lines (detail: how many) and malformed (detail: records of the
    wrong width).
    """
    catalog = _catalog(files).cache()
    profile = stage_archives(spark, files, staged_path).profile.drop("member").withColumn("readable", F.lit(True))
    facts = catalog.join(profile, "file_id", "left")
    checks = [
        ("unreadable", F.col("unreadable") | (F.col("member").isNotNull() & F.col("readable").isNull()), None),
        ("no_csv", F.col("member").isNull() & F.col("unreadable").isNull(), None),
        ("extra_members", F.col("member").isNotNull() & (F.col("extra_members") > 0),
         F.col("extra_members")),
        ("empty_name", F.col("table_name") == "", None),
        ("name_clash", F.col("sharing") > 1, F.col("sharing")),
        ("header_only", (F.col("width") > 0) & (F.col("records") == 0), None),
        ("bom", F.coalesce(F.col("has_bom"), F.lit(False)), None),
        ("blank_lines", F.col("blank_lines") > 0, F.col("blank_lines")),
        ("malformed", F.col("short_records") + F.col("long_records") > 0,
         F.col("short_records") + F.col("long_records")),
    ]
    problems = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("problem"),
                              (detail if detail is not None else F.lit(None)).cast("long")
                              .alias("detail")))
        for name, cond, detail in checks])
    return (facts.select(*ARCHIVE_KEY, F.explode(problems).alias("p"))
            .where(F.col("p").isNotNull())
            .select(*ARCHIVE_KEY, "p.problem", "p.detail"))


def quarantine_malformed_rows(spark: SparkSession, files: DataFrame,
                              staged_path: str | None = None) -> DataFrame:
    """The records loading drops (wrong field count, or text that isn't UTF-8), with archive and position."""
    staged = stage_archives(spark, files, staged_path)
    widths = staged.profile.select("file_id", F.col("width").alias("expected")).join(_keys(files), "file_id")
    bad = staged.records.where((F.col("record_no") > 0) & F.col("raw").isNotNull())
    return (bad.join(widths, "file_id")
            .select(*ARCHIVE_KEY, "record_no", F.size("fields").alias("fields"),
                    F.col("expected").cast("int").alias("expected"), "raw"))


def count_reconciliation(spark: SparkSession, files: DataFrame,
                         staged_path: str | None = None) -> DataFrame:
    """Each archive's loaded, text and raw-line record counts side by side."""
    catalog = _catalog(files).cache()
    profile = stage_archives(spark, files, staged_path).profile.drop("member").withColumn("readable", F.lit(True))
    shell = shell_record_counts(files).withColumnRenamed("records", "shell_records")
    loadable = F.col("member").isNotNull() & (F.col("table_name") != "") & (F.col("sharing") == 1)
    facts = (catalog.join(profile, "file_id", "left").join(shell, "file_id", "left")
             .select(*ARCHIVE_KEY,
                     F.when(loadable, F.col("matching")).alias("loaded"),
                     F.when(F.col("member").isNotNull() & (F.col("long_records") == 0),
                            F.col("records")).alias("text_rows"),
                     F.col("shell_records").alias("shell")))
    return facts.withColumn(
        "agree", F.coalesce((F.col("loaded") == F.col("text_rows"))
                            & (F.col("text_rows") == F.col("shell")), F.lit(False)))


def extract_all_csvs(files: DataFrame, out_dir: str) -> DataFrame:
    """Unpack every sound '.csv' member into one flat directory per folder.

    Members with the same base name in one folder: the last written wins,
    archives taken in ascending byte order of file name and members in
    archive order.  The winner of each target is chosen first, so every
    output file is written exactly once.  Returns one row per file left in
    each directory: (tenant, side, generation, target, file_name, bytes).
    """
    members = (archive_members(files, test_csv=True).where(F.col("member").endswith(".csv") & F.col("sound"))
               .join(_keys(files), "file_id")
               .withColumn("target", F.regexp_extract("member", r"([^/]*)$", 1)))
    last = Window.partitionBy(*FOLDER, "target").orderBy(F.desc("file_name"), F.desc("ordinal"))
    winners = (members.withColumn("rank", F.row_number().over(last)).where(F.col("rank") == 1)
               .withColumn("target_path", F.concat_ws("/", "tenant", "side",
                                                      F.col("generation").cast("string"),
                                                      "target")))
    written = extract_members(files, winners.select("file_id", "ordinal", "target_path"), out_dir)
    return (winners.join(written.select("file_id", "ordinal", "bytes"), ["file_id", "ordinal"])
            .select(*FOLDER, "target", "file_name", "bytes"))
