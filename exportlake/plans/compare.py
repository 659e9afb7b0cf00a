"""Reconcile two snapshots of the same data sets (side A against side B).

Each side's archives are read as text (every cell a string), staged once to
Parquet, counted, and, for pairs that need it, diffed row by row after
normalization.  The diff returns the rows that occur exactly once across
both sides, so a row repeated on one side and missing on the other is not
reported (the comparison's long-standing rule).

Normalization of a cell: null or a missing-value token -> ''; in columns
detected as HTML (any of the first ten rows of that side looks like HTML),
the cell's HTML text; then white-space runs -> one space, trimmed,
lower-cased.  All steps but HTML text extraction are JVM expressions over
the record arrays; only records of archives with an HTML column go through
the Python UDF, and it parses only the flagged cells.

The diff groups on the normalized cells themselves (an array column), never
on a hash of them, so unequal rows can never collide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.functions.text import (HTML_PATTERN, MISSING_TOKENS, WHITESPACE_RUN,
                                       html_cells_to_text)
from exportlake.plans.export import CSV_OPTIONS
from exportlake.plans.loading import Staged, stage_archives
from exportlake.session import as_local

HTML_SAMPLE_ROWS = 10


@dataclass(frozen=True)
class Sides:
    """Which folder is side A and which side B, and how rows are labelled."""
    a: str = "edw"
    b: str = "dhub"
    generation: int = 3
    label_a: str = "from_EDW"
    label_b: str = "from_DHUB"
    side_col: str = "source"


@dataclass
class TextSnapshot:
    """Both sides' archives read as text: staged records and per-archive facts."""
    archives: DataFrame   # file_id, tenant, side, generation, file_name, member
    staged: Staged


def read_text_snapshot(spark: SparkSession, files: DataFrame,
                       staged_path: str | None = None) -> TextSnapshot:
    """Stage the CSV member of each archive as text records.

    One pass over the archive bytes: the parser also reports which member
    it read, so archives without a sound CSV member are those without a profile.
    ``staged_path`` names a reusable staging location (see ``stage_archives``).
    """
    staged = stage_archives(spark, files, staged_path)
    archives = (files.select("file_id", "tenant", "side", "generation", "file_name")
                .join(staged.profile.select("file_id", "member"), "file_id", "left"))
    return TextSnapshot(archives, staged)


def text_counts(snapshot: TextSnapshot) -> DataFrame:
    """(file_id, text_rows, error): records after the header with blank lines
    skipped and short records padded; null without a CSV member or when a
    record is longer than the header (then ``error`` says so)."""
    p = snapshot.archives.join(snapshot.staged.profile.drop("member"), "file_id", "left")
    error = (F.when(F.col("member").isNull(), F.lit("no csv member"))
             .when(F.col("long_records") > 0,
                   F.concat(F.lit("record longer than header ("),
                            F.col("long_records").cast("string"), F.lit(" records)"))))
    return p.select("file_id", F.when(error.isNull(), F.col("records")).alias("text_rows"),
                    error.alias("error"))


def pair_files(snapshot: TextSnapshot, sides: Sides, include_b_only: bool) -> DataFrame:
    counts = text_counts(snapshot)
    facts = (snapshot.archives.join(counts, "file_id")
             .join(snapshot.staged.profile.select("file_id", "header"), "file_id", "left"))
    a = facts.where((F.col("side") == sides.a) & (F.col("generation") == sides.generation))
    b = facts.where((F.col("side") == sides.b) & (F.col("generation") == sides.generation))
    a = a.select("tenant", "file_name", F.col("file_id").alias("file_a"),
                 F.col("text_rows").alias("rows_a"), F.col("header").alias("header_a"),
                 F.col("error").alias("error_a"))
    b = b.select("tenant", "file_name", F.col("file_id").alias("file_b"),
                 F.col("text_rows").alias("rows_b"), F.col("header").alias("header_b"),
                 F.col("error").alias("error_b"))
    pairs = a.join(b, ["tenant", "file_name"], "full_outer" if include_b_only else "left")
    missing = F.filter("header_a", lambda n: ~F.array_contains(F.col("header_b"), n))
    return pairs.withColumn(
        "aligned", F.col("header_a").isNotNull() & F.col("header_b").isNotNull()
        & (F.size(missing) == 0)
    ).withColumn("missing_cols", missing)


def _html_flags(records: DataFrame, sample_rows: int) -> DataFrame:
    """(file_id, flags): per column, whether any of the first rows looks like HTML."""
    head = records.where((F.col("record_no") > 0) & (F.col("record_no") <= sample_rows))
    cells = head.select("file_id", F.posexplode("fields").alias("idx", "v"))
    per_col = cells.groupBy("file_id", "idx").agg(
        F.bool_or(F.coalesce(F.col("v").rlike(HTML_PATTERN), F.lit(False))).alias("flag"))
    return per_col.groupBy("file_id").agg(
        F.sort_array(F.collect_list(F.struct("idx", "flag"))).alias("cols")
    ).select("file_id", F.transform("cols", lambda c: c["flag"]).alias("flags"))


def normalize_cells(rows: DataFrame) -> DataFrame:
    """Apply HTML text extraction to flagged cells, then white-space/case rules."""
    with_html = F.exists("flags", lambda f: f)
    parsed = rows.where(with_html).withColumn(
        "cells", html_cells_to_text(F.col("cells"), F.col("flags")))
    plain = rows.where(~with_html)
    both = parsed.unionByName(plain)
    return both.withColumn("values", F.transform(
        "cells", lambda x: F.lower(F.trim(F.regexp_replace(x, WHITESPACE_RUN, " ")))))


def row_diff(snapshot: TextSnapshot, pairs: DataFrame, sides: Sides = Sides(),
             sample_rows: int = HTML_SAMPLE_ROWS) -> DataFrame:
    """Rows found exactly once across both sides of each pair, with their side.

    ``pairs`` has (tenant, file_name, file_a, file_b, header_a, header_b);
    B's cells are taken in A's column order and B's other columns ignored.
    Returns (tenant, file_name, values, source).
    """
    a = pairs.select("tenant", "file_name", F.col("file_a").alias("file_id"), F.lit(sides.label_a).alias("source"),
                     F.sequence(F.lit(1), F.greatest(F.size("header_a"), F.lit(1))).alias("index"))
    # Position in B of each of A's column names (first occurrence).
    b = pairs.select("tenant", "file_name", F.col("file_b").alias("file_id"), F.lit(sides.label_b).alias("source"),
                     F.transform("header_a", lambda n: F.array_position("header_b", n).cast("int")).alias("index"))
    layout = (a.unionByName(b).join(snapshot.staged.profile.select("file_id", "width"), "file_id")
              .join(_html_flags(snapshot.staged.records, sample_rows), "file_id", "left"))
    cell = F.transform("index", lambda i: F.coalesce(F.try_element_at("fields", i), F.lit("")))
    flagged = F.transform("index", lambda i: F.coalesce(F.try_element_at("flags", i), F.lit(False)))
    rows = (snapshot.staged.records.where(F.col("record_no") > 0).join(as_local(layout), "file_id")
            .where(F.size("fields") <= F.col("width"))
            .select("tenant", "file_name", "source", flagged.alias("flags"), F.transform(
                cell, lambda x: F.when(x.isin(*MISSING_TOKENS), F.lit("")).otherwise(x)).alias("cells")))
    grouped = normalize_cells(rows).groupBy("tenant", "file_name", "values").agg(
        F.count(F.lit(1)).alias("n"), F.min("source").alias("source"))
    return grouped.where(F.col("n") == 1).select("tenant", "file_name", "values", "source")


@dataclass
class Comparison:
    summary: DataFrame   # tenant, file_name, rows_a, rows_b, difference, diff_file
    diffs: DataFrame     # tenant, file_name, values, source
    errors: DataFrame    # tenant, file, error
    headers: DataFrame   # tenant, file_name, header (side A's)


def compare_snapshots(spark: SparkSession, files: DataFrame, sides: Sides = Sides(),
                      always_diff: bool = False, include_b_only: bool = False,
                      staged_path: str | None = None) -> Comparison:
    """Compare each tenant's side A and side B archives file by file.

    Row counts are compared for every A file (B-only files too with
    ``include_b_only``); the row diff runs for pairs whose counts differ, or
    for every readable, aligned pair with ``always_diff``.  Unreadable or
    misaligned files are reported in ``errors`` and the run continues.
    """
    chosen = files.where((F.col("generation") == sides.generation)
                         & F.col("side").isin(sides.a, sides.b))
    snapshot = read_text_snapshot(spark, chosen, staged_path)
    pairs = pair_files(snapshot, sides, include_b_only).cache()
    both = F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()
    wanted = both & F.col("aligned")
    if not always_diff:
        wanted = wanted & (F.col("rows_a") != F.col("rows_b"))
    diffs = row_diff(snapshot, pairs.where(wanted), sides).cache()
    has_diff = diffs.select("tenant", "file_name").distinct().withColumn("has_diff", F.lit(True))
    summary = (pairs.join(has_diff, ["tenant", "file_name"], "left")
               .select("tenant", "file_name", "rows_a", "rows_b",
                       (F.col("rows_a") - F.col("rows_b")).alias("difference"),
                       (wanted & F.coalesce(F.col("has_diff"), F.lit(False))).alias("diff_file")))
    misaligned = F.when(
        F.col("header_a").isNotNull() & F.col("header_b").isNotNull() & ~F.col("aligned"),
        F.concat(F.lit("side B lacks columns: "), F.array_join("missing_cols", ", ")))
    errors = (pairs.select("tenant", "file_name", F.explode(F.array(
        F.when(F.col("file_a").isNotNull(), F.col("error_a")),
        F.when(F.col("file_b").isNotNull() & F.col("error_b").isNotNull(),
               F.concat(F.lit("side B: "), F.col("error_b"))),
        misaligned)).alias("error"))
        .where(F.col("error").isNotNull())
        .select("tenant", F.col("file_name").alias("file"), "error"))
    headers = pairs.select("tenant", "file_name", F.col("header_a").alias("header"))
    return Comparison(summary, diffs, errors, headers)


def write_comparison(result: Comparison, out_dir: str, stamp: str,
                     sides: Sides = Sides()) -> DataFrame:
    """Write the summary, the per-file diffs and the error list; returns the summary.

    ``summary-differences-<stamp>.csv`` (File, Rows_EDW, Rows_DHUB,
    Difference, Diff_File) and ``errors-<stamp>.csv`` are written per tenant;
    each non-empty diff goes to a file of its own (``write_diff_files``).
    """
    out = out_dir.rstrip("/")
    (result.summary.select("tenant", F.col("file_name").alias("File"),
                           F.col("rows_a").alias("Rows_EDW"), F.col("rows_b").alias("Rows_DHUB"),
                           F.col("difference").alias("Difference"),
                           F.col("diff_file").alias("Diff_File"))
     .write.mode("overwrite").partitionBy("tenant").options(**CSV_OPTIONS)
     .csv(f"{out}/summary-differences-{stamp}.csv"))
    (result.errors.write.mode("overwrite").partitionBy("tenant").options(**CSV_OPTIONS)
     .csv(f"{out}/errors-{stamp}.csv"))
    with_diff = result.summary.where(F.col("diff_file")).select("tenant", "file_name")
    write_diff_files(result.diffs, result.headers.join(with_diff, ["tenant", "file_name"]),
                     out, stamp, sides)
    return result.summary


def write_diff_files(diffs: DataFrame, headers: DataFrame, out_dir: str, stamp: str,
                     sides: Sides = Sides()) -> None:
    """Write each file's non-empty diff to ``diffs-<stamp>/tenant=<tenant>/file=<stem>-diff<stamp>.csv``.

    ``headers`` has (tenant, file_name, header) of side A for the files to
    write; the CSV has A's columns plus the side label, sorted by the row
    values.  One job writes all files, though their columns differ: the lines
    are made first.  A large diff has several parts, which give the file when
    joined in the order of their names; the first one starts with the header.
    """
    def line(cells):
        quoted = F.transform(cells, lambda c: F.when(
            c.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c))
        return F.array_join(quoted, ",", "")

    label = F.when(F.array_contains("header", sides.side_col), F.lit(f"{sides.side_col}_side")).otherwise(
        F.lit(sides.side_col))
    present = diffs.select("tenant", "file_name").distinct()
    heads = (headers.join(present, ["tenant", "file_name"])
             .select("tenant", "file_name", F.array().cast("array<string>").alias("values"), F.lit(0).alias("part"),
                     line(F.concat("header", F.array(label))).alias("line")))
    rows = diffs.join(headers.select("tenant", "file_name"), ["tenant", "file_name"], "left_semi").select(
        "tenant", "file_name", "values", F.lit(1).alias("part"),
        line(F.concat("values", F.array("source"))).alias("line"))
    # Partition columns that can't be null keep the writer from sorting anew, by them alone.
    stem = F.coalesce(F.regexp_replace("file_name", r"\.zip$", ""), F.lit(""))
    order = ["tenant", "file", "part", "values", "line"]
    (heads.unionByName(rows)
     .select(F.coalesce("tenant", F.lit("")).alias("tenant"), F.concat(stem, F.lit(f"-diff{stamp}.csv")).alias("file"),
             "part", "values", "line")
     .repartitionByRange(*order).sortWithinPartitions(*order).select("tenant", "file", "line")
     .write.partitionBy("tenant", "file").text(f"{out_dir.rstrip('/')}/diffs-{stamp}"))


def header_differences(snapshot: TextSnapshot, sides: Sides = Sides()) -> DataFrame:
    """Columns whose name or position differs between the two sides' headers."""
    heads = snapshot.archives.join(snapshot.staged.profile.select("file_id", "header"), "file_id")
    at_gen = heads.where(F.col("generation") == sides.generation)

    def names(side: str, pos: str) -> DataFrame:
        exploded = (at_gen.where(F.col("side") == side)
                    .select("tenant", "file_name", F.posexplode("header").alias(pos, "column_name")))
        return exploded.groupBy("tenant", "file_name", "column_name").agg(
            F.min(pos).cast("int").alias(pos))

    a_files = at_gen.where(F.col("side") == sides.a).select("tenant", "file_name")
    b_files = at_gen.where(F.col("side") == sides.b).select("tenant", "file_name")
    paired = a_files.join(b_files, ["tenant", "file_name"])
    cols = (names(sides.a, "pos_a").join(paired, ["tenant", "file_name"])
            .join(names(sides.b, "pos_b").join(paired, ["tenant", "file_name"]),
                  ["tenant", "file_name", "column_name"], "full_outer"))
    change = (F.when(F.col("pos_b").isNull(), F.lit("only_a"))
              .when(F.col("pos_a").isNull(), F.lit("only_b"))
              .when(F.col("pos_a") != F.col("pos_b"), F.lit("moved")))
    return (cols.withColumn("change", change).where(F.col("change").isNotNull())
            .select("tenant", "file_name", "column_name", "change", "pos_a", "pos_b"))
