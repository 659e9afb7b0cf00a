"""Staging archive records and writing typed tables from them.

Loading runs in three distributed steps shared by the mirror build, the
refresh, the warehouse and the streaming ingest:

1. ``stage_archives`` parses the CSV member of every archive to load, once,
   into all-string Parquet under the shared work folder, which also cuts the
   Python parse out of later lineage.  It is partitioned by the records' number
   of fields, so the number of files doesn't follow that of archives, and a
   table is written from records as wide as itself.  Header rows lie apart, so
   finding them takes no pass over all text.  Beside it lies a profile with one
   row per archive.
2. ``infer_types`` chooses every column's type from all of its values in one
   aggregation over all archives (not one job per table).
3. ``write_tables`` writes one typed Parquet table per archive.  Archives with
   equal columns are written by one job, partitioned by archive, so the number
   of jobs follows the number of different layouts and not that of archives.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from exportlake.functions.text import table_name_slug
from exportlake.session import as_local, complete_folders, local_rows, work_path
from exportlake.sources.archives import RECORDS, archive_profile, csv_records
from exportlake.sources.zip_folder import ZipFolder

# Value shapes accepted for each candidate type, tried in this order; a
# column takes the first type that every non-empty value fits.  Integers with
# leading zeros stay text (they are usually codes, not numbers).
TYPE_SHAPES = (
    ("boolean", r"^(?i)(true|false)$"),
    ("bigint", r"^[+-]?(0|[1-9][0-9]*)$"),
    ("double", r"^[+-]?(0|[1-9][0-9]*)?(\.[0-9]+)?([eE][+-]?[0-9]+)?$"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("timestamp_ntz", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"),
)

LOAD_THREADS = 8
#: Records of one archive that stay together when staged records are dealt out.
STAGED_TOGETHER = 50_000


LOADED_SCHEMA = ("file_id bigint, location string, row_count bigint, column_count int, bad_text bigint, "
                 "delimiter string")


@dataclass(frozen=True)
class Staged:
    """Archives read as text."""
    records: DataFrame   # csv_records output, with is_header and the number of fields as n_fields
    profile: DataFrame   # archive_profile output: one row per archive with a sound CSV


@dataclass(frozen=True)
class TableLoad:
    """One table to write: the archive it comes from, and its columns."""
    file_id: int
    names: tuple[str, ...]
    types: tuple[str, ...]
    rows: int


def stage_archives(spark: SparkSession, files: DataFrame, path: str | None = None,
                   delimiter: str = ",") -> Staged:
    """Parse the CSV member of each archive into staged string records.

    With ``path``, a complete earlier staging there is read instead of parsing
    again; callers key such paths by the exact input so a stale staging is
    never reused.
    """
    done = complete_folders(spark, f"{path}/by_kind/*/profile") if path else []
    if done:
        return read_staged(spark, done[0].rsplit("/", 1)[0])
    return stage_records(csv_records(files, delimiter), path)


def stage_records(records: DataFrame, path: str | None = None) -> Staged:
    """Write parsed records, then their profile; a staging counts once both are whole.

    One task parses a whole archive, but the records of a large one are sorted and written by many.
    """
    spark = records.sparkSession
    target = f"{path}/by_kind/{uuid.uuid4().hex}" if path else work_path(spark, "staged")
    (records.withColumns({"is_header": F.col("record_no") == 0, "n_fields": F.size("fields")})
     .repartition("file_id", F.floor(F.col("record_no") / STAGED_TOGETHER))
     .write.partitionBy("is_header", "n_fields").parquet(f"{target}/records"))
    archive_profile(_staged_records(spark, target)).write.parquet(f"{target}/profile")
    return read_staged(spark, target)


def _staged_records(spark: SparkSession, target: str) -> DataFrame:
    # Read with the schema given: without any CSV there is no file to take it from.
    kinds = [StructField("is_header", BooleanType()), StructField("n_fields", IntegerType())]
    return spark.read.schema(StructType([*RECORDS, *kinds])).parquet(f"{target}/records")


def read_staged(spark: SparkSession, target: str) -> Staged:
    """A complete staging."""
    return Staged(_staged_records(spark, target), spark.read.parquet(f"{target}/profile"))


def well_formed(staged: Staged) -> DataFrame:
    """Valid records whose field count equals their header's (the rows a table keeps)."""
    return (staged.records.where(~F.col("is_header") & ~F.col("bad_text"))
            .join(staged.profile.select("file_id", "width"), "file_id")
            .where(F.col("n_fields") == F.col("width")))


def _narrowest(cell: str) -> Column:
    """The narrowest type that a cell fits, as its bit in the order of ``TYPE_SHAPES``; null for an empty cell.

    A cell fits one type only, save that every whole number is a double too.  Its
    first and fifth characters rule out most types, so few cells meet more than one pattern.
    """
    first, dated = F.ascii(cell), F.substring(cell, 5, 1) == "-"
    digit = first.between(ord("0"), ord("9"))
    # No number begins with a character outside '+' to '9'.
    number = first.between(ord("+"), ord("9"))
    may_be = {"timestamp_ntz": digit & dated, "date": digit & dated, "bigint": number & ~dated, "double": number,
              "boolean": first.isin([ord(c) for c in "tTfF"])}
    shapes = {name: (1 << i, shape) for i, (name, shape) in enumerate(TYPE_SHAPES)}
    found = F.when(F.col(cell).isNull(), F.lit(None).cast("int"))
    for name, guard in may_be.items():
        bit, shape = shapes[name]
        found = found.when(guard & F.col(cell).rlike(shape) & F.col(cell).try_cast(name).isNotNull(), F.lit(bit))
    return found.otherwise(F.lit(1 << len(TYPE_SHAPES)))


def type_votes(rows: DataFrame) -> DataFrame:
    """Per archive and column: how many cells are filled, and which types fit all of them.

    Empty cells are nulls and do not vote.
    """
    cells = rows.select("file_id", F.posexplode("fields").alias("idx", "v")).select(
        "file_id", "idx", F.nullif(F.col("v"), F.lit("")).alias("v"))
    found = (cells.select("file_id", "idx", _narrowest("v").alias("kind")).groupBy("file_id", "idx")
             .agg(F.count("kind").alias("filled"), F.coalesce(F.bit_or("kind"), F.lit(0)).alias("kinds")))
    bits = {name: 1 << i for i, (name, _) in enumerate(TYPE_SHAPES)}
    fitting = bits | {"double": bits["double"] | bits["bigint"]}
    return found.select("file_id", "idx", "filled", *[
        (F.col("kinds").bitwiseOR(F.lit(kinds)) == kinds).alias(f"is_{name}") for name, kinds in fitting.items()])


def choose_type(votes: DataFrame, *keep: str) -> DataFrame:
    """The first type that fits every value, as ``type``; a column without values is text."""
    chosen = F.when(F.col("filled") == 0, F.lit("string"))
    for name, _ in TYPE_SHAPES:
        chosen = chosen.when(F.col(f"is_{name}"), F.lit(name))
    return votes.select(*keep, chosen.otherwise(F.lit("string")).alias("type"))


def infer_types(rows: DataFrame) -> DataFrame:
    """(file_id, idx, type) for every column of every archive, from all values."""
    return choose_type(type_votes(rows), "file_id", "idx")


def unique_names(header: list[str]) -> list[str]:
    """Column names for a header: blanks named by position, repeats numbered.

    Names that differ only in case count as repeats, since Spark resolves
    column names without regard to case.
    """
    taken: set[str] = set()
    out = []
    for i, name in enumerate(header):
        base = name if name.strip() else f"column{i}"
        candidate, n = base, 0
        while candidate.lower() in taken:
            n += 1
            candidate = f"{base}_{n}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def plan_loads(profile: DataFrame, types: DataFrame) -> list[TableLoad]:
    """Collect the load plan (metadata only: one row per archive)."""
    typed = types.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "type"))).alias("types"))
    plans = []
    for r in profile.select("file_id", "header", "matching").join(typed, "file_id", "left").collect():
        # A member of 0 bytes has no header; its table has one unnamed column and no rows.
        names = unique_names(r["header"] or [""])
        found = r["types"] or {}
        plans.append(TableLoad(r["file_id"], tuple(names),
                               tuple(found.get(i, "string") for i in range(len(names))), r["matching"]))
    return plans


def write_tables(records: DataFrame, loads: list[TableLoad], out_dir: str,
                 threads: int = LOAD_THREADS) -> dict[int, str]:
    """Write one typed Parquet table per planned load; returns each archive's location.

    ``records`` are staged records; those that are valid and as wide as the
    table's header are written.  Tables of equal names and types come from one
    job.  Those without rows have one empty table in common.
    """
    groups: dict[tuple, list[TableLoad]] = defaultdict(list)
    for load in loads:
        groups[load.names, load.types, load.rows > 0].append(load)
    out, places, jobs = out_dir.rstrip("/"), {}, []
    for number, ((names, types, filled), members) in enumerate(sorted(groups.items())):
        cols = [F.nullif(F.col("fields")[i], F.lit("")).cast(t).alias(n)
                for i, (n, t) in enumerate(zip(names, types, strict=True))]
        target, mark = f"{out}/layout-{number:05d}", "archive"
        while mark in {n.lower() for n in names}:
            mark += "_"
        ids = [load.file_id for load in members]
        if filled:
            chosen = records.where(_among(ids) & ~F.col("is_header") & ~F.col("bad_text")
                                   & (F.col("n_fields") == len(names))).select(F.col("file_id").alias(mark), *cols)
            jobs.append((chosen.write.partitionBy(mark), target))
        else:
            jobs.append((records.limit(0).select(*cols).write, target))
        places |= {i: f"{target}/{mark}={i}" if filled else target for i in ids}
    if jobs:
        with ThreadPoolExecutor(max_workers=min(threads, len(jobs))) as pool:
            for done in [pool.submit(writer.parquet, target) for writer, target in jobs]:
                done.result()
    return places


def _among(ids: list[int]) -> Column:
    """Whether file_id is one of ``ids``, which reach Spark as one text, not one by one."""
    return F.expr(f"file_id IN ({', '.join(f'{i}L' for i in ids)})") if ids else F.lit(False)


def only_archives(files: DataFrame, ids: list[int]) -> DataFrame:
    """Narrow an archive table to some archives with a filter, not a join.

    The id list is metadata (one value per archive); filtering keeps the
    bytes of other archives out of the shuffle that deals them out.
    """
    return files.where(_among(ids))


def load_archives(spark: SparkSession, files: DataFrame, out_dir: str, delimiter: str = ",") -> DataFrame:
    """Stage, type and write every archive of ``files`` as a table under ``out_dir``, a new folder.

    ``delimiter="auto"`` finds each file's own.  Returns (file_id, location,
    row_count, column_count, bad_text, delimiter) of the written tables;
    ``bad_text`` counts the records left out because they aren't valid UTF-8.
    Archives without a CSV, or with a damaged one, give no row.
    """
    return load_staged(stage_archives(spark, files, delimiter=delimiter), out_dir)


def load_staged(staged: Staged, out_dir: str) -> DataFrame:
    """``load_archives`` for archives that are staged already."""
    staged = Staged(staged.records, as_local(staged.profile))
    places = write_tables(staged.records, plan_loads(staged.profile, infer_types(well_formed(staged))), out_dir)
    return local_rows(
        staged.records.sparkSession, [(r["file_id"], places[r["file_id"]], r["matching"], r["width"], r["bad_text"], r["delimiter"])
         for r in staged.profile.collect()], LOADED_SCHEMA)


def load_folder(spark: SparkSession, folder: str, out_dir: str, delimiter: str = ",") -> tuple[DataFrame, DataFrame]:
    """Load every ZIP file of a folder as a typed table under ``out_dir``, whatever its size.

    Returns one row per archive (file_id, file_name, table_name, size, archive_md5, location,
    row_count, column_count, bad_text, delimiter), with a null location for those that
    hold no sound CSV, and how many cells of each column are filled (file_id, column_name, filled).
    """
    spark.dataSource.register(ZipFolder)
    staged = stage_records(spark.read.format("zip_folder").option("delimiter", delimiter).load(folder))
    loaded = load_staged(staged, out_dir)
    archives = spark.read.format("zip_folder").option("rows", "archives").load(folder)
    columns = (staged.profile.select("file_id", F.posexplode("header").alias("idx", "column_name"))
               .join(type_votes(well_formed(staged)).select("file_id", "idx", "filled"), ["file_id", "idx"], "left")
               .select("file_id", "column_name", F.coalesce("filled", F.lit(0)).alias("filled")))
    return archives.withColumn("table_name", table_name_slug(F.col("file_name"))).join(loaded, "file_id", "left"), columns
