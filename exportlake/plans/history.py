"""The history that a mirror forgets: which records each table held, from which week to which.

A mirror keeps only the newest copy of a table.  The history keeps, for every record,
the runs of generations in which the table held it.  It grows with the mirror: after
each refresh only the tables that were loaded anew or dropped are looked at, and
their records are compared with those that were there before.  All other tables cost
nothing.

Layout under the mirror root::

    history/run=<g>/<attempt>/records/   the records of the tables touched in run g: those that the
                                         table holds from now on, and those that ended with this run
    history/run=<g>/<attempt>/touched/   the names of these tables

What a table holds now is therefore in the last run that touched it, and nothing is
ever rewritten.  A run that stopped part way is done again in a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.plans.loading import Staged, well_formed
from exportlake.plans.mirror import FOLDER, complete_runs, read_manifest
from exportlake.session import as_local, complete_folders, local_rows

TABLE = (*FOLDER, "table_name")
RECORD = (*TABLE, "names", "values")
RECORDS = ("tenant string, side string, table_name string, names array<string>, values array<string>, "
           "valid_from int, valid_to int, run int")
TOUCHED = "tenant string, side string, table_name string, run int"


def text_records(staged: Staged, archives: DataFrame, numbered: bool = False) -> DataFrame:
    """The records of ``archives`` (file_id, and columns to keep) with ``names`` and ``values``.

    Names are sorted, equal ones in the order of the file, and values follow them,
    so the order of an archive's columns doesn't matter.  ``numbered`` adds record_no, the
    place in the file.
    """
    order = F.array_sort(F.transform("header", lambda name, i: F.struct(name.alias("name"), i.alias("i"))))
    heads = as_local(archives.join(staged.profile.select("file_id", order.alias("order")), "file_id"))
    kept = [c for c in archives.columns if c != "file_id"]
    return well_formed(staged).join(heads, "file_id").select(
        *kept, *["record_no"][:numbered], F.col("order.name").alias("names"), F.transform("order.i", lambda i: F.get("fields", i)).alias("values"))


def _done(spark: SparkSession, root: str) -> dict[int, str]:
    """The attempt that completed the history of each run."""
    found: dict[int, str] = {}
    for touched in complete_folders(spark, f"{root}/history/run=*/*/touched"):
        attempt = touched.rsplit("/", 1)[0]
        found.setdefault(int(attempt.rsplit("/", 2)[1].removeprefix("run=")), attempt)
    return found


def _read(spark: SparkSession, attempts: list[str], part: str, schema: str) -> DataFrame:
    if not attempts:
        return local_rows(spark, [], schema)
    return spark.read.schema(schema).parquet(*[f"{a}/{part}" for a in attempts])


def _split(spark: SparkSession, attempts: list[str]) -> tuple[DataFrame, DataFrame]:
    """Records that tables hold now, and those that ended."""
    last = as_local(_read(spark, attempts, "touched", TOUCHED).groupBy(*TABLE).agg(F.max("run").alias("run")))
    records = _read(spark, attempts, "records", RECORDS)
    return records.where("valid_to is null").join(last, [*TABLE, "run"], "left_semi"), records.where("valid_to is not null")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row for each record and each unbroken run of generations in which its table held it.

    Columns: tenant, side, table_name, names, values, valid_from and valid_to, the
    generation in which the record was gone; null if it is still there.
    """
    held, ended = _split(spark, list(_done(spark, root.rstrip("/")).values()))
    return held.unionByName(ended).select(*RECORD, "valid_from", "valid_to")


def extend_history(spark: SparkSession, root: str, run: int, files: DataFrame, staged: Staged) -> None:
    """Add what refresh ``run`` changed.

    ``files`` names that generation's archives (file_id, tenant, side, file_name) and
    ``staged`` holds their text.  Repeats of a record count once.
    """
    root = root.rstrip("/")
    done = _done(spark, root)
    if run in done:
        return
    runs = complete_runs(spark, root)
    previous = max((r for r in runs if r < run), default=None)
    now = read_manifest(spark, root, run).select(*TABLE, "file", "location")
    before = (read_manifest(spark, root, previous) if previous is not None else now.limit(0)).select(
        *TABLE, F.col("location").alias("old"))
    touched = as_local(now.join(before, list(TABLE), "full_outer").where(~F.col("location").eqNullSafe(F.col("old"))))
    loaded = (touched.where("location is not null").withColumnRenamed("file", "file_name")
              .join(files.select("file_id", *FOLDER, "file_name"), [*FOLDER, "file_name"]).select("file_id", *TABLE))

    held, _ = _split(spark, [a for r, a in done.items() if r < run])
    old = held.join(touched.select(*TABLE), list(TABLE), "left_semi").select(*RECORD, "valid_from", F.lit(False).alias("here"))
    new = text_records(staged, loaded).select(*RECORD, F.lit(run).cast("int").alias("valid_from"), F.lit(True).alias("here"))
    # A record of both keeps its first generation; one of the old table alone ends here.
    merged = old.unionByName(new).groupBy(*RECORD).agg(F.min("valid_from").alias("valid_from"), F.bool_or("here").alias("here"))
    number = F.lit(run).cast("int")
    attempt = f"{root}/history/run={run}/{uuid.uuid4().hex}"
    (merged.select(*RECORD, "valid_from", F.when(~F.col("here"), number).alias("valid_to"), number.alias("run"))
     .write.parquet(f"{attempt}/records"))
    touched.select(*TABLE, number.alias("run")).write.parquet(f"{attempt}/touched")
