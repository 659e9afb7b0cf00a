"""Session settings and the shared work folder.

Jobs that write intermediate data (staged archive records, mirror tables,
checkpoints that cut long lineage) put it under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Without that setting a cluster session
raises an error; a local session, whose tasks all run on one machine, gets a
temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings the library relies on; callers building their own session should
# keep at least the time zone (all timestamps are zone-less wall clock).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "exportlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Run in UTC: data timestamps are zone-less UTC wall clock.

    Steps that pass through the zone-aware TIMESTAMP type (parsing dates
    with offsets, streaming event time) read and write wall clock in the
    session time zone, so jobs that use them pin it to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="exportlake-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh location under the shared folder for one job's intermediate data."""
    return "/".join([shared_dir(spark), "exportlake", *parts, uuid.uuid4().hex])


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a pattern that Spark finished writing, in ascending order."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(jpath) or [])


def local_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of metadata, such as one row per archive, held by the plan itself.

    As its size is known, Spark can tell whether to send it to the other side of
    a join, and reading it needs no tasks.
    """
    fields = StructType.fromDDL(schema)
    kinds = to_arrow_schema(fields)
    columns = [pa.array([row[i] for row in rows], kind.type) for i, kind in enumerate(kinds)]
    return spark.createDataFrame(pa.table(columns, schema=kinds), fields)


def as_local(df: DataFrame) -> DataFrame:
    """A small table's rows, computed once and then held by the plan (see ``local_rows``)."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short key for the exact files under ``path`` (names, sizes, modification times).

    Jobs use it to name reusable outputs (a mirror, a staged parse) so they
    are shared by runs over the same input and never reused for a changed one.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listing = fs.listFiles(jpath, True)
    parts = []
    while listing.hasNext():
        status = listing.next()
        parts.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]
