"""Shared pieces of the streaming jobs.

Sources are Structured Streaming file sources over a folder of Parquet files
(optionally restricted by a glob), so new files arriving in the folder are
new micro-batches.  Sinks are either Spark's exactly-once file sink (append
outputs) or a *versioned table*: a folder with one complete Parquet version
per micro-batch, written from ``foreachBatch``.  A version is named by its
batch id, so a batch replayed after a restart rewrites the same version, and
readers take the newest version that finished its commit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from exportlake.session import local_rows

# How far (by event time) a row may be behind the newest one before the audit
# of late rows lists it.  The access log's late rows are stamped up to seven
# days before their neighbours.
DEFAULT_LATENESS = "8 days"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder`` (matching ``glob``).

    Unless the session names a state store, state is kept by RocksDB, on the
    executors' disks, as that of a long stream outgrows their memory.
    """
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, ROCKS_DB)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(writer, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


class VersionedTable:
    """A table kept as one complete Parquet version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self, kind: str = "v") -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith(f"{kind}=") and fs.exists(done):
                out.append(int(name.split("=")[1]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before``), or an empty table."""
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return local_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")

    def replace_keys(self, updates: DataFrame, keys: list[str], batch_id: int) -> None:
        """New version = previous rows whose keys were not updated + the updates."""
        previous = self.read(before=batch_id)
        kept = previous.join(updates.select(*keys), keys, "left_anti")
        self.write(kept.unionByName(updates.select(*previous.columns)), batch_id)


class AppendLog(VersionedTable):
    """Rows added per micro-batch: batch ``b`` writes only its own rows.

    Reading unions every complete batch folder, so a batch replayed after a
    restart rewrites its own folder and nothing is counted twice.
    """

    def read(self, before: int | None = None) -> DataFrame:
        batches = [v for v in self._versions() if before is None or v < before]
        if not batches:
            return local_rows(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.root}/v={b}" for b in batches])


class KeyedLog(AppendLog):
    """A table of keyed rows that keeps, per micro-batch, only the rows it changed.

    The newest row of a key counts.  A batch costs what it changes, not what
    the table holds.  Every ``merge_every`` batches the newest rows of all keys
    are written together, and readers start from there, so they never read more
    than that many batches besides.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str], merge_every: int = 50):
        super().__init__(spark, root, schema)
        self.keys = keys
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        # A replayed batch changes nothing, so rows that were merged before stay right.
        if (batch_id + 1) % self.merge_every == 0 and batch_id not in self._versions("merged"):
            self.read(before=batch_id + 1).write.mode("overwrite").parquet(f"{self.root}/merged={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        merged = max((m for m in self._versions("merged") if before is None or m < before), default=-1)
        batches = [v for v in self._versions() if v > merged and (before is None or v < before)]
        parts = []
        if merged >= 0:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.root}/merged={merged}")
                         .withColumn("v", F.lit(merged).cast("long")))
        if batches:
            parts.append(self.spark.read.schema(f"{self.schema}, v bigint").option("basePath", self.root)
                         .parquet(*[f"{self.root}/v={b}" for b in batches]))
        if not parts:
            return local_rows(self.spark, [], self.schema)
        rows = reduce(DataFrame.unionByName, parts)
        columns = [c for c in rows.columns if c != "v"]
        values = [c for c in columns if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "v").alias("newest"))
                .select(*self.keys, "newest.*").select(*columns))
