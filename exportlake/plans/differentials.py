"""Tables kept current from a full extract and the smaller differential extracts after it.

A record replaces the one with the same key, or is added; nothing is deleted.  Every merged
record carries the generation of its extract and its place in it, and the greatest of
these wins.  So extracts can arrive in any order, and applying one again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.session import complete_folders, local_rows

KEY = ("tenant", "file_name", "record_key")
MERGED = ("tenant string, file_name string, record_key array<string>, names array<string>, values array<string>, "
          "generation int, record_no bigint")


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The merged records after the extracts applied so far."""
    versions = complete_folders(spark, f"{root.rstrip('/')}/merged/*")
    return spark.read.schema(MERGED).parquet(versions[-1]) if versions else local_rows(spark, [], MERGED)


def apply_extracts(extracts: DataFrame, root: str) -> DataFrame:
    """Merge one or more extracts into the tables under ``root``; returns the merged records.

    ``extracts`` has the columns of ``MERGED``: full and differential extracts look alike.
    Each call writes the next version; readers take the newest complete one.
    """
    spark = extracts.sparkSession
    number = len(complete_folders(spark, f"{root.rstrip('/')}/merged/*"))
    columns = [c for c in read_merged(spark, root).columns if c not in KEY]
    newest = F.max_by(F.struct(*columns), F.struct("generation", "record_no")).alias("newest")
    (read_merged(spark, root).unionByName(extracts.select(*KEY, *columns)).groupBy(*KEY).agg(newest)
     .select(*KEY, "newest.*").write.parquet(f"{root.rstrip('/')}/merged/{number:08d}-{uuid.uuid4().hex}"))
    return read_merged(spark, root)
