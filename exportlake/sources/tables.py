"""Typed data-set tables as the mirror hands them to reports.

Each table is one Parquet dataset named after the data set inside a folder.
Reads go through ``spark.read.parquet`` so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven data sets that reports read.
DATASET_TABLES = (
    "org_units",
    "enrollments",
    "assignment_summary",
    "submissions",
    "topics",
    "posts",
    "access_log",
)

# The raw inputs of the mirror and of the extract catalog.
RAW_TABLES = ("export_files", "extract_responses")

# Id keys of the data sets that have one.
ID_KEYS = {
    "org_units": "orgunitid",
    "assignment_summary": "dropboxid",
    "topics": "topicid",
    "posts": "postid",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str,
                    names: tuple[str, ...] = DATASET_TABLES) -> list[str]:
    """Register tables of a folder as temporary views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(names)
