"""Lengths of documents in flat token files without an index.

A token file is nothing but ids of fixed width, with an end-of-document id after each
document.  Files are cut into blocks that are searched in parallel, a whole block at
once.  A scan over the blocks' last separators then tells where the document
began that a block's first separator ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exportlake.llm.common import stage

BLOCK_TOKENS = 1 << 22


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, pattern: str = "*.bin",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of each document in the token files of a folder: (path, document, start, n_tokens).

    Ids are little-endian and ``width`` bytes wide.  Documents and starts count
    from 0 in each file; separators aren't counted.  Two separators in a row hold a document of 0
    tokens; tokens after the last separator are a document of their own.
    A file whose size isn't a multiple of ``width`` raises an error.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", F.when(F.col("length") % width == 0, (F.col("length") / width).cast("long"))
                     .otherwise(F.raise_error(F.concat(F.lit("not whole tokens: "), "path"))).alias("tokens"))
             .where("tokens > 0"))
    last = F.floor((F.col("tokens") - 1) / block_tokens)
    blocks = files.select("path", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))

    def search(batches):
        for batch in batches:
            for path, tokens, block in zip(*(batch[c].to_pylist() for c in ("path", "tokens", "block")), strict=True):
                system, place = open_path(path)
                with system.open_input_file(place) as file:
                    file.seek(block * block_tokens * width)
                    ids = np.frombuffer(file.read(block_tokens * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + block * block_tokens
                # What follows the last separator of a file is ended by the file.
                if (block + 1) * block_tokens >= tokens and (not len(ids) or ids[-1] != separator):
                    ends = np.append(ends, tokens)
                yield pa.record_batch({"path": pa.array([path]), "block": pa.array([block], pa.int64()),
                                       "ends": pa.array([ends], pa.list_(pa.int64()))})

    found = stage(blocks.repartition("path", "block").mapInArrow(search, "path string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
            .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
                    F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("previous")))
    ended = found.join(sums, ["path", "block"]).select("path", "documents", "previous", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return ended.select("path", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"),
                        (F.col("end") - start).alias("n_tokens"))
