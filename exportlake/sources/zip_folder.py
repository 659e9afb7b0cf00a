"""A folder of ZIP archives as a Spark data source, for archives of any size.

A table cell, and so a ``binaryFile`` scan, holds at most 2 GB.  This source reads
archives by their path instead: each is one partition, whose task streams the CSV
member through the parser without holding the archive::

    spark.dataSource.register(ZipFolder)
    spark.read.format("zip_folder").load("s3://bucket/exports")                         # CSV records
    spark.read.format("zip_folder").option("rows", "archives").load("s3://bucket/exports")  # names, sizes, MD5

Records are those of ``csv_records``; ``file_id`` is a hash of the archive's path.
Every task has to reach the folder by the address given.
"""

from __future__ import annotations

import csv
import hashlib
import zipfile

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema

from exportlake.sources.archives import DAMAGE, RECORDS_SCHEMA, first_csv, new_batches, records_of

ARCHIVES_SCHEMA = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("size", pa.int64()),
                             ("archive_md5", pa.string())])
_CHUNK = 1 << 22


class ZipFolder(DataSource):
    """The archives directly in a folder whose names end in .zip."""

    @classmethod
    def name(cls) -> str:
        return "zip_folder"

    def schema(self):
        return from_arrow_schema(ARCHIVES_SCHEMA if self.options.get("rows") == "archives" else RECORDS_SCHEMA)

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


class _Reader(DataSourceReader):
    def __init__(self, options):
        self.folder = options["path"]
        self.delimiter = options.get("delimiter", ",")
        self.digests = options.get("rows") == "archives"

    def partitions(self):
        system, root = pafs.FileSystem.from_uri(self.folder)
        found = [(f.path, f.size) for f in system.get_file_info(pafs.FileSelector(root)) if f.path.lower().endswith(".zip")]
        return [InputPartition(item) for item in sorted(found)]

    def read(self, partition):
        if partition is None or partition.value is None:
            return
        path, size = partition.value
        system, _ = pafs.FileSystem.from_uri(self.folder)
        file_id = int.from_bytes(hashlib.blake2b(path.encode(), digest_size=8).digest(), "big", signed=True)
        with system.open_input_file(path) as file:
            if self.digests:
                digest = hashlib.md5()
                while chunk := file.read(_CHUNK):
                    digest.update(chunk)
                rows = [[file_id], [path.rsplit("/", 1)[-1]], [size], [digest.hexdigest()]]
                yield pa.record_batch([pa.array(r, f.type) for r, f in zip(rows, ARCHIVES_SCHEMA, strict=True)],
                                      schema=ARCHIVES_SCHEMA)
                return
            csv.field_size_limit(2 ** 31 - 1)
            out = new_batches()
            try:
                archive = zipfile.ZipFile(file)
                member = first_csv(archive)
                if member is not None:
                    yield from records_of(file_id, archive, member, out, self.delimiter)
            except DAMAGE:
                pass  # without its header row, an archive counts as unreadable
            last = out.flush()
            if last is not None:
                yield last
