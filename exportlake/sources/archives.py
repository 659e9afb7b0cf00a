"""Zipped CSV archives as Spark DataFrames.

An archive folder is given as a DataFrame with one row per archive holding its
bytes (``content``), the way a ``binaryFile`` scan or a table of stored
exports delivers them.  A deflated member cannot be split, so each archive is
read by exactly one task: ``mapInArrow`` opens it in place (no copy to local
disk), streams the chosen member through the C ``csv`` reader and emits Arrow
batches of records.  Everything after that (counting, typing, diffing) is
DataFrame work that Spark spreads over the cluster.

Record rules (shared by the mirror, the comparison and the audits):

* The CSV member of an archive is its first member, in archive order, whose
  name ends in ``.csv`` in any case.
* A leading UTF-8 byte-order mark is dropped (and reported).
* Fields are comma-separated; quoted fields may hold commas, doubled quotes
  and line breaks.
* Blank lines are skipped; the first non-blank record is the header.
* ``record_no`` numbers the non-blank records after the header from 1.
* A record with bytes that aren't UTF-8 is marked ``bad_text``; such bytes are
  shown as escapes like ``\\xff``, so that no text passes for what it isn't.
"""

from __future__ import annotations

import codecs
import csv
import hashlib
import io
import itertools
import re
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from exportlake.session import as_local

ARCHIVE_KEY = ("tenant", "side", "generation", "file_name")

MEMBERS_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("ordinal", pa.int32()), ("member", pa.string()),
    ("compressed", pa.int64()), ("size", pa.int64()), ("sound", pa.bool_()),
])

RECORDS_SCHEMA = pa.schema([
    ("file_id", pa.int64()),
    ("record_no", pa.int64()),          # 0 for the header row
    ("fields", pa.list_(pa.string())),
    ("raw", pa.string()),               # stored text, only for records that a table leaves out
    ("bad_text", pa.bool_()),           # records only: whether some bytes aren't UTF-8
    ("has_bom", pa.bool_()),            # header row only
    ("blank_lines", pa.int64()),        # header row only
    ("member", pa.string()),            # header row only: the member read
    ("delimiter", pa.string()),         # header row only; null for a single column
])

DIRECTORY_SCHEMA = pa.schema([("file_id", pa.int64()), ("member", pa.string()), ("unreadable", pa.bool_()),
                              ("md5", pa.string())])

SHELL_SCHEMA = pa.schema([("file_id", pa.int64()), ("records", pa.int64())])

EXTRACTED_SCHEMA = pa.schema([
    ("file_id", pa.int64()), ("ordinal", pa.int32()), ("path", pa.string()),
    ("bytes", pa.int64()),
])

# What reading a damaged, encrypted or oddly packed member raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError)

_BATCH_ROWS = 4096
_CHUNK = 1 << 22


def scan_folder(spark, folder: str, tenant: str | None = None, side: str | None = None,
                generation: int | None = None) -> DataFrame:
    """The ZIP archives directly inside a folder, shaped like ``export_files``.

    Uses Spark's ``binaryFile`` source with a ``*.zip`` filter (names are
    matched case-sensitively; files whose names start with '_' or '.' are
    skipped by the source, and one file is limited to 2 GB).  ``file_id`` is
    a 64-bit hash of the path, stable across runs.  A missing folder raises.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
           .option("recursiveFileLookup", "false").load(folder))
    return raw.select(
        F.xxhash64("path").alias("file_id"), F.lit(tenant).cast("string").alias("tenant"),
        F.lit(side).cast("string").alias("side"),
        F.lit(generation).cast("int").alias("generation"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"), "content")


def _open(content) -> zipfile.ZipFile:
    return zipfile.ZipFile(pa.BufferReader(content))


RECORDS = from_arrow_schema(RECORDS_SCHEMA)


class _Batches:
    """Accumulates output rows and cuts Arrow record batches."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.rows: list[tuple] = []

    def add(self, *values) -> None:
        self.rows.append(values)

    def full(self) -> bool:
        return len(self.rows) >= _BATCH_ROWS

    def flush(self):
        if not self.rows:
            return None
        batch = pa.RecordBatch.from_arrays(
            [pa.array(c, type=f.type) for c, f in zip(zip(*self.rows), self.schema, strict=True)],
            schema=self.schema)
        self.rows = []
        return batch


def new_batches() -> _Batches:
    """An empty store for rows of ``records_of``."""
    return _Batches(RECORDS_SCHEMA)


# ---------------------------------------------------------------- members

def _list_members(test_csv: bool):
    def run(batches):
        out = _Batches(MEMBERS_SCHEMA)
        for batch in batches:
            ids = batch.column("file_id").to_pylist()
            contents = batch.column("content")
            for i, file_id in enumerate(ids):
                try:
                    zf = _open(contents[i].as_buffer())
                except zipfile.BadZipFile:
                    out.add(file_id, None, None, None, None, None)
                    continue
                for ordinal, info in enumerate(zf.infolist()):
                    tested = test_csv and info.filename.lower().endswith(".csv")
                    out.add(file_id, ordinal, info.filename, info.compress_size, info.file_size,
                            _is_sound(zf, info) if tested else None)
                    if out.full():
                        yield out.flush()
        last = out.flush()
        if last is not None:
            yield last
    return run


def spread_archives(files: DataFrame) -> DataFrame:
    """Deal archives (file_id, content) out over the tasks.

    A table of archives is often one small file, which would leave all the
    unpacking to one task.  The compressed bytes are far smaller than the text
    they hold, so moving them costs little.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file_id", "content").repartition(tasks, "file_id")


def archive_members(files: DataFrame, test_csv: bool = False) -> DataFrame:
    """One row per member of each archive: (file_id, ordinal, member, compressed,
    size, sound, is_csv).  Only the archive directory is read, nothing is inflated,
    unless ``test_csv`` asks whether each CSV member is ``sound`` (else null).
    An archive that can't be opened has one row, without a member."""
    members = spread_archives(files).mapInArrow(
        _list_members(test_csv), from_arrow_schema(MEMBERS_SCHEMA))
    return members.withColumn("is_csv", F.lower(F.col("member")).endswith(".csv"))


def _read_directories(batches):
    out = _Batches(DIRECTORY_SCHEMA)
    for batch in batches:
        for file_id, content in zip(batch.column("file_id").to_pylist(), batch.column("content")):
            data = content.as_buffer()
            try:
                member, unreadable = first_csv(_open(data)), None
            except zipfile.BadZipFile:
                member, unreadable = None, True
            out.add(file_id, member, unreadable, hashlib.md5(data).hexdigest())
            if out.full():
                yield out.flush()
    last = out.flush()
    if last is not None:
        yield last


def archive_directories(files: DataFrame) -> DataFrame:
    """One row per archive: (file_id, member, unreadable, md5), from one pass over its bytes.

    ``member`` is the CSV member it is read from (null if none), ``unreadable`` is true if it
    can't be opened (else null), and ``md5`` is the lower-case hex MD5 of its bytes.
    """
    return spread_archives(files).mapInArrow(_read_directories, from_arrow_schema(DIRECTORY_SCHEMA))


def unreadable_archives(members: DataFrame) -> DataFrame:
    """(file_id, unreadable) of the archives that can't be opened, such as broken downloads."""
    return members.where(F.col("member").isNull()).select("file_id", F.lit(True).alias("unreadable"))


def csv_member(members: DataFrame) -> DataFrame:
    """(file_id, member, extra_members): the CSV member each archive is read from,
    and how many other members the archive holds."""
    chosen = (members.where(F.col("is_csv"))
              .groupBy("file_id")
              .agg(F.min_by("member", "ordinal").alias("member")))
    totals = members.groupBy("file_id").agg(F.count(F.lit(1)).alias("members"))
    return chosen.join(totals, "file_id").select(
        "file_id", "member", (F.col("members") - 1).alias("extra_members"))


# ---------------------------------------------------------------- records

# Delimiters tried when the delimiter is detected from the header line.
AUTO_DELIMITERS = (",", "\t", ";", "|")


_QUOTED = re.compile(r'"(?:[^"]|"")*"')
# What bytes that aren't UTF-8 are decoded to.
_UNDECODED = re.compile("[\udc80-\udcff]")


def _escaped(text: str) -> str:
    """Text with the bytes that aren't UTF-8 written as escapes."""
    return text.encode("utf-8", "surrogateescape").decode("utf-8", "backslashreplace")


def _sniff(header: str) -> str:
    """The candidate delimiter occurring most often outside quotes in a header (ties: first)."""
    bare = _QUOTED.sub("", header)
    counts = [(bare.count(d), -i, d) for i, d in enumerate(AUTO_DELIMITERS)]
    best = max(counts)
    return best[2] if best[0] > 0 else ","


def records_of(file_id: int, zf: zipfile.ZipFile, member: str, out: _Batches,
                delimiter: str = ","):
    """Add a member's records to ``out``, its header last, and yield the batches that fill up."""
    with zf.open(member) as fh:
        has_bom = fh.peek(3)[:3] == codecs.BOM_UTF8
        text = io.TextIOWrapper(fh, encoding="utf-8-sig", errors="surrogateescape", newline="")
        pending: list[str] = []
        head: list[str] = []
        if delimiter == "auto":
            quotes = 0
            for line in text:
                head.append(line)
                quotes += line.count('"')
                if line.strip("\r\n") and quotes % 2 == 0:
                    break
            delimiter = _sniff("".join(head))

        undecoded = False

        def lines():
            nonlocal undecoded
            for line in itertools.chain(head, text):
                pending.append(line)
                undecoded = undecoded or (not line.isascii() and _UNDECODED.search(line) is not None)
                yield line

        header = None
        blank = 0
        record_no = 0
        for row in csv.reader(lines(), delimiter=delimiter, strict=False):
            if not row:
                blank += 1
                pending.clear()
                continue
            bad_text, undecoded = undecoded, False
            if bad_text:
                row = [_escaped(field) for field in row]
            if header is None:
                header = row
                pending.clear()
                continue
            record_no += 1
            raw = None
            if bad_text or len(row) != len(header):
                raw = _escaped("".join(pending))
                if raw.endswith("\r\n"):
                    raw = raw[:-2]
                elif raw.endswith(("\n", "\r")):
                    raw = raw[:-1]
            pending.clear()
            out.add(file_id, record_no, row, raw, bad_text, None, None, None, None)
            if out.full():
                yield out.flush()
        header = header or []
        out.add(file_id, 0, header, None, None, has_bom, blank, member, delimiter if len(header) > 1 else None)


def first_csv(zf: zipfile.ZipFile) -> str | None:
    """The CSV member that an archive is read from."""
    for info in zf.infolist():
        if info.filename.lower().endswith(".csv"):
            return info.filename
    return None


def _is_sound(zf: zipfile.ZipFile, member: zipfile.ZipInfo) -> bool:
    """Whether a member can be read to its end."""
    try:
        with zf.open(member) as fh:
            while fh.read(_CHUNK):
                pass
    except DAMAGE:
        return False
    return True


def _parse_records(delimiter: str):
    def run(batches):
        csv.field_size_limit(2 ** 31 - 1)
        out = _Batches(RECORDS_SCHEMA)
        for batch in batches:
            ids = batch.column("file_id").to_pylist()
            contents = batch.column("content")
            for i, file_id in enumerate(ids):
                try:
                    zf = _open(contents[i].as_buffer())
                except zipfile.BadZipFile:
                    continue
                member = first_csv(zf)
                if member is None:
                    continue
                try:
                    yield from records_of(file_id, zf, member, out, delimiter)
                except DAMAGE:
                    continue
                if out.full():
                    yield out.flush()
        last = out.flush()
        if last is not None:
            yield last
    return run


def csv_records(files: DataFrame, delimiter: str = ",") -> DataFrame:
    """Parse the CSV member of every archive into records.

    Returns (file_id, record_no, fields, raw, bad_text, has_bom, blank_lines, member, delimiter).
    The header is the row with record_no 0 and also carries the member's
    name, delimiter, byte-order-mark flag and blank-line count.  It comes last, once the member was
    read to its end, so records without a header are the sound part of a damaged member and count
    for nothing; archives without a CSV member give no rows.  Archives are dealt out over the tasks,
    and each task chooses the members of its own.  ``delimiter="auto"`` picks comma, tab, semicolon
    or pipe from each member's header line.
    """
    return spread_archives(files).mapInArrow(
        _parse_records(delimiter), RECORDS)


def archive_profile(records: DataFrame) -> DataFrame:
    """Per archive: header, width and record counts from ``csv_records`` output.

    Columns: file_id, header, width, has_bom, blank_lines, delimiter, member, records (non-blank
    records after the header), matching (valid records of the header's width),
    bad_text (those of that width that aren't valid UTF-8), short_records, long_records.
    Records are counted by their width before they meet the headers, so the
    join is between a few rows an archive.  Staged records come with their width
    (n_fields) and with the headers apart (is_header), so that their text isn't read.
    """
    if "is_header" not in records.columns:
        records = records.withColumns({"is_header": F.col("record_no") == 0, "n_fields": F.size("fields")})
    head = records.where("is_header").select(
        "file_id", F.col("fields").alias("header"), F.size("fields").alias("width"),
        "has_bom", "blank_lines", "delimiter", "member")
    widths = (records.where("not is_header")
              .groupBy("file_id", F.col("n_fields").alias("n"), F.col("bad_text").alias("bad"))
              .agg(F.count(F.lit(1)).alias("rows")))
    matches = F.col("n") == F.col("width")
    counts = {"records": F.lit(True), "matching": matches & ~F.col("bad"), "bad_text": matches & F.col("bad"),
              "short_records": F.col("n") < F.col("width"), "long_records": F.col("n") > F.col("width")}
    found = (head.select("file_id", "width").join(widths, "file_id").groupBy("file_id")
             .agg(*[F.sum(F.when(kind, F.col("rows")).otherwise(0)).alias(name) for name, kind in counts.items()]))
    return head.join(found, "file_id", "left").fillna(0, list(counts))


# ---------------------------------------------------------------- raw lines

def _count_lines(fh) -> int:
    """Lines that begin outside a quoted field (quote parity carried across lines)."""
    rows = 0
    quoted = False
    rest = b""
    while True:
        chunk = fh.read(_CHUNK)
        if not chunk:
            break
        parts = (rest + chunk).split(b"\n")
        rest = parts.pop()
        for line in parts:
            if not quoted:
                rows += 1
            if line.count(b'"') & 1:
                quoted = not quoted
    if rest:
        if not quoted:
            rows += 1
    return rows


def _shell_counts(batches):
    out = _Batches(SHELL_SCHEMA)
    for batch in batches:
        ids = batch.column("file_id").to_pylist()
        contents = batch.column("content")
        for i, file_id in enumerate(ids):
            try:
                zf = _open(contents[i].as_buffer())
            except zipfile.BadZipFile:
                out.add(file_id, None)
                continue
            total = None
            for info in zf.infolist():
                if info.filename.endswith(".csv"):
                    try:
                        with zf.open(info) as fh:
                            total = (total or 0) + _count_lines(fh) - 1
                    except DAMAGE:
                        total = None
                        break
            out.add(file_id, total)
            if out.full():
                yield out.flush()
    last = out.flush()
    if last is not None:
        yield last


def shell_record_counts(files: DataFrame) -> DataFrame:
    """(file_id, records): CSV records counted from raw lines, one header per member.

    Counts every member whose name ends in lower-case '.csv'; a line counts if
    it begins outside a quoted field.  Null when the archive has no such
    member, or when one of them is damaged.
    """
    return spread_archives(files).mapInArrow(
        _shell_counts, from_arrow_schema(SHELL_SCHEMA))


# ---------------------------------------------------------------- extraction

def _extract(out_dir: str, targets: dict[int, list[tuple[int, str]]]):
    def run(batches):
        import posixpath

        from pyarrow import fs as pafs
        filesystem, root = pafs.FileSystem.from_uri(out_dir)
        out = _Batches(EXTRACTED_SCHEMA)
        for batch in batches:
            ids = batch.column("file_id").to_pylist()
            contents = batch.column("content")
            for i, file_id in enumerate(ids):
                zf = _open(contents[i].as_buffer())
                infos = zf.infolist()
                for ordinal, target in targets.get(file_id, ()):
                    path = posixpath.join(root, target)
                    filesystem.create_dir(posixpath.dirname(path), recursive=True)
                    written = 0
                    with zf.open(infos[ordinal]) as src, \
                            filesystem.open_output_stream(path) as dst:
                        while True:
                            chunk = src.read(_CHUNK)
                            if not chunk:
                                break
                            dst.write(chunk)
                            written += len(chunk)
                    out.add(file_id, ordinal, target, written)
        last = out.flush()
        if last is not None:
            yield last
    return run


def extract_members(files: DataFrame, chosen: DataFrame, out_dir: str) -> DataFrame:
    """Write chosen members, bytes unchanged, under ``out_dir``.

    ``chosen`` has (file_id, ordinal, target_path), target_path relative to
    ``out_dir``; each target must appear once, so no two tasks write the same
    file and a retried task rewrites identical bytes.  The choice is metadata
    (one row per member) and travels to the tasks with the function; archives
    are narrowed by a filter before they are dealt out.  The members are written
    by this call, once, however often its result is read.  Returns
    (file_id, ordinal, path, bytes).
    """
    targets: dict[int, list[tuple[int, str]]] = {}
    for r in chosen.select("file_id", "ordinal", "target_path").collect():
        targets.setdefault(r["file_id"], []).append((r["ordinal"], r["target_path"]))
    todo = files.where(F.col("file_id").isin(list(targets))).select("file_id", "content")
    written = spread_archives(todo).mapInArrow(_extract(out_dir, targets), from_arrow_schema(EXTRACTED_SCHEMA))
    return as_local(written)
