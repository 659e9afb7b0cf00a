"""Streaming jobs end with the batch answer, across batch splits and restarts."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import make_zip
from pyspark.sql import functions as F

from exportlake import jobs
from exportlake.operators import access
from exportlake.streaming import access as stream_access
from exportlake.streaming import reports as stream_reports
from exportlake.streaming.core import KeyedLog, read_stream


def _split(src: str, dest, parts: int, upto: int | None = None) -> None:
    """Write a table's rows, in file order, as ``parts`` files (oldest first)."""
    table = pq.read_table(src)
    dest.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = dest / f"part-{i:03d}.parquet"
        if not path.exists():
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(params=["sf0.01", "odd"])
def access_stream(request, spark, sf001, odd, tmp_path):
    src = f"{odd if request.param == 'odd' else sf001}/access_log.parquet"
    schema = spark.read.parquet(src).schema
    folder = tmp_path / "incoming"
    _split(src, folder, 4)
    return lambda: read_stream(spark, str(folder), schema, files_per_batch=1), src


@pytest.fixture()
def restarted(spark, access_stream, tmp_path):
    """Runs a job over half of the files, then again over all of them, from one checkpoint."""
    stream, src = access_stream

    def run(job):
        half, schema = tmp_path / "half", spark.read.parquet(src).schema
        _split(src, half, 4, upto=2)
        for upto in (2, 4):
            _split(src, half, 4, upto=upto)
            result = job(read_stream(spark, str(half), schema, files_per_batch=1), str(tmp_path / "out"), str(tmp_path / "ck"))
        return result
    return run


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_counts_survive_a_restart(spark, sf001, tmp_path):
    src = f"{sf001}/access_log.parquet"
    schema = spark.read.parquet(src).schema
    folder = tmp_path / "incoming"
    _split(src, folder, 4, upto=2)
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    stream_access.access_counts(read_stream(spark, str(folder), schema, files_per_batch=1),
                                out, ck)
    _split(src, folder, 4)
    table = stream_access.access_counts(
        read_stream(spark, str(folder), schema, files_per_batch=1), out, ck)
    expected = (spark.read.parquet(src).groupBy("orgunitid", F.to_date("accessed").alias("day"))
                .agg(F.count(F.lit(1)).alias("visits")))
    assert _bag(table.read()) == _bag(expected)


def test_dedup(spark, access_stream, tmp_path):
    stream, src = access_stream
    out = stream_access.access_dedup(stream(), str(tmp_path / "d"), str(tmp_path / "ck"))
    assert _bag(spark.read.parquet(out)) == _bag(spark.read.parquet(src).distinct())


def test_hourly(spark, access_stream, restarted):
    got = restarted(stream_access.hourly_course_access).read()
    rows = spark.read.parquet(access_stream[1]).distinct()
    expected = (rows.groupBy("orgunitid", F.date_trunc("hour", "accessed").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("visits"),
                     F.countDistinct("userid").alias("visitors")))
    assert _bag(got) == _bag(expected)


def test_sessions(spark, access_stream, restarted):
    got = restarted(stream_access.user_sessions)
    assert _bag(got) == _bag(access.user_sessions(spark.read.parquet(access_stream[1])))


def test_late_visit_joins_two_sessions(spark, tmp_path):
    schema = "userid long, orgunitid long, accessed timestamp_ntz, source string"
    # Made-up visits; the last file's visit is a month late and closes the gap between two sessions.
    days = [["2026-01-05 10:00:00", "2026-01-05 10:50:00"], ["2026-02-05 10:00:00"], ["2026-01-05 10:25:00"]]
    folder = tmp_path / "visits"
    folder.mkdir()
    for i, times in enumerate(days):
        rows = [{"userid": 1, "orgunitid": k, "accessed": dt.datetime.fromisoformat(t), "source": None} for k, t in enumerate(times)]
        pq.write_table(pa.Table.from_pylist(rows, pa.schema([("userid", pa.int64()), ("orgunitid", pa.int64()),
                                                             ("accessed", pa.timestamp("us")), ("source", pa.string())])),
                       folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    stream = read_stream(spark, str(folder), spark.createDataFrame([], schema).schema, files_per_batch=1)
    got = stream_access.user_sessions(stream, str(tmp_path / "out"), str(tmp_path / "ck")).orderBy("session_start").collect()
    assert [(r.session_start.isoformat(), r.session_end.isoformat(), r.visits, r.courses) for r in got] == [
        ("2026-01-05T10:00:00", "2026-01-05T10:50:00", 3, 2), ("2026-02-05T10:00:00", "2026-02-05T10:00:00", 1, 1)]


def test_late_rows_are_behind_the_watermark(spark, access_stream, tmp_path):
    stream, _ = access_stream
    late = stream_access.late_row_audit(stream(), str(tmp_path / "l"), str(tmp_path / "ck"),
                                        lateness="1 hour").read()
    rows = late.collect()
    assert rows, "file order of the access log holds rows more than an hour late"
    assert all(r.accessed < r.watermark and r.hours_late > 0 for r in rows)


def test_archive_ingest_keeps_newest(spark, tmp_path):
    def csv(n):
        return "id\n" + "".join(f"{i}\n" for i in range(n))
    rows = [
        (1, "t", "dhub", 1, "Users.zip", make_zip([("u.csv", csv(1))])),
        (2, "t", "dhub", 2, "Users.zip", make_zip([("u.csv", csv(2))])),
        (3, "t", "dhub", 2, "users.zip", make_zip([("u.csv", csv(3))])),
        (4, "t", "dhub", 2, "None.zip", make_zip([("readme.txt", "x")])),
    ]
    schema = pa.schema([("file_id", pa.int64()), ("tenant", pa.string()), ("side", pa.string()),
                        ("generation", pa.int32()), ("file_name", pa.string()),
                        ("modified", pa.timestamp("us")), ("content", pa.binary())])
    folder = tmp_path / "landing"
    folder.mkdir()
    # Newer archives land first; the older copy arrives in a later batch.
    for i, ids in enumerate([[3, 4], [1, 2]]):
        chunk = [dict(zip(schema.names, (*r[:5], dt.datetime(2026, 1, 1), r[5])))
                 for r in rows if r[0] in ids]
        pq.write_table(pa.Table.from_pylist(chunk, schema), folder / f"b{i}.parquet")
        os.utime(folder / f"b{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    spark_schema = spark.read.parquet(str(folder)).schema
    stream = read_stream(spark, str(folder), spark_schema, files_per_batch=1)
    registry = stream_reports.archive_ingest(stream, str(tmp_path / "m"), str(tmp_path / "ck"))
    got = [(r.table_name, r.generation, r.file_name, r.row_count) for r in registry.read().collect()]
    assert got == [("users", 2, "users.zip", 3)]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/access_log.parquet").repartition(3).write.parquet(str(tmp_path / "access_log.parquet"))
    assert _bag(jobs.stream_access_dedup(spark, str(tmp_path))) == _bag(jobs.stream_access_dedup(spark, sf001))


def test_keyed_rows_are_merged_now_and_then(spark, tmp_path):
    table = KeyedLog(spark, str(tmp_path / "table"), "key string, n bigint", ["key"], merge_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    expected: list[dict] = [{}]
    for number, rows in enumerate(batches):
        expected.append(expected[-1] | dict(rows))
        for _ in range(2):  # a batch can be written again after a failure
            table.write(spark.createDataFrame(rows, table.schema), number)
            assert dict(table.read().collect()) == expected[-1]
    assert sorted(p.name for p in (tmp_path / "table").glob("merged=*")) == ["merged=1", "merged=3"]
    for number, rows in enumerate(expected):
        assert dict(table.read(before=number).collect()) == rows
