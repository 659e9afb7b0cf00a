"""Mirror build and refresh over successive runs, including an interrupted run."""

import hashlib
import shutil

from conftest import files_frame, make_zip
from pyspark.sql import functions as F

from exportlake.plans import loading


def _csv(n: int) -> str:
    return "id,name\n" + "".join(f"{i},n{i}\n" for i in range(n))


A3 = make_zip([("a.csv", _csv(3))])
A5 = make_zip([("a.csv", _csv(5))])
B2 = make_zip([("b.csv", _csv(2))])
A_NOCSV = make_zip([("readme.txt", "gone")])


def test_unique_column_names():
    from exportlake.plans.loading import unique_names
    assert unique_names(["Id", "ID", "", "id_1", "Name", "Name"]) == \
        ["Id", "ID_1", "column2", "id_1_1", "Name", "Name_1"]


def test_empty_csv_member_does_not_stop_a_build(spark, tmp_path):
    rows = [("t", "dhub", 1, "Users.zip", make_zip([("users.csv", "UserId\n1\n2\n")])),
            ("t", "dhub", 1, "Nothing.zip", make_zip([("nothing.csv", "")]))]
    files = files_frame(spark, rows)
    loaded = {r.file_id: r for r in loading.load_archives(spark, files, str(tmp_path / "tables")).collect()}
    assert spark.read.parquet(loaded[1].location).count() == loaded[1].row_count == 2
    assert spark.read.parquet(loaded[2].location).count() == loaded[2].row_count == 0


def _many(spark, n: int):
    return files_frame(spark, [("t1", "dhub", 1, f"Table{i}.zip", make_zip([("a.csv", f"id,name\n{i},x\n")])) for i in range(n)])


def test_staged_files_do_not_follow_the_archives(spark):
    staged = loading.stage_archives(spark, _many(spark, 60))
    assert len(staged.records.inputFiles()) < 20
    assert staged.records.where("record_no > 0").count() == 60


def test_headers_are_found_without_reading_the_records(spark):
    staged = loading.stage_archives(spark, _many(spark, 5))
    headers = staged.records.where("is_header").select("record_no", F.input_file_name().alias("path")).collect()
    others = staged.records.where("record_no > 0").select(F.input_file_name().alias("path")).collect()
    assert [r.record_no for r in headers] == [0] * 5
    assert not {r.path for r in headers} & {r.path for r in others}


def test_a_column_takes_the_narrowest_type_that_fits_all_values(spark):
    columns = {"bigint": ["1", "+5", "-0", ""], "double": ["1", "1.2e-5", "99999999999999999999", ".5"],
               "boolean": ["true", "FALSE", "", "True"], "date": ["2026-01-02", "", "1999-12-31", "2024-02-29"],
               "timestamp_ntz": ["2026-01-02 03:04", "2026-01-02T03:04:05.123", "", ""]}
    texts = [["007", "1", "", ""], ["e5", "", "", ""], ["2026-02-30", "", "", ""], ["1", "true", "", ""], ["", "", "", ""],
             ["2026-01-02", "2026-01-02 03:04", "", ""], ["true", "truth", "", ""], ["+", "-", "", ""], ["1234-5", "", "", ""]]
    wanted = [*columns, *["string"] * len(texts)]
    rows = [(1, list(cells)) for cells in zip(*columns.values(), *texts, strict=True)]
    types = loading.infer_types(spark.createDataFrame(rows, "file_id long, fields array<string>"))
    assert [r.type for r in types.orderBy("idx").collect()] == wanted


def test_records_of_a_large_archive_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loading, "STAGED_TOGETHER", 100)
    (tmp_path / "Large.zip").write_bytes(make_zip([("a.csv", "id\n" + "".join(f"{i}\n" for i in range(5000)))]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        archives, _ = loading.load_folder(spark, str(tmp_path), str(tmp_path / "out"))
        table = spark.read.parquet(archives.first().location)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(table.inputFiles()) > 1
    assert sorted(r.id for r in table.collect()) == list(range(5000))
