"""Archives that broke off, or whose CSV is damaged inside: no table and no run is lost to them."""

import pytest
from conftest import files_frame, make_zip

from exportlake.plans import audit
from exportlake.streaming import reports
from exportlake.streaming.core import read_stream


def _csv(rows: int) -> str:
    return "id,square\n" + "".join(f"{i},{i * i}\n" for i in range(rows))


WHOLE = make_zip([("a.csv", _csv(3000))])
HALF = WHOLE[:len(WHOLE) // 2]
# Deliberate damage in the middle of the compressed data; the archive's directory is whole.
TORN = WHOLE[:len(WHOLE) // 2] + bytes(40) + WHOLE[len(WHOLE) // 2 + 40:]
GOOD = make_zip([("b.csv", _csv(2))])
MIXES = {"half": [HALF], "torn": [TORN], "both": [HALF, TORN], "with a whole one": [HALF, TORN, GOOD]}


def _files(spark, archives, generation=1):
    return files_frame(spark, [("t", "dhub", generation, f"F{i}.zip", data) for i, data in enumerate(archives)])


@pytest.fixture(params=MIXES, ids=lambda name: name.replace(" ", "_"))
def archives(request):
    return MIXES[request.param]


def test_ingest_goes_on(spark, tmp_path, archives):
    landing = str(tmp_path / "landing")
    _files(spark, archives).write.parquet(landing)

    def ingest():
        stream = read_stream(spark, landing, spark.read.parquet(landing).schema)
        return reports.archive_ingest(stream, str(tmp_path / "m"), str(tmp_path / "ck")).read().collect()
    assert [r.row_count for r in ingest()] == [2] * sum(a is GOOD for a in archives)
    _files(spark, [WHOLE], 2).selectExpr("file_id + 100 as file_id", "* except (file_id)").write.mode("append").parquet(landing)
    assert {(r.file_name, r.generation, r.row_count) for r in ingest()} >= {("F0.zip", 2, 3000)}


def test_counts_extraction_and_validation_report_them(spark, tmp_path, archives):
    files = _files(spark, archives)
    counts = [r.records for r in audit.archive_record_count(files).orderBy("file_name").collect()]
    assert counts == [2 if a is GOOD else None for a in archives]
    both = [(r.loaded, r.text_rows, r.shell, r.agree) for r in
            audit.count_reconciliation(spark, files).orderBy("file_name").collect()]
    assert both == [(2, 2, 2, True) if a is GOOD else (None, None, None, False) for a in archives]
    problems = {(r.file_name, r.problem) for r in audit.snapshot_validation(spark, files).collect()}
    assert problems == {(f"F{i}.zip", "unreadable") for i, a in enumerate(archives) if a is not GOOD}
    unpacked = audit.extract_all_csvs(files, str(tmp_path / "out")).collect()
    assert [r.target for r in unpacked] == ["b.csv"] * sum(a is GOOD for a in archives)


def test_an_older_sound_member_is_unpacked_instead_of_a_damaged_one(spark, tmp_path):
    got = audit.extract_all_csvs(files_frame(spark, [
        ("t", "s", 1, "A.zip", make_zip([("a.csv", "x\n")])), ("t", "s", 1, "B.zip", TORN)]), str(tmp_path))
    assert (tmp_path / "t" / "s" / "1" / "a.csv").read_text() == "x\n"
    assert [(r.target, r.file_name) for r in got.collect()] == [("a.csv", "A.zip")]
