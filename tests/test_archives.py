"""Archive reading: member choice, record splitting and the three record counts."""

import zipfile

import pyarrow.parquet as pq
from conftest import files_frame, make_zip
from pyspark.sql import functions as F

from exportlake.plans import audit
from exportlake.sources.archives import (archive_members, archive_profile, csv_member,
                                         csv_records, shell_record_counts)

# A deliberately malformed CSV made up for the test: a quoted line break,
# doubled quotes, a blank line and a short record.
RAGGED = 'Id,Body\n1,"say ""hi""\nnext"\n2,NULL\n\n3\n4,ok\n'


def _archives(spark):
    return files_frame(spark, [
        ("t", "s", 1, "Multi.zip", make_zip([("readme.txt", "x"), ("sub/B.CSV", "a\n1\n"),
                                             ("a.csv", "b\n2\n3\n")])),
        ("t", "s", 1, "NoCsv.zip", make_zip([("readme.txt", "nothing")])),
        ("t", "s", 1, "Header.zip", make_zip([("h.csv", "a,b\r\n")])),
        ("t", "s", 1, "Ragged.zip", make_zip([("r.csv", RAGGED)])),
        ("t", "s", 1, "Bom.zip", make_zip([("b.csv", b"\xef\xbb\xbfx,y\r\n\r\n1,2\r\n")])),
    ])


def test_first_csv_member_in_archive_order(spark):
    files = _archives(spark)
    chosen = {r.file_id: r.member for r in csv_member(archive_members(files)).collect()}
    assert chosen[1] == "sub/B.CSV"
    assert 2 not in chosen


def test_three_counts_of_a_ragged_file(spark):
    files = _archives(spark)
    profile = {r.file_id: r for r in archive_profile(csv_records(files)).collect()}
    ragged = profile[4]
    assert ragged.matching == 3          # the mirror drops the short record
    assert ragged.records == 4           # the comparison pads it
    assert ragged.blank_lines == 1
    shell = {r.file_id: r.records for r in shell_record_counts(files).collect()}
    assert shell[4] == 5                 # raw lines, blank one included
    assert shell[2] is None              # no CSV member
    assert shell[1] == 2                 # only the lower-case '.csv' member counts
    assert profile[3].records == 0
    assert profile[5].has_bom and list(profile[5].header) == ["x", "y"]


def test_quoted_line_breaks_and_doubled_quotes_survive(spark):
    files = _archives(spark)
    rec = (csv_records(files).where((F.col("file_id") == 4) & (F.col("record_no") == 1))
           .first())
    assert list(rec.fields) == ["1", 'say "hi"\nnext']


def test_quarantine_keeps_raw_text(spark):
    files = _archives(spark)
    rows = audit.quarantine_malformed_rows(spark, files).collect()
    assert [(r.file_name, r.record_no, r.fields, r.expected, r.raw) for r in rows] == \
        [("Ragged.zip", 3, 1, 2, "3")]


def test_snapshot_validation_flags(spark):
    files = _archives(spark)
    got = {(r.file_name, r.problem, r.detail)
           for r in audit.snapshot_validation(spark, files).collect()}
    assert ("NoCsv.zip", "no_csv", None) in got
    assert ("Multi.zip", "extra_members", 2) in got
    assert ("Header.zip", "header_only", None) in got
    assert ("Bom.zip", "bom", None) in got
    assert ("Bom.zip", "blank_lines", 1) in got
    assert ("Ragged.zip", "malformed", 1) in got


def test_extract_all_csvs_last_wins(spark, tmp_path):
    files = files_frame(spark, [
        ("t", "s", 1, "B.zip", make_zip([("x/data.csv", "b\n"), ("keep.csv", "k\n")])),
        ("t", "s", 1, "A.zip", make_zip([("data.csv", "a\n"), ("UPPER.CSV", "u\n")])),
    ])
    out = str(tmp_path / "out")
    got = {(r.target, r.file_name, r.bytes) for r in audit.extract_all_csvs(files, out).collect()}
    assert got == {("data.csv", "B.zip", 2), ("keep.csv", "B.zip", 2)}
    assert (tmp_path / "out" / "t" / "s" / "1" / "data.csv").read_bytes() == b"b\n"


def test_inventory_fingerprints(spark, sf001):
    inv = audit.archive_inventory(spark.read.parquet(f"{sf001}/export_files.parquet"))
    table = pq.read_table(f"{sf001}/export_files.parquet").to_pylist()
    import hashlib
    import io
    expected = {(r["file_name"], r["side"], r["generation"]): hashlib.md5(r["content"]).hexdigest()
                for r in table}
    for r in inv.select("file_name", "side", "generation", "archive_md5").distinct().collect():
        assert expected[(r.file_name, r.side, r.generation)] == r.archive_md5
    members = sum(len(zipfile.ZipFile(io.BytesIO(r["content"])).infolist()) for r in table)
    assert inv.count() == members


def test_auto_delimiter(spark):
    files = files_frame(spark, [
        ("t", "s", 1, "Tab.zip", make_zip([("t.csv", "a\tb\n1\t2\n")])),
        ("t", "s", 1, "Semi.zip", make_zip([("s.csv", "\na;b\n1;2\n")])),
        ("t", "s", 1, "Comma.zip", make_zip([("c.csv", "a,b\n1,2\n")])),
    ])
    rows = {(r.file_id, r.record_no): list(r.fields)
            for r in csv_records(files, delimiter="auto").collect()}
    assert rows[(1, 1)] == ["1", "2"] and rows[(2, 1)] == ["1", "2"] and rows[(3, 0)] == ["a", "b"]


def test_scan_folder(spark, tmp_path):
    from exportlake.sources.archives import scan_folder
    (tmp_path / "A.zip").write_bytes(make_zip([("a.csv", "x\n1\n")]))
    (tmp_path / "notes.txt").write_text("not an archive")
    files = scan_folder(spark, str(tmp_path), tenant="t", side="dhub", generation=1)
    got = files.select("file_name", "tenant", "generation").collect()
    assert [(r.file_name, r.tenant, r.generation) for r in got] == [("A.zip", "t", 1)]
    assert shell_record_counts(files).first().records == 1
