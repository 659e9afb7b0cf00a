"""Snapshot comparison: counts, the exactly-once row diff and the summary."""

import csv
import io
import pathlib

from conftest import files_frame, make_zip
from pyspark.sql import functions as F

from exportlake.plans import compare

# Made-up users for the test, with a duplicated row, padding and a NULL token.
USERS_A = 'Id,Name\n1,Ann\n2,"  BOB  "\n3,Cy\n3,Cy\n4,Di\n5,NULL\n'
USERS_B = "Id,Name\n1,ann\n2,bob\n4,Dee\n5,\n10,Ed\n"


def _snapshots(spark):
    rows = [
        ("t", "edw", 3, "Users.zip", make_zip([("Users.csv", USERS_A)])),
        ("t", "dhub", 3, "Users.zip", make_zip([("Users.csv", USERS_B)])),
        ("t", "edw", 3, "Same.zip", make_zip([("s.csv", "a\nx\ny\n")])),
        ("t", "dhub", 3, "Same.zip", make_zip([("s.csv", "a\nx\nz\n")])),
        ("t", "edw", 3, "Dups.zip", make_zip([("d.csv", "a\nx\nx\n")])),
        ("t", "dhub", 3, "Dups.zip", make_zip([("d.csv", "a\nx\n")])),
        ("t", "edw", 3, "OnlyA.zip", make_zip([("o.csv", "a\nx\n")])),
        ("t", "edw", 3, "NoCsv.zip", make_zip([("readme.txt", "none")])),
        ("t", "dhub", 3, "NoCsv.zip", make_zip([("n.csv", "a\nx\n")])),
        ("t", "dhub", 3, "OnlyB.zip", make_zip([("b.csv", "a\nx\n")])),
        ("t", "edw", 3, "Wide.zip", make_zip([("w.csv", "a,b\n1,2\n")])),
        ("t", "dhub", 3, "Wide.zip", make_zip([("w.csv", "a\n1\n2\n")])),
    ]
    return files_frame(spark, rows)


def test_summary_and_diff(spark):
    result = compare.compare_snapshots(spark, _snapshots(spark))
    summary = {r.file_name: (r.rows_a, r.rows_b, r.difference, r.diff_file)
               for r in result.summary.collect()}
    assert summary["Users.zip"] == (6, 5, 1, True)
    assert summary["Same.zip"] == (2, 2, 0, False)
    assert summary["Dups.zip"] == (2, 1, 1, False)
    assert summary["OnlyA.zip"] == (1, None, None, False)
    assert summary["NoCsv.zip"] == (None, 1, None, False)
    assert summary["Wide.zip"] == (1, 2, -1, False)
    assert "OnlyB.zip" not in summary
    diff = sorted((tuple(r["values"]), r.source) for r in result.diffs.collect())
    assert diff == [(("10", "ed"), "from_DHUB"), (("4", "dee"), "from_DHUB"),
                    (("4", "di"), "from_EDW")]
    errors = {(r.file, r.error) for r in result.errors.collect()}
    assert ("NoCsv.zip", "no csv member") in errors
    assert any(f == "Wide.zip" and "lacks columns: b" in e for f, e in errors)


def test_always_diff_and_b_only(spark):
    result = compare.compare_snapshots(spark, _snapshots(spark), always_diff=True,
                                       include_b_only=True)
    summary = {r.file_name: (r.rows_a, r.rows_b, r.difference, r.diff_file)
               for r in result.summary.collect()}
    assert summary["Same.zip"] == (2, 2, 0, True)
    assert summary["OnlyB.zip"] == (None, 1, None, False)


def test_equal_files_have_no_diff_and_sides_swap(spark):
    same = make_zip([("u.csv", USERS_A)])
    files = files_frame(spark, [("t", "edw", 3, "U.zip", same), ("t", "dhub", 3, "U.zip", same)])
    result = compare.compare_snapshots(spark, files, always_diff=True)
    assert result.diffs.count() == 0
    swapped = files_frame(spark, [("t", "edw", 3, "U.zip", make_zip([("u.csv", USERS_B)])),
                                  ("t", "dhub", 3, "U.zip", make_zip([("u.csv", USERS_A)]))])
    flipped = compare.compare_snapshots(spark, swapped, always_diff=True)
    assert sorted(tuple(r["values"]) for r in flipped.diffs.collect()) == \
        [("10", "ed"), ("4", "dee"), ("4", "di")]


def test_html_columns_are_detected_per_side(spark):
    a = "Id,Body\n1,<p>Hello <b>World</b></p>\n2,x\n"
    b = "Id,Body\n1,hello world\n2,x\n3,y\n"
    files = files_frame(spark, [("t", "edw", 3, "H.zip", make_zip([("h.csv", a)])),
                                ("t", "dhub", 3, "H.zip", make_zip([("h.csv", b)]))])
    result = compare.compare_snapshots(spark, files)
    assert [(tuple(r["values"]), r.source) for r in result.diffs.collect()] == \
        [(("3", "y"), "from_DHUB")]


def test_header_differences(spark):
    files = files_frame(spark, [
        ("t", "edw", 3, "X.zip", make_zip([("x.csv", "a,b,c\n")])),
        ("t", "dhub", 3, "X.zip", make_zip([("x.csv", "b,a,d\n")])),
    ])
    snap = compare.read_text_snapshot(spark, files)
    got = {(r.column_name, r.change, r.pos_a, r.pos_b)
           for r in compare.header_differences(snap).collect()}
    assert got == {("a", "moved", 0, 1), ("b", "moved", 1, 0), ("c", "only_a", 2, None),
                   ("d", "only_b", None, 2)}


def test_short_first_rows_on_side_b(spark):
    # B's first rows are short (padded), so its HTML flags cover fewer columns.
    a = "Id,Name,Note\n1,a,x\n2,b,y\n"
    b = "Note,Id,Name\nx\ny,2,b\nz,3,c\n"
    files = files_frame(spark, [("t", "edw", 3, "S.zip", make_zip([("s.csv", a)])),
                                ("t", "dhub", 3, "S.zip", make_zip([("s.csv", b)]))])
    result = compare.compare_snapshots(spark, files, always_diff=True)
    diff = sorted((tuple(r["values"]), r.source) for r in result.diffs.collect())
    assert diff == [(("", "", "x"), "from_DHUB"), (("1", "a", "x"), "from_EDW"),
                    (("3", "c", "z"), "from_DHUB")]


def _read_parts(folder: pathlib.Path) -> list[list[str]]:
    """The records of a CSV file written in parts."""
    text = "".join(p.read_text("utf-8") for p in sorted(folder.glob("part-*")))
    return list(csv.reader(io.StringIO(text, newline="")))


def test_diffs_and_summary_are_written(spark, tmp_path):
    # Cells with commas, quotes and line breaks, and a column named like the side label, made up for the test.
    odd_a = 'Id,source,Text\n1,x,"a, ""b""\nc"\n2,y,same\n'
    odd_b = "Id,source,Text\n2,y,same\n3,,\n4,z,z\n"
    files = _snapshots(spark).unionByName(files_frame(spark, [
        ("u", "edw", 3, "Odd 100%.zip", make_zip([("o.csv", odd_a)])),
        ("u", "dhub", 3, "Odd 100%.zip", make_zip([("o.csv", odd_b)]))]).withColumn("file_id", F.col("file_id") + 100))
    compare.write_comparison(compare.compare_snapshots(spark, files), str(tmp_path), "S")
    users = _read_parts(tmp_path / "diffs-S" / "tenant=t" / "file=Users-diffS.csv")
    assert users == [["Id", "Name", "source"], ["10", "ed", "from_DHUB"], ["4", "dee", "from_DHUB"], ["4", "di", "from_EDW"]]
    (odd,) = (tmp_path / "diffs-S" / "tenant=u").iterdir()
    assert _read_parts(odd) == [["Id", "source", "Text", "source_side"], ["1", "x", 'a, "b" c', "from_EDW"],
                                ["3", "", "", "from_DHUB"], ["4", "z", "z", "from_DHUB"]]
    # Equal files and files without a difference have no diff.
    assert sorted(p.name for p in (tmp_path / "diffs-S" / "tenant=t").iterdir()) == ["file=Users-diffS.csv"]
    summary = _read_parts(tmp_path / "summary-differences-S.csv" / "tenant=t")
    assert ["Users.zip", "6", "5", "1", "true"] in summary and summary[0] == ["File", "Rows_EDW", "Rows_DHUB", "Difference", "Diff_File"]
    errors = _read_parts(tmp_path / "errors-S.csv" / "tenant=t")
    assert ["NoCsv.zip", "no csv member"] in errors


def test_diff_of_many_parts_stays_in_order(spark, tmp_path):
    rows = [("t", "Big.zip", [f"{i:05d}"], "from_EDW") for i in range(5000)]
    diffs = spark.createDataFrame(rows, "tenant string, file_name string, values array<string>, source string").repartition(7)
    heads = spark.createDataFrame([("t", "Big.zip", ["n"])], "tenant string, file_name string, header array<string>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compare.write_diff_files(diffs, heads, str(tmp_path), "S")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    folder = tmp_path / "diffs-S" / "tenant=t" / "file=Big-diffS.csv"
    assert len(list(folder.glob("part-*"))) > 1
    assert _read_parts(folder) == [["n", "source"]] + [[f"{i:05d}", "from_EDW"] for i in range(5000)]
