"""Differences by field, merged differential extracts, archives read by path, and silence chances."""

import csv
import datetime as dt
import hashlib
import io
import random
import zipfile

from conftest import files_frame, make_zip
from pyspark.sql import functions as F

from exportlake import jobs
from exportlake.functions.text import MISSING_TOKENS, clean_html_value
from exportlake.operators import silence
from exportlake.plans import compare, differentials, field_diff, loading
from exportlake.session import local_rows
from exportlake.sources.zip_folder import ZipFolder


def test_fields_that_differ(spark):
    # Made-up records with markup, missing-value tokens, repeats, and columns that only one side has.
    a = "PostId,Message,Old,N\n1,<p>Hi  there</p>,x,1\n2,NULL,x,2\n3,c,x,3\n3,c,y,3\n4,d,x,4\n5,e,x,5\n5,f,x,5\n"
    b = "N,PostId,Message,New\n1,1,hi there,n\n,2,,n\n3,3,changed,n\n6,6,g,n\n5,5,e,n\n"
    files = files_frame(spark, [("t", "edw", 3, "Discussion Posts.zip", make_zip([("p.csv", a)])),
                                ("t", "dhub", 3, "Discussion Posts.zip", make_zip([("p.csv", b)])),
                                ("t", "edw", 3, "Discussion Topics.zip", make_zip([("p.csv", "TopicId\n1\n")])),
                                ("t", "dhub", 3, "Discussion Topics.zip", make_zip([("p.csv", "Id\n2\n")]))])
    got = {(r.file_name, tuple(r.record_key), r.column_name, r.change, r.value_a, r.value_b)
           for r in field_diff.field_differences(compare.read_text_snapshot(spark, files)).collect()}
    name = "Discussion Posts.zip"
    assert got == {(name, ("2",), "N", "changed", "2", ""), (name, ("3",), "Message", "changed", "c", "changed"),
                   (name, ("4",), "", "only_a", None, None), (name, ("6",), "", "only_b", None, None),
                   (name, ("5",), "", "ambiguous", None, None)}


def test_field_differences_equal_plain_matching(spark, sf001):
    archives = {}
    for r in spark.read.parquet(f"{sf001}/export_files.parquet").where("generation = 3").collect():
        with zipfile.ZipFile(io.BytesIO(r.content)) as zf:
            members = [i for i in zf.infolist() if i.filename.lower().endswith(".csv")]
            if members and r.file_name in field_diff.KEYS:
                rows = [x for x in csv.reader(zf.read(members[0]).decode("utf-8-sig").splitlines(True)) if x]
                if all(len(x) <= len(rows[0]) for x in rows):
                    archives[r.tenant, r.side, r.file_name] = rows
    expected = set()
    for (tenant, side, name), rows in archives.items():
        other = archives.get((tenant, "dhub", name))
        if side != "edw" or other is None:
            continue
        common = [n for n in rows[0] if n in other[0]]
        if not set(field_diff.KEYS[name]) <= set(common):
            continue

        def records(table, common=common, name=name):
            out = {}
            for r in table[1:]:
                cells = dict(zip(table[0], r + [""] * (len(table[0]) - len(r)), strict=True))
                clean = {n: clean_html_value("" if cells[n] in MISSING_TOKENS else cells[n]) for n in common}
                out.setdefault(tuple(clean[k] for k in field_diff.KEYS[name]), set()).add(tuple(clean.values()))
            return out

        one, two = records(rows), records(other)
        for key in one.keys() | two.keys():
            x, y = one.get(key, set()), two.get(key, set())
            if len(x) > 1 or len(y) > 1:
                expected.add((name, key, "", "ambiguous", None, None))
            elif not x or not y:
                expected.add((name, key, "", "only_a" if x else "only_b", None, None))
            else:
                expected |= {(name, key, n, "changed", v, w) for n, v, w in zip(common, *x, *y, strict=True) if v != w}
    got = {(r.file_name, tuple(r.record_key), r.column_name, r.change, r.value_a, r.value_b)
           for r in jobs.field_differences(spark, sf001).collect()}
    assert got == expected and len(expected) > 50


def test_extracts_merge_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    rows = [("t", "F.zip", [str(rng.randrange(9))], ["k", "v"], [str(week), str(n)], week, n) for week in (1, 2, 4) for n in range(12)]
    expected = {}
    for r in rows:
        expected[r[2][0]] = (tuple(r[4]), r[5])
    for i, order in enumerate([(1, 2, 4), (4, 1, 2, 4, 1)]):
        root = str(tmp_path / str(i))
        for week in order:
            differentials.apply_extracts(local_rows(spark, [r for r in rows if r[5] == week], differentials.MERGED), root)
        merged = differentials.read_merged(spark, root).collect()
        assert {r.record_key[0]: (tuple(r["values"]), r.generation) for r in merged} == expected
        assert len(merged) == len(expected)


def test_archives_are_read_by_path(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    none = make_zip([("a.txt", "")])
    whole = make_zip([("readme.txt", "x"), ("Users.CSV", 'id,name\n1,"a\nb"\n2,\n3\n')])
    for name, data in {"Users 1.zip": whole, "Half.zip": whole[:60], "None.zip": none, "notes.txt": b"x"}.items():
        (folder / name).write_bytes(data)
    archives, columns = loading.load_folder(spark, str(folder), str(tmp_path / "out"))
    rows = {r.file_name: r for r in archives.collect()}
    assert {n: (r.table_name, r.row_count, r.size, r.archive_md5) for n, r in rows.items()} == {
        n: (t, c, len(d), hashlib.md5(d).hexdigest()) for n, t, c, d in [
            ("Users 1.zip", "users_1", 2, whole), ("Half.zip", "half", None, whole[:60]),
            ("None.zip", "none", None, none)]}
    assert {tuple(r) for r in spark.read.parquet(rows["Users 1.zip"].location).collect()} == {(1, "a\nb"), (2, None)}
    assert {(r.column_name, r.filled) for r in columns.collect()} == {("id", 2), ("name", 1)}
    spark.dataSource.register(ZipFolder)
    assert spark.read.format("zip_folder").load(str(folder)).where("record_no = 3").first().raw == "3"


def test_silence_is_estimated_from_earlier_visits_only(spark, sf001):
    cutoff = dt.datetime(2026, 11, 18)
    enrollments, log = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("enrollments", "access_log"))
    at = F.to_timestamp_ntz(F.lit(str(cutoff)))
    chances = {(r[0], r[1]): r[2] for r in silence.silence_chances(enrollments, log, cutoff).collect()}
    before = {(r[0], r[1]): r[2] for r in silence.silence_chances(enrollments, log.where(F.col("accessed") < at), cutoff).collect()}
    assert chances == before and all(0 <= p <= 1 for p in chances.values())
    visits = log.select("orgunitid", "userid", "accessed").collect()
    back = {(r.orgunitid, r.userid) for r in visits if r.accessed >= cutoff}
    late = {(r.orgunitid, r.userid) for r in visits if cutoff - dt.timedelta(days=30) <= r.accessed < cutoff}
    shares: dict[int, list[int]] = {}
    for k in chances:
        shares.setdefault(k[0], []).append(k not in late)
    def error(of):
        return sum((of(k) - (k not in back)) ** 2 for k in chances) / len(chances)
    assert error(chances.get) <= error(lambda k: sum(shares[k[0]]) / len(shares[k[0]]))
