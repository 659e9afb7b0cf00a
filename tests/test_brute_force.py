"""Queries without reference SQL, checked against plain-Python versions."""

import io
import random
import re
import statistics
import zipfile

import pyarrow.parquet as pq

from exportlake import jobs
from exportlake.operators.assignments import exact_medians
from exportlake.sources.tables import DATASET_TABLES

HTML = re.compile(r"<\s*(p|ul|li|strong|em|span|div|br|a)[ >]", re.IGNORECASE)


def test_html_column_profile(spark, sf001):
    got = {(r.table_name, r.column_name): r for r in
           jobs.html_column_profile(spark, sf001).collect()}
    expected_keys = set()
    for name in DATASET_TABLES:
        table = pq.read_table(f"{sf001}/{name}.parquet")
        first = table.column_names[0]
        rows = table.to_pylist()
        for field in table.schema:
            if str(field.type) != "string":
                continue
            col = field.name
            expected_keys.add((name, col))
            values = [r[col] for r in rows if r[col] is not None]
            html = sum(1 for v in values if HTML.search(v))
            ordered = sorted((r for r in rows if r[col] is not None),
                             key=lambda r: (r[first] is None, r[first], r[col].encode()))
            first10 = any(HTML.search(r[col]) for r in ordered[:10])
            r = got[(name, col)]
            assert (r["values"], r.html_values, r.first10) == (len(values), html, first10)
            assert r.share == (html / len(values) if values else None)
    assert set(got) == expected_keys


def _awk_count(data: bytes) -> int:
    rows, quoted = 0, False
    lines = data.split(b"\n")
    if lines and lines[-1] == b"":
        lines.pop()
    for line in lines:
        if not quoted:
            rows += 1
        if line.replace(b'""', b"").count(b'"') % 2 == 1:
            quoted = not quoted
    return rows


def test_archive_record_count(spark, sf001):
    got = {(r.side, r.generation, r.file_name): r.records
           for r in jobs.archive_record_count(spark, sf001).collect()}
    for r in pq.read_table(f"{sf001}/export_files.parquet").to_pylist():
        zf = zipfile.ZipFile(io.BytesIO(r["content"]))
        members = [i for i in zf.infolist() if i.filename.endswith(".csv")]
        expected = sum(_awk_count(zf.read(m)) - 1 for m in members) if members else None
        assert got[(r["side"], r["generation"], r["file_name"])] == expected


def test_html_cleanup_laws(spark, sf001):
    rows = jobs.html_cleanup_posts(spark, sf001).collect()
    posts = {r["postid"] for r in pq.read_table(f"{sf001}/posts.parquet").to_pylist()}
    assert {r.postid for r in rows} == posts and len(rows) == len(posts)
    for r in rows:
        assert r.text == r.text.strip() and "  " not in r.text
        assert r.text == r.text.lower()
        assert "<p>" not in r.text and "&amp;" not in r.text


def test_department_rollup_by_walking_parents(spark, sf001):
    units = {r["orgunitid"]: r for r in pq.read_table(f"{sf001}/org_units.parquet").to_pylist()}
    visits = {}
    for r in {tuple(sorted(x.items())) for x in
              pq.read_table(f"{sf001}/access_log.parquet").to_pylist()}:
        d = dict(r)
        visits[d["orgunitid"]] = visits.get(d["orgunitid"], 0) + 1

    def chain(u):
        seen, out = {u}, [u]
        while units.get(u) and units[u]["parentid"] is not None and units[u]["parentid"] not in seen:
            u = units[u]["parentid"]
            seen.add(u)
            out.append(u)
        return out

    expected = {}
    for uid, unit in units.items():
        for anc in chain(uid):
            if anc in units and units[anc]["type"] == "Department":
                e = expected.setdefault(anc, [0, 0, 0])
                e[0] += unit["type"] == "Course Offering"
                e[1] += unit["type"] == "Section"
                e[2] += visits.get(uid, 0)
    got = {r.orgunitid: [r.courses, r.sections, r.visits]
           for r in jobs.department_rollup(spark, sf001).collect()}
    assert got == {k: v for k, v in expected.items()} | {
        k: [0, 0, 0] for k, u in units.items() if u["type"] == "Department" and k not in expected}


def test_exact_medians(spark):
    rng = random.Random(3)
    groups = {1: [5.5], 2: [1.25, 1.75], 3: [-0.5, 2.0, 2.0, 9.0], 4: [7.0] * 6,
              5: [rng.choice([-3.0, 0.0, 2.5]) + rng.random() for _ in range(401)],
              6: [rng.gauss(0, 40) for _ in range(500)]}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [(7, None), (None, 1.0)]
    got = exact_medians(spark.createDataFrame(rows, "k long, v double"), "k", "v").where("k is not null")
    assert {r.k: round(r.median, 9) for r in got.collect()} == \
        {k: round(statistics.median(values), 9) for k, values in groups.items()}
