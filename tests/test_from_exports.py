"""Reports, warehouse tables and the row history from zipped exports, against plain Python over the same archives."""

import csv
import hashlib
import io
import os
import re
import shutil
import subprocess
import sys
import textwrap
import zipfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from exportlake import jobs
from exportlake.plans import history
from exportlake.sources.archives import scan_folder


def _load(content: bytes):
    """Header and records that a table keeps; None without a CSV."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if info.filename.lower().endswith(".csv"):
                rows = [r for r in csv.reader(io.StringIO(zf.read(info).decode("utf-8-sig"), newline="")) if r]
                return rows[0], [r for r in rows[1:] if len(r) == len(rows[0])]
    return None


def _table_name(file_name: str) -> str:
    return re.sub("[^a-z0-9]+", "_", file_name.removesuffix(".zip").lower()).strip("_")


@pytest.fixture(scope="module")
def archives(sf001):
    """(tenant, side, generation) -> file name -> archive bytes."""
    out = defaultdict(dict)
    for r in pq.read_table(f"{sf001}/export_files.parquet").to_pylist():
        out[r["tenant"], r["side"], r["generation"]][r["file_name"]] = r["content"]
    return out


def _usable(files: dict[str, bytes]) -> dict[str, tuple]:
    """Table name -> (file name, header, records) of what a build loads from one folder."""
    shared = Counter(map(_table_name, files))
    return {_table_name(f): (f, *_load(c)) for f, c in files.items()
            if _table_name(f) and shared[_table_name(f)] == 1 and _load(c)}


def test_reports_from_exports(spark, sf001, archives):
    def whole(text):
        return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text) else None

    def number(text):
        try:
            return float(text)
        except ValueError:
            return None

    expected = Counter()
    for folder, files in archives.items():
        tables = {n: [dict(zip([h.lower() for h in header], r, strict=True)) for r in rows]
                  for n, (_, header, rows) in _usable(files).items()}
        units, folders = defaultdict(list), defaultdict(list)
        for u in tables.get("organizational_units", []):
            units[whole(u["orgunitid"])].append((u["code"] or None, u["name"] or None))
        for a in tables.get("assignment_summary", []):
            folders[whole(a["orgunitid"]), whole(a["dropboxid"])].append((a["name"] or None, number(a["possiblescore"])))
        for s in tables.get("assignment_submissions", []):
            unit, box = whole(s["orgunitid"]), whole(s["dropboxid"])
            when = re.fullmatch(r"\s*(\d{4})-(\d\d)-(\d\d) (\d\d:\d\d:\d\d)[.\d]*\s*", s["lastsubmissiondate"])
            for name, most in folders[unit, box]:
                for code, course in units[unit]:
                    expected[(*folder, unit, code, course, box, name, whole(s["submitterid"]), number(s["score"]), most,
                              {"true": True, "false": False}.get(s["feedbackisread"].strip().lower()),
                              when and f"{when[2]}/{when[3]}/{when[1]} {when[4]}")] += 1
    assert expected
    assert Counter(map(tuple, jobs.exports_to_reports(spark, sf001).collect())) == expected


def _history_by_hand(archives) -> set:
    """Every folder's tables after each of its generations, then the unbroken runs of each record."""
    out = set()
    for tenant, side in {k[:2] for k in archives}:
        gens = sorted(g for t, s, g in archives if (t, s) == (tenant, side))
        kept, held = {}, defaultdict(list)
        for g in gens:
            files = archives[tenant, side, g]
            usable = {f: (t, h, r) for t, (f, h, r) in _usable(files).items()}
            # Dropped files take their table along; files without a CSV or with a rejected name keep theirs.
            kept = {f: v for f, v in kept.items() if f in files} | usable
            for name, header, rows in kept.values():
                order = sorted(range(len(header)), key=lambda i, h=header: (h[i], i))
                for record in {(name, tuple(header[i] for i in order), tuple(r[i] for i in order)) for r in rows}:
                    held[record].append(g)
        for record, present in held.items():
            start = None
            for g, following in zip(gens, [*gens[1:], None], strict=True):
                if g in present and start is None:
                    start = g
                if start is not None and (following is None or following not in present):
                    out.add((tenant, side, *record, start, following))
                    start = None
    return out


def test_history_of_all_records(spark, sf001, archives):
    rows = jobs.mirror_row_history(spark, sf001).collect()
    found = [(r.tenant, r.side, r.table_name, tuple(r.names), tuple(r["values"]), r.valid_from, r.valid_to) for r in rows]
    assert len(found) == len(set(found))
    assert set(found) == _history_by_hand(archives)


WEEKLY_RUN = """
    import sys, datetime
    from exportlake.plans import mirror
    from exportlake.session import build_session
    from exportlake.sources.archives import scan_folder
    folder, root, week = sys.argv[1], sys.argv[2], int(sys.argv[3])
    spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "2"})
    files = scan_folder(spark, folder, "t", "dhub", week)
    mirror.refresh_run(spark, files, root, week)
"""
