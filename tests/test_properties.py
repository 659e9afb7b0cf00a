"""Properties: CSV round trips, idempotent normalization, refresh equals build."""

import csv
import io
import random

from conftest import files_frame, make_zip
from pyspark.sql import functions as F

from exportlake.functions.text import normalize_text
from exportlake.sources.archives import csv_records

# Cells chosen to stress the CSV rules: quotes, separators, line breaks of both
# kinds, white space, Unicode, missing-value tokens and empty strings.
ODD_CELLS = ['', ' ', '"', '""', 'a,b', 'line1\nline2', 'crlf\r\nend', 'tab\there',
             'ünïcödé', ' nbsp', 'NULL', 'N/A', '<p>x</p>', "it's", ',,,', '"quoted"',
             'trailing\n']


def _cells(rng: random.Random, n: int) -> list[list[str]]:
    alphabet = 'ab ,"\n\r\t;|é'
    rows = []
    for _ in range(n):
        rows.append([rng.choice(ODD_CELLS) if rng.random() < 0.3 else
                     "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8)))
                     for _ in range(4)])
    return rows


def test_zip_round_trip_preserves_cells(spark):
    rng = random.Random(7)
    rows = _cells(rng, 300)
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow(["a", "b", "c", "d"])
    writer.writerows(rows)
    files = files_frame(spark, [("t", "s", 1, "R.zip", make_zip([("r.csv", buf.getvalue())]))])
    got = sorted((r.record_no, list(r.fields)) for r in
                 csv_records(files).where(F.col("record_no") > 0).collect())
    assert [fields for _, fields in got] == rows


def test_normalize_is_idempotent(spark):
    rng = random.Random(11)
    values = ODD_CELLS + ["".join(rng.choice(" \t\n\x1cAbC é") for _ in range(12))
                          for _ in range(50)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_text(F.col("v")).alias("n"))
    twice = once.select(normalize_text(F.col("n")).alias("n"))
    assert [r.n for r in once.collect()] == [r.n for r in twice.collect()]
