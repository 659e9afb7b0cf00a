"""Fill-in-the-middle, licence places and spelling variants against brute force, odd rows among them."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from exportlake.llm import infill, licences, spelling

DOCUMENT = "doc_id long, text string, infill_source string"


def made_up(pieces: list[str], n: int = 120, seed: int = 5) -> list[tuple]:
    """Random texts of the given pieces, and odd rows; all made up for the test."""
    rng = random.Random(seed)
    rows = [(i, "".join(rng.choices(pieces, k=rng.choice([1, 5, 60, 900]))), None) for i in range(n)]
    return [*rows, rows[0], (500, None, "x"), (501, "", None), (None, rows[2][1], None), (500, rows[3][1], "y")]


# ---------------------------------------------------------------- fill in the middle

PIECES = ["a", " ", "word ", "é", "漢字", "😀", "\n", "\x00", "<", ">", "P", "<P", "long passage that repeats over and over "]


def expected_infill(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    head, middle, tail = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{tail}<P>{head}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{head}<S>{tail}<M>{middle}"


def test_cuts_do_not_depend_on_where_chunks_end():
    rng = random.Random(2)
    summaries = infill.Summaries()
    for doc_id, text, _ in made_up(PIECES, 400):
        raw = (text or "").encode()
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        ends = np.array(sorted(rng.sample(range(1, len(raw)), k=min(len(raw) - 1, 40))) if len(raw) > 1 else [], np.int64)
        *facts, output = infill.cut(raw, ends, summaries, draws)
        assert (*facts, output.decode()) == expected_infill(doc_id, text)


def test_infill_equals_plain_cutting_and_restores(spark):
    rows = [*made_up(PIECES), (77, "x<M>y", None), (78, "<P", None), (79, "ab" * 40_000 + "é" * 3000, None)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    got = infill.fill_in_middle(docs).withColumn("restored", infill.restore(F.col("infill.output"), F.col("infill.form")))
    found = [(r.doc_id, r.text, tuple(r.infill), r.restored, r.infill_source) for r in got.collect()]
    assert Counter(found) == Counter((d, t, expected_infill(d, t), t or "", x) for d, t, x in rows)
    assert {f[2][1] for f in found} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_chunks_depend_on_content_only():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 256, 50_000, np.uint8)
    one = infill.chunk_ends(np.concatenate([rng.integers(0, 256, 777, np.uint8), shared])) - 777
    two = infill.chunk_ends(shared)
    assert len(two) > 10
    assert set(two) == {e for e in one if e >= infill.WINDOW}
    assert len(infill.chunk_ends(shared[:3])) == 0


# ---------------------------------------------------------------- licences

LICENCE_PIECES = ["Under the MIT License. ", "under the  mit-license ", "under the mit ", "license ", "Apache License, Version 2.0 ",
                  "CC BY-NC 4.0 ", "cc by ", "nc ", "GNU General Public License, version 3. ", "mit ", "word ", "été ", "漢", "\n"]


def places_by_hand(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    found = [(i, t.label) for t in licences.PHRASES for i in range(len(words)) if words[i:i + len(t.words)] == t.words]
    return len(words), sorted(found)


def test_all_phrases_are_found_at_their_places(spark):
    rows = made_up(LICENCE_PIECES)
    got = licences.find_licences(spark.createDataFrame(rows, DOCUMENT)).collect()
    found = Counter((r.doc_id, r.text, r.licence_words, tuple(sorted(
        (x.start, x.label) for x in r.licences if x.template < len(licences.PHRASES)))) for r in got)
    assert found == Counter((d, t, n, tuple(places)) for d, t, _ in rows for n, places in [places_by_hand(t)])
    assert all(x.score == pytest.approx(1) for r in got for x in r.licences)
    assert any(x.label == "gpl-3" for r in got for x in r.licences)


def test_notice_with_changed_words_is_found_by_its_key_phrase(spark):
    # The second text changes two words outside the key phrase, the third one inside it.
    text = "Permission is hereby granted, free of charge, to any person obtaining a copy of this {} and associated {} files"
    rows = [(1, "x " + text.format("software", "documentation"), None), (2, text.format("font", "documentation"), None),
            (3, text.format("software", "documentation").replace("charge", "cost"), None)]
    got = {r.doc_id: [(x.label, x.start, x.score) for x in r.licences]
           for r in licences.find_licences(spark.createDataFrame(rows, DOCUMENT)).collect()}
    assert got[1] == [("mit", 1, pytest.approx(1))] and got[3] == []
    ((label, start, score),) = got[2]
    assert (label, start) == ("mit", 0) and 0.5 < score < 1
    assert licences.find_licences(spark.createDataFrame([], DOCUMENT)).count() == 0


# ---------------------------------------------------------------- spelling

def test_word_counts_with_made_up_errors(spark):
    rows = made_up(["Harbour ", "harbour ", "HARBOR", "naïveté ", "Éclair ", "été ", "a", "word-word ", "漢"], 400)
    got = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(rows, DOCUMENT), 7).collect()}
    expected = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate({c: c + 32 for c in range(65, 91)})
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 7 == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            if len(run) >= 6:
                expected[run] += 1
    assert got == expected


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(9)
    words: dict[str, int] = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdefé", k=rng.choice([6, 7, 8, 30])))
        for _ in range(6):
            words[word] = rng.choice([1, 5, 5, 40, 300, 9000])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ïz", "é" + word[i]]) + word[i + 1:]
    near = defaultdict(list)
    for a in words:
        near[a] = [b for b in words if one_edit_apart(a, b)]
    expected = {}
    for a, n in words.items():
        best = min(near[a], key=lambda b: (-words[b], b), default=None)
        expected[a] = best if best is not None and words[best] >= 5 * n else None

    def root(w):
        return w if expected[w] is None else root(expected[w])

    df = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(df).collect()}
    assert got == {w: (f, root(w), words[w], len(near[w]), words.get(f)) for w, f in expected.items()}
    assert max(map(len, near.values())) > 1 and any(root(w) != f for w, f in expected.items() if f)
    assert spelling.group_variants(df.limit(0)).count() == 0
