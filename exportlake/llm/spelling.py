"""Spelling variants of a corpus's words, found over a reduced alphabet.

Words that differ by one letter still differ by at most one once their letters are
hashed to a few symbols.  So every word's reduced form is expanded to its full
neighbourhood, all strings one edit away, which is small for a small alphabet; the
neighbourhoods are joined with the reduced vocabulary, and the pairs that meet are
verified on the words themselves.  Neighbourhoods and vocabulary are keyed by a
64-bit hash of the reduced form; a clash costs one more comparison and never a pair.

Words are counted in the tasks that read the texts, so frequent words are no hot keys,
and all that follows works on the distinct words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents, stage
from exportlake.llm.shingles import mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SYMBOLS = 8
#: A word is a variant of one near it that occurs this many times as often.
DOMINANCE = 5
MIN_LENGTH = 6
MIN_COUNT = 5
#: Distinct words that a task counts before it passes its counts on.
COUNTED_AT_ONCE = 500_000
#: One run in so many loses a letter when typing errors are made up.
ERROR_EVERY = 199
_POWERS = np.cumprod(np.full(1 << 12, 0xD1342543DE82EF95, np.uint64))


def _sums(seen: Counter) -> pa.RecordBatch:
    return pa.record_batch({"word": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})


def word_counts(docs: DataFrame, error_every: int = 0, min_length: int = MIN_LENGTH, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """How often each word of at least ``min_length`` letters occurs in all whole texts: (word, n).

    Words are runs of Latin letters, with A-Z as small letters.  With
    ``error_every``, one of so many distinct runs of a document loses a letter
    first, chosen by a hash of id and run, so that variants are known to exist.
    Null texts have no words; a null id is hashed as an empty one.
    """
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for name, whole in zip(batch["doc_id"], batch["text"], strict=True):
                whole = whole.as_py() or ""
                runs = Counter(LETTERS.findall(whole.lower() if whole.isascii() else whole.translate(_CAPITALS)))
                start = zlib.crc32(f"{name.as_py() if name.is_valid else ''}:".encode())
                for run, n in runs.items():
                    if error_every and not (h := zlib.crc32(run.encode(), start)) % error_every:
                        run = run[:h % len(run)] + run[h % len(run) + 1:]
                    if len(run) >= min_length:
                        seen[run] += n
                if len(seen) >= COUNTED_AT_ONCE:
                    yield _sums(seen)
                    seen = Counter()
        yield _sums(seen)

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _reduced(words: list[str]) -> np.ndarray:
    """Symbols from 1 of words of one length, a row each."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return (mix(codes) % np.uint64(SYMBOLS) + np.uint64(1)).reshape(len(words), -1)


def _key(symbols: np.ndarray) -> np.ndarray:
    """A hash of each row of symbols."""
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def _powers(length: int) -> np.ndarray:
    if length <= len(_POWERS):
        return _POWERS[:length]
    return np.cumprod(np.full(length, _POWERS[0], np.uint64))


def neighbourhood(symbols: np.ndarray) -> np.ndarray:
    """Hashes of each row's reduced form and of all strings one edit away from it.

    A hash is a sum over the places, so an edit changes the sum of the places
    before it not at all, and those behind it move by one power.
    """
    rows, length = symbols.shape
    powers, alphabet = _powers(length + 1), np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    none = np.zeros((rows, 1), np.uint64)
    before = np.hstack([none, np.cumsum(symbols * powers[:length], axis=1, dtype=np.uint64)])
    whole = before[:, -1:]
    later = np.cumsum(symbols * powers[1:length + 1], axis=1, dtype=np.uint64)       # moved one place on
    earlier = np.hstack([none, np.cumsum(symbols[:, 1:] * powers[:length - 1], axis=1, dtype=np.uint64)])
    deleted = before[:, :-1] + earlier[:, -1:] - earlier
    replaced = (whole - symbols * powers[:length])[:, :, None] + powers[:length, None] * alphabet
    inserted = (before + later[:, -1:] - np.hstack([none, later]))[:, :, None] + powers[:length + 1, None] * alphabet
    return np.hstack([whole, deleted, replaced.reshape(rows, -1), inserted.reshape(rows, -1)])


def _keyed(full: bool):
    """Each word's reduced key, or the distinct keys of its neighbourhood."""
    @F.arrow_udf("array<long>")
    def keys(words: pa.Array) -> pa.Array:
        texts = words.to_pylist()
        lengths = np.array([len(t) for t in texts])
        out: list = [None] * len(texts)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            # Long words have large neighbourhoods, so fewer of them are expanded together.
            for part in np.array_split(at, max(1, len(at) * int(length) // 50_000)):
                symbols = _reduced([texts[i] for i in part])
                found = neighbourhood(symbols) if full else _key(symbols)[:, None]
                for i, row in zip(part, found.view(np.int64), strict=True):
                    out[i] = np.unique(row)
        return pa.array(out, pa.list_(pa.int64()))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (word, near, near_n) that differ by one inserted, deleted or replaced code point.

    ``words`` has distinct, non-empty words and their counts (word, n).  Each pair comes both ways.
    """
    around = words.select("word", F.explode(_keyed(True)("word")).alias("key"))
    reduced = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.get(_keyed(False)("word"), F.lit(0)).alias("key"))
    close = (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    # Spark takes the neighbourhoods to be as small as the words they come from, and would broadcast them.
    return around.join(reduced.hint("merge"), "key").where(close).select("word", "near", "near_n")


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Group words (word, n) with the spelling they are variants of.

    A word's ``form`` is the most frequent word near it (of equal ones, the first in code point
    order), if that occurs ``dominance`` times as often; ``root`` is where the forms lead.
    Also returns n_near, the number of words near it, and form_n.
    """
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= dominance * F.col("n")
    forms = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.rank")).alias("form_n")), "spelling_forms")

    # Counts grow along the forms, so there are no cycles; each turn doubles the steps that were followed.
    roots = stage(forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(further, "root", "left"), "spelling_roots")
        if moved.where("next is not null").isEmpty():
            break
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents, typing errors made up from them included."""
    counts = word_counts(documents(spark, folder), ERROR_EVERY).where(F.col("n") >= MIN_COUNT)
    return group_variants(stage(counts, "spelling_words"))
