"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts, and digits or signs
that stand for letters, become plain letters.  Accents stay, since they tell
words apart.  One Aho-Corasick
automaton then finds all terms of the lexicon in one pass over the text.  Terms
are whole words or beginnings of words; each word counts with its heaviest term,
unless an exception phrase covers it.  The sum is divided by the text's length
and turned into a score between 0 and 1.

``learn`` finds terms, weights, exception phrases and the scale of the score
from labelled documents; ``score`` needs nothing but a text.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents, stage
from exportlake.sources.tables import read_table

# Look-alike letters of the Cyrillic and Greek scripts, and the Latin letters they pass for.
HOMOGLYPHS = dict(zip("абвгеікмнорсстухуѕјԁαβεικνορτυχ",
                      "abbreikmhopcctyxysjdabeikvoptux", strict=True))
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Stray combining marks go; other ASCII signs part words.
FOLD = str.maketrans({**{chr(c): None for c in range(0x300, 0x370)},
                      **{chr(c): " " for c in range(128) if not chr(c).isalnum()},
                      **HOMOGLYPHS, **SUBSTITUTES})
#: Words added to every length, so that one hit in a very short text isn't everything.
LENGTH_FLOOR = 20
PREFIXES = range(3, 9)


@dataclass
class ToxicityModel:
    """Terms start with a space; those of whole words end with one too."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    slope: float = 0.0
    bias: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def fold(text: str | None) -> list[str]:
    """The folded words of a text; none for null."""
    return unicodedata.normalize("NFKC", text or "").lower().translate(FOLD).split()


def hits(automaton: ahocorasick.Automaton, words: list[str]) -> dict[int, float]:
    """Start of each word that a term fits, and the heaviest term's weight."""
    if not len(automaton):
        return {}
    found: dict[int, float] = {}
    covered: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        start = end - length + 1
        if weight is None:
            covered.append((start, end))
        else:
            found[start] = max(weight, found.get(start, 0.0))
    return {s: w for s, w in found.items() if not any(a <= s < b for a, b in covered)}


def density(automaton: ahocorasick.Automaton, text: str | None) -> float:
    words = fold(text)
    return sum(hits(automaton, words).values()) / (len(words) + LENGTH_FLOOR)


def _features(words: list[str]) -> set[str]:
    return {f for w in set(words) for f in (f" {w} ", *(f" {w[:k]}" for k in PREFIXES if k < len(w)))}


def _sums(seen: dict[int, Counter]) -> pa.RecordBatch:
    keys = list(seen[0].keys() | seen[1].keys())
    return pa.record_batch({"term": pa.array(keys, pa.string()),
                            "toxic": pa.array([seen[1][k] for k in keys], pa.int64()),
                            "clean": pa.array([seen[0][k] for k in keys], pa.int64())})


def _count(batches, of, most: int = 500_000):
    """Documents of either label that have each item of ``of(words)``, summed before the shuffle."""
    seen = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"], strict=True):
            seen[label.as_py()].update(of(fold(text.as_py())))
            if len(seen[0]) + len(seen[1]) > most:
                yield _sums(seen)
                seen = {0: Counter(), 1: Counter()}
    yield _sums(seen)


def _counted(sample: DataFrame, of) -> DataFrame:
    counts = sample.mapInArrow(lambda batches: _count(batches, of), "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _phrases(automaton: ahocorasick.Automaton, words: list[str]) -> set[str]:
    """The pairs of neighbouring words that hold a hit."""
    at, starts = 0, {}
    for i, w in enumerate(words):
        starts[at] = i
        at += len(w) + 1
    return {f" {' '.join(words[i:i + 2])} " for s in hits(automaton, words)
            for i in (starts[s] - 1, starts[s]) if 0 <= i < len(words) - 1}


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, lightly regularised."""
    scale = float(x.max()) or 1.0
    a = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (y - p) - np.array([1e-2, 1e-4]) * beta
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag([1e-2, 1e-4])
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(0.0, float(beta[0])) / scale, float(beta[1])


def learn(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000,
          min_documents: int = 5, min_log_odds: float = 3.0) -> ToxicityModel:
    """Learn a lexicon from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most about ``max_labels`` labelled documents are used, chosen by a hash
    of their id, which bounds what is sent to the driver and the tasks.  A term needs
    ``min_documents`` toxic documents, and odds of toxic documents
    ``exp(min_log_odds)`` times those of clean ones.  Null labels are ignored; a
    document with several labels is toxic if one of them says so.  Without
    labels of both kinds the model is empty and scores everything alike.
    """
    marked = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    total = marked.count()
    if total > max_labels:
        marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_labels / total))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id").select("text", "toxic"),
                   "toxicity_sample")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = size.get(1, 0), size.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(bias=30.0 if toxic else -30.0)

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    rows = (_counted(sample, _features).withColumn("weight", odds)
            .where((F.col("toxic") >= min_documents) & (F.col("weight") > min_log_odds))
            .orderBy(F.desc("toxic"), "term").collect())
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in rows}
    # A beginning that only ever stands for one longer term says less than that term.
    same = {f for t, n in counts.items() for k in range(4, len(t)) if counts.get(f := t[:k]) == n}
    model = ToxicityModel(terms={r["term"]: r["weight"] for r in rows if r["term"] not in same})

    terms = model.automaton()
    phrases = _counted(sample, lambda words: _phrases(terms, words))
    model.exceptions = [r["term"] for r in phrases.where(f"clean >= {min_documents} and toxic * 10 <= clean")
                        .orderBy(F.desc("clean"), "term").collect()]

    pairs = sample.select(density_column(model, F.col("text")).alias("x"), "toxic").toPandas()
    model.slope, model.bias = _fit_scale(pairs["x"].to_numpy(float), pairs["toxic"].to_numpy(float))
    return model


def density_column(model: ToxicityModel, text: Column) -> Column:
    """Weight of all hits by length."""
    made: list[ahocorasick.Automaton] = []  # one automaton for each Python worker's task

    @F.arrow_udf("double")
    def densities(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(model.automaton())
        return pa.array([density(made[0], t.as_py()) for t in texts], pa.float64())

    return densities(text)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for every whole text; null and empty texts score as texts without hits."""
    raw = density_column(model, F.col(text)) * F.lit(model.slope) + F.lit(model.bias)
    return docs.withColumn(output, 1 / (1 + F.exp(-raw)))


def held_out(doc_id: Column) -> Column:
    """The fifth of the ids that learning leaves out, for measuring."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from four fifths of the labels."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
