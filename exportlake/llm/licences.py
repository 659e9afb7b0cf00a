"""Finding licence notices by a positional index of rare words.

Every licence has one or more templates, short texts of words that follow one another.  A
template's key phrase must stand in a file as a whole.  Its rarest word, the one with
the highest inverse document frequency over the whole corpus, is therefore all that
has to be looked up: the index tells in which templates a rare word stands and at
which position, so each place of such a word in a file gives the place where a template
would begin.  The template's other rare words must then agree on that beginning,
and the key phrase is verified word by word.  The score of a place is the share of the
template's words that stand where they should, weighted by how rare they are.

Everything here is made of Spark's own functions, and a file never leaves its row: the
index is a literal of the query, whose size depends on the templates only.  Null and
empty texts have no words and no licences; repeated rows, and other columns of any name,
stay as they are.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents

#: What parts words: all ASCII signs but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Rare words of a template that are compared by position, and the share of them that has to agree.
RARE_WORDS = 6
AGREEING = 0.7


@dataclass(frozen=True)
class Template:
    """Words of a licence notice.  ``key`` is the phrase in it that must stand as a whole; by default all of it."""
    label: str
    text: str
    key: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_span(self) -> tuple[int, int]:
        key, words = self.key.split(), self.words
        if not key:
            return 0, len(words)
        start = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        return start, start + len(key)


#: Short phrases that name a licence.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
#: Notices and grants of common licences, as their texts have them.
NOTICES = (
    Template("agpl-3", "gnu affero general public license version 3"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("cc-by-sa", "cc by sa"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "with or without fee is hereby granted"),
    Template("lgpl-3", "gnu lesser general public license version 3"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "permission is hereby granted free of charge"),
    Template("mpl-2", "mozilla public license version 2"),
)


def text_words(text: Column) -> Column:
    """The words of a text in order, with A-Z as small letters."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), capitals, capitals.lower()), BETWEEN_WORDS), "")


def rarity(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every word of the templates, over all documents."""
    known = sorted({w for t in templates for w in t.words})
    marked = docs.select(F.array_intersect(text_words(F.col(text)), F.array(*map(F.lit, known))).alias("found"))
    counts = {r["word"]: r["count"] for r in
              marked.select(F.explode("found").alias("word")).groupBy("word").count().collect()}
    total = docs.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in known}


def _index(templates: tuple[Template, ...], idf: dict[str, float]) -> tuple[Column, Column, list[str]]:
    """The templates, the postings of their rarest key words, and these words."""
    rows, postings = [], {}
    for number, t in enumerate(templates):
        words, (low, high) = t.words, t.key_span
        rarest = sorted(range(len(words)), key=lambda i, w=words: (-idf[w[i]], w[i], i))
        anchor = next(i for i in rarest if low <= i < high)
        postings.setdefault(words[anchor], []).append({"template": number, "place": anchor})
        total = sum(idf[w] for w in words)
        rows.append({"label": t.label, "words": words, "weights": [idf[w] / total for w in words],
                     "key": list(range(low, high)), "rare": rarest[:RARE_WORDS]})
    kind = "array<struct<label: string, words: array<string>, weights: array<double>, key: array<int>, rare: array<int>>>"
    return (F.from_json(F.lit(json.dumps(rows)), kind),
            F.from_json(F.lit(json.dumps(postings)), "map<string, array<struct<template: int, place: int>>>"),
            sorted(postings))


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = (*PHRASES, *NOTICES), text: str = "text",
                  output: str = "licences", words: str = "licence_words") -> DataFrame:
    """Add the places of all templates in every whole text.

    ``output`` is a list of (template, label, start, score), ordered by start: the
    template's number, its licence, the word it starts at, counted from 0, and the
    score, from 0 to 1.  ``words`` is the number of words.
    """
    about, postings, anchors = _index(templates, rarity(docs, templates, text))
    names = docs.columns
    inner = "w" * (max(map(len, [*names, output, words])) + 1)  # longer than any name in use
    w = F.col(inner)
    rare = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.get(w, i).isin(anchors))
    starts = F.flatten(F.transform(rare, lambda i: F.transform(
        F.try_element_at(postings, F.get(w, i)),
        lambda p: F.struct(p["template"].alias("template"), (i - p["place"]).alias("start")))))

    def in_place(found: Column, k: Column) -> Column:
        template = F.get(about, found["template"])
        return F.coalesce(F.get(w, found["start"] + k) == F.get(template["words"], k), F.lit(False))

    def fits(found: Column) -> Column:
        template = F.get(about, found["template"])
        agreeing = F.size(F.filter(template["rare"], lambda k: in_place(found, k)))
        return (agreeing >= AGREEING * F.size(template["rare"])) & F.forall(template["key"], lambda k: in_place(found, k))

    def scored(found: Column) -> Column:
        template = F.get(about, found["template"])
        share = F.aggregate(F.sequence(F.lit(0), F.size(template["words"]) - 1), F.lit(0.0), lambda sum, k: sum + F.when(
            in_place(found, k), F.get(template["weights"], k)).otherwise(0.0))
        return F.struct(F.greatest(found["start"], F.lit(0)).alias("start"), found["template"].alias("template"),
                        template["label"].alias("label"), F.least(share, F.lit(1.0)).alias("score"))

    places = F.array_sort(F.transform(F.filter(starts, fits), scored))
    none = F.array().cast("array<struct<start: int, template: int, label: string, score: double>>")
    # Most texts hold none of the words that are looked up.
    likely = F.arrays_overlap(w, F.array(*map(F.lit, anchors)))
    return (docs.withColumn(inner, text_words(F.col(text)))
            .select(*[F.col("`" + n.replace("`", "``") + "`") for n in names], F.size(w).cast("long").alias(words),
                    F.when(likely, places).otherwise(none).alias(output)))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: the short phrases with their places, and all labels."""
    found = find_licences(documents(spark, folder).select("doc_id", "text"))
    phrases = F.filter("licences", lambda x: x["template"] < len(PHRASES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    return (found.select("doc_id", "licence_words", "licences", phrases.alias("phrases"))
            .select("doc_id", F.col("licence_words").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
                    F.array_min("phrases")["start"].cast("long").alias("first_word"),
                    F.array_max("phrases")["start"].cast("long").alias("last_word"),
                    labels(F.col("phrases")).alias("base_labels"), labels(F.col("licences")).alias("labels"),
                    F.coalesce(F.array_max(F.transform("licences", lambda x: x["score"])), F.lit(0.0)).alias("score")))
