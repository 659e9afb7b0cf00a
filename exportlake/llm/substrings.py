"""Passages that repeat anywhere in a corpus, found with an FM-index for each shard.

A window is a fixed number of consecutive words.  Each window is filed under its
anchor: of the short word sequences in it, the one with the lowest hash.  Equal
windows have equal anchors, so a passage whose anchor occurs once in the corpus can't
be repeated and goes no further.  The others are dealt to shards by anchor, which
brings equal windows together.  A shard indexes the different passages it has, and
counts their windows by backward search.  Copies of a whole passage are counted
before they are dealt out.

The words around a very common sentence differ from text to text, so its anchor can
have as many different passages as the corpus has texts.  Passages of such an anchor
don't meet in one shard: their windows are counted by a hash of all their words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import WORD, documents, stage
from exportlake.llm.fm_index import FMIndex
from exportlake.llm.shingles import GOLDEN, mix, word_hashes

WINDOW = 35
ANCHOR_WORDS = 8
#: Words after which a task starts a new index, once the passages of an anchor are complete.
SHARD_WORDS = 400_000
#: An anchor that occurs more often is crowded: its windows are counted one by one instead of in an index.
CROWDED = 5_000


def _rolling(hashes: np.ndarray, words: int) -> np.ndarray:
    out = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        out = mix(out + GOLDEN) + hashes[k:k + len(out)]
    return mix(out)


def _span_hashes(hashes: np.ndarray, first: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """A hash of the words of each span: sums of hashes times powers, taken as differences of one running sum."""
    powers = np.cumprod(np.full(len(hashes) + 1, 0xD1342543DE82EF95, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:len(hashes)], dtype=np.uint64)])
    inverse = np.cumprod(np.full(len(hashes) + 1, pow(0xD1342543DE82EF95, -1, 2**64), np.uint64))
    return (sums[first + words] - sums[first]) * inverse[first]


def passages(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: its hash, the first window, the number of windows, a hash of all words."""
    grams = _rolling(hashes, ANCHOR_WORDS)
    spread = window - ANCHOR_WORDS + 1
    if len(grams) < spread:
        return (np.zeros(0, np.int64),) * 4
    # The lowest hash of each window by its high half; the low half tells where it is, and settles ties alike everywhere.
    least, width = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64), 1
    while width < spread:
        step = min(width, spread - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(np.append(first, len(anchor)))
    whole = mix(_span_hashes(hashes, first, count + window - 1) + count.astype(np.uint64))
    return tuple(x.view(np.int64) if x.dtype == np.uint64 else x for x in (grams[anchor[first]], first, count, whole))


def _anchors(window: int):
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("anchor", "first", "count", "whole")]))

    @F.arrow_udf("array<struct<anchor:long,first:long,count:long,whole:long>>")
    def anchors(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts.to_pylist():
            found.append(passages(word_hashes([text], fold_case=False)[0], window))
            ends.append(ends[-1] + len(found[-1][0]))
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)])) for i in range(4)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind.value_type)))
    return anchors


def _contents(window: int):
    """The word hashes of passages of one document; of crowded ones, a hash of every window."""
    @F.arrow_udf("array<binary>")
    def contents(texts: pa.Array, firsts: pa.Array, counts: pa.Array, crowded: pa.Array) -> pa.Array:
        out = []
        for text, *found in zip(*(column.to_pylist() for column in (texts, firsts, counts, crowded)), strict=True):
            hashes = word_hashes([text], fold_case=False)[0]
            windows = mix(_span_hashes(hashes, np.arange(len(hashes) - window + 1), window)) if any(found[2]) else None
            out.append([(windows[a:a + n] if many else hashes[a:a + n + window - 1]).tobytes()
                        for a, n, many in zip(*found, strict=True)])
        return pa.array(out, pa.list_(pa.binary()))
    return contents


def _repeated_windows(window: int):
    """Index the passages of each shard, and return which windows of each are repeated.

    Crowded passages aren't indexed: they come back with the hashes of their windows.
    """
    def search(wholes: list[int], copies: list[int], words: list[bytes]):
        parts = [np.frombuffer(w, np.uint64) for w in words]
        lengths = np.array([len(p) + 1 for p in parts])
        gap = np.cumsum(lengths) - 1
        names = np.ones(int(lengths.sum()), bool)
        names[gap] = False
        text = np.zeros(len(names), np.int64)
        text[names] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
        begin = gap - lengths + 1
        single = np.flatnonzero(np.array(copies) == 1)
        counts = lengths[single] - window
        which = np.repeat(single, counts)
        place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        index, views = FMIndex(text, window), np.lib.stride_tricks.sliding_window_view(text, window)
        hit = np.concatenate([np.zeros(0, bool), *(index.repeated(views[(begin[which] + place)[i:i + 200_000]])
                                                   for i in range(0, len(which), 200_000))])
        found = {int(s): place[a:b][hit[a:b]] for s, a, b in zip(single, np.cumsum(counts) - counts, np.cumsum(counts), strict=True)}
        rows = [(w, np.arange(lengths[i] - window) if copies[i] > 1 else found[i]) for i, w in enumerate(wholes)]
        rows = [r for r in rows if len(r[1])]
        return answer(whole=[r[0] for r in rows], places=[r[1] for r in rows])

    def answer(**columns):
        count = len(columns["whole"])
        return pa.record_batch({name: pa.array(columns.get(name, [None] * count), kind) for name, kind in (
            ("whole", pa.int64()), ("places", pa.list_(pa.int64())),
            ("anchor", pa.int64()), ("copies", pa.int64()), ("windows", pa.list_(pa.int64())))})

    def shards(batches):
        rows, size, last = [], 0, None
        for batch in batches:
            many = batch.filter(batch["crowded"])
            yield answer(**{c: many[c] for c in ("whole", "anchor", "copies")},
                         windows=[np.frombuffer(w, np.int64) for w in many["words"].to_pylist()])
            few = batch.filter(pc.invert(batch["crowded"]))
            for row in zip(*(few[c].to_pylist() for c in ("anchor", "whole", "copies", "words")), strict=True):
                if size > SHARD_WORDS and row[0] != last:
                    yield search(*map(list, zip(*(r[1:] for r in rows), strict=True)))
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[3]) // 8, row[0]
        if rows:
            yield search(*map(list, zip(*(r[1:] for r in rows), strict=True)))
    return shards


def _without(window: int):
    """Numbers of words and of removed words, and the text that is left."""
    @F.arrow_udf("n_words long, n_removed long, kept string")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, starts in zip(texts.to_pylist(), places.to_pylist(), strict=True):
            words = re.findall(WORD, text or "")
            change = np.zeros(len(words) + 1, np.int64)
            starts = np.array(starts or [], np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + window, -1)
            keep = np.cumsum(change)[:-1] == 0
            out.append((len(words), int(len(words) - keep.sum()), " ".join(w for w, k in zip(words, keep, strict=True) if k)))
        return pa.StructArray.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))],
                                          ["n_words", "n_removed", "kept"])
    return without


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that a repeated window covers: (doc_id, n_words, n_removed, kept).

    A window is repeated if its words also start anywhere else, in another document or the
    same one.  All its occurrences are removed, the first too.  Null texts
    have no words, and texts shorter than a window keep all.  Rows that repeat an id are
    documents of their own, so whole copies of a row lose their repeated windows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Rows are told apart by id and text; equal rows share what is found.
    key = F.xxhash64("doc_id", "text")
    found = rows.select(key.alias("key"), F.explode(_anchors(window)("text")).alias("p")).select("key", "p.*")
    found = stage(found, "passages")
    # Written down, so that both sides of the join are shuffled for it alone, and Spark can split the rows of a very common anchor.
    known = stage(found.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWDED).alias("crowded")),
                  "anchors")
    suspects = stage(found.join(known, "anchor"), "suspects")
    copies = suspects.groupBy("anchor", "crowded", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "count")).alias("one"))
    wanted = copies.groupBy(F.col("one.key").alias("key")).agg(F.collect_list(F.struct(
        "anchor", "crowded", "whole", "copies", F.col("one.first").alias("first"), F.col("one.count").alias("count"))).alias("p"))
    keyed = rows.withColumn("key", key)
    with_text = keyed.join(wanted, "key").dropDuplicates(["key"])
    words = _contents(window)("text", "p.first", "p.count", "p.crowded")
    shards = (with_text.select(F.explode(F.arrays_zip("p", words.alias("words"))).alias("z"))
              .select("z.p.anchor", "z.p.crowded", "z.p.whole", "z.p.copies", "z.words")
              .repartition(F.when(F.col("crowded"), F.col("whole")).otherwise(F.col("anchor"))).sortWithinPartitions("anchor"))
    searched = stage(shards.mapInArrow(_repeated_windows(window), "whole long, places array<long>, anchor long, copies long, "
                                                                  "windows array<long>"), "repeated")
    single = searched.where("windows is not null").select("anchor", "whole", "copies", F.posexplode("windows").alias("place", "window"))
    # Written down for the same reason.
    common = stage(single.groupBy("anchor", "window").agg(F.sum("copies").alias("times")).where("times > 1")
                   .select("anchor", "window"), "common_windows")
    counted = single.join(common, ["anchor", "window"]).groupBy("whole").agg(F.collect_list(F.col("place").cast("long")).alias("places"))
    repeated = searched.where("windows is null").select("whole", "places").unionByName(counted)
    places = (suspects.select("key", "whole", "first").distinct().join(repeated, "whole")
              .groupBy("key").agg(F.flatten(F.collect_list(F.transform("places", lambda p: p + F.col("first")))).alias("places")))
    return (keyed.join(places, "key", "left").withColumn("r", _without(window)("text", "places"))
            .select("doc_id", "r.*"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 35 words and more from every document; returns counts and a digest of what is kept."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
