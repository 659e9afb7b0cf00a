"""Near-duplicate documents by SuperMinHash.

Every document becomes its set of word shingles and a SuperMinHash signature: each
shingle ranks the signature's places by its own random permutation, and a place
keeps the lowest rank it gets.  Ranks of one shingle never fall on the same
place twice, which makes the estimate steadier than independent hashes do, and
a document is done as soon as no later rank could be lower than those it has.

Documents with equal sets form classes.  Signatures of one member of each class
are cut into bands; classes that agree on a band are candidates.  Within such a
bucket all are compared with its first member, on the full sets.  Connected
components of the confirmed links then show which buckets hold classes that are
still apart, and only those are compared further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents, stage
from exportlake.llm.components import connected_components
from exportlake.llm.shingles import GOLDEN, mix, seed, shingle_sets

PLACES = 128
BANDS = 32
FRACTION_BITS = np.uint32(25)
#: Shingles that are ranked together; bounds the memory of a task.
RANKED_AT_ONCE = 100_000
#: Documents of a block, and shingles that are counted together, when a bucket is compared throughout.
BLOCK_ROWS = 1024
COLUMNS_AT_ONCE = 4096


def _rank(hashes: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Turn ``turn`` of each shingle's permutation: the draw among the places left, and the rank."""
    x = mix(hashes + seed(turn + 1))
    draw = turn + (((x & np.uint64(0xFFFFFFFF)) * np.uint64(PLACES - turn)) >> np.uint64(32)).astype(np.int64)
    return draw, (np.uint32(turn) << FRACTION_BITS) | (x >> np.uint64(39)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A SuperMinHash signature for each set, one row each; empty sets keep the highest ranks."""
    lengths = np.array([len(s) for s in sets], np.int64)
    out = np.full((len(sets), PLACES), 0xFFFFFFFF, np.uint32)
    hashes = np.concatenate([np.zeros(0, np.uint64), *sets])
    rows = np.repeat(np.arange(len(sets)), lengths)
    left = np.zeros((0, PLACES), np.uint8)
    for turn in range(PLACES):
        if not len(rows):
            break
        draw, rank = _rank(hashes, turn)
        if turn:
            at = np.arange(len(rows))
            place = left[at, draw]
            left[at, draw] = left[:, turn]
        else:
            place = draw
        np.minimum.at(out.reshape(-1), rows * PLACES + place, rank)
        # A later rank can't be lower once every place has one of this turn or before.
        going = (out.max(axis=1) >> FRACTION_BITS) > turn
        keep = going[rows]
        if not turn:
            left = np.tile(np.arange(PLACES, dtype=np.uint8), (int(keep.sum()), 1))
            left[np.arange(len(left)), draw[keep]] = 0
            hashes, rows = hashes[keep], rows[keep]
        elif keep.mean() < 0.7:
            hashes, rows, left = hashes[keep], rows[keep], left[keep]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    parts = signature.reshape(len(signature), BANDS, -1).astype(np.uint64)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signature), 1))
    for k in range(parts.shape[2]):
        keys = mix(keys + GOLDEN) + parts[:, :, k]
    return mix(keys)


def _sketch(words: int):
    """Set size, a 128-bit digest of the set, and band keys."""
    kind = pa.struct([("size", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("size long, high long, low long, bands array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        out, texts = [], texts.to_pylist()
        at = 0
        while at < len(texts):
            end, chars = at + 1, len(texts[at] or "")
            while end < len(texts) and chars + len(texts[end] or "") < 5 * RANKED_AT_ONCE:
                chars += len(texts[end] or "")
                end += 1
            sets = shingle_sets(texts[at:end], words)
            keys = band_keys(signatures(sets)).view(np.int64)
            for s, bands in zip(sets, keys, strict=True):
                digest = [int((mix(s + seed(k))).sum(dtype=np.uint64).astype(np.int64)) for k in (1, 2)]
                out.append((len(s), *digest, bands if len(s) else bands[:0]))
            at = end
        return pa.StructArray.from_arrays([pa.array([o[i] for o in out], kind[i].type) for i in range(4)],
                                          fields=list(kind))
    return sketch


def _alike(words: int, percent: int):
    """Whether two texts' full sets share at least ``percent`` of their union."""
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        coded = pa.chunked_array([left, right]).combine_chunks().dictionary_encode()
        which, texts, out = coded.indices.to_numpy(), coded.dictionary.to_pylist(), []
        sets: dict[int, np.ndarray] = {}
        for a, b in zip(which[:len(left)], which[len(left):], strict=True):
            new = [k for k in {a, b} if k not in sets]
            if len(sets) > 1000:
                sets = {k: v for k, v in sets.items() if k in (a, b)}
            sets.update(zip(new, shingle_sets([texts[k] for k in new], words), strict=True))
            one, two = sets[a], sets[b]
            common = len(one) + len(two) - len(np.union1d(one, two))
            out.append(100 * common >= percent * (len(one) + len(two) - common) > 0)
        return pa.array(out, pa.bool_())
    return alike


def _links(rows: dict[str, list], words: int, percent: int) -> list[tuple[int, int]]:
    """Links between components of one block, found by comparing all its full sets; none that adds nothing.

    Shingles are columns of a 0/1 matrix, and its product with itself counts
    what each two sets share.  Shingles of a single set can be left out.
    """
    sets = shingle_sets(rows["text"], words)
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    alike = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    component = np.array(rows["component"])
    alike &= component[:, None] < component[None, :]
    parent: dict[int, int] = {}

    def root(c: int) -> int:
        while parent.get(c, c) != c:
            c = parent[c]
        return c

    out = []
    for i, j in zip(*np.nonzero(alike), strict=True):
        a, b = root(int(component[i])), root(int(component[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            out.append((rows["doc_id"][i], rows["doc_id"][j]))
    return out


def _links_in_buckets(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (node, other) between components that share a bucket.

    ``members`` has (band, doc_id, component, n, text), n being the bucket's
    size.  Large buckets are dealt into blocks, and each two blocks meet in one
    place, so no task holds more than two blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    dealt = (members.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .where((F.col("own") != F.col("with")) | (blocks == 1))
             .select("band", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                     "doc_id", "component", "text"))

    def confirm(batches):
        names = ("doc_id", "component", "text")
        block, rows = None, {c: [] for c in names}
        schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])
        table = lambda found: pa.record_batch([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], schema)
        for batch in batches:
            columns = {c: batch[c].to_pylist() for c in names}
            keys = list(zip(*(batch[c].to_pylist() for c in ("band", "low", "high")), strict=True))
            start = 0
            for i in range(len(keys) + 1):
                if i == len(keys) or keys[i] != block:
                    for c in names:
                        rows[c] += columns[c][start:i]
                    start = i
                    if i < len(keys):
                        if rows["doc_id"]:
                            yield table(_links(rows, words, percent))
                        block, rows = keys[i], {c: [] for c in names}
        if rows["doc_id"]:
            yield table(_links(rows, words, percent))

    at = ["band", "low", "high"]
    return dealt.repartition(*at).sortWithinPartitions(*at).mapInArrow(confirm, "node long, other long").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union, directly or by way of others.

    Returns one row for each row of ``docs``: doc_id, n_shingles, component_id
    (the least id in its group) and kept (whether the document is that one).
    Documents without words are linked with nothing.  Rows that repeat an id
    count as one document.  A row without an id isn't compared; its group is
    null and it is kept.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stage(rows.select("doc_id", _sketch(words)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    linkable = sketches.where("doc_id is not null and size > 0")
    classes = stage(linkable.groupBy("high", "low", "size").agg(F.min("doc_id").alias("first")), "classes")
    members = linkable.select("doc_id", "high", "low", "size").join(classes, ["high", "low", "size"])
    # Rows of one id with different texts tie their classes together.
    tied = (members.groupBy("doc_id").agg(F.collect_set("first").alias("all")).where(F.size("all") > 1)
            .select(F.array_min("all").alias("node"), F.explode("all").alias("other")).where("node < other"))

    firsts = (linkable.join(classes.withColumnRenamed("first", "doc_id"), ["doc_id", "high", "low", "size"])
              .dropDuplicates(["doc_id", "high", "low"]))
    banded = firsts.select("doc_id", "size", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min(F.struct("doc_id", "size")).alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").select("band", "pivot"))
    buckets = stage(banded.join(shared, "band").select("band", "doc_id", "size", F.col("pivot.doc_id").alias("pivot"),
                                                       F.col("pivot.size").alias("pivot_size")), "buckets")
    texts = stage(rows.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").distinct(), "candidates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        one = texts.select(F.col("doc_id").alias("node"), F.col("text").alias("one"))
        two = texts.select(F.col("doc_id").alias("other"), F.col("text").alias("two"))
        return (pairs.join(one, "node").join(two, "other")
                .where(_alike(words, percent)("one", "two")).select("node", "other"))

    fits = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    stars = (buckets.where("doc_id != pivot").where(fits("size", "pivot_size"))
             .select(F.col("doc_id").alias("node"), F.col("pivot").alias("other")).distinct())
    links = stage(confirmed(stars).union(tied), "confirmed")
    found = stage(connected_components(links), "components")

    # Buckets that still hold more than one component.  Of those with the same members one will do, and in a
    # bucket of two the only pair has been compared.
    placed = (buckets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    apart = (placed.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b"),
                                        F.count("*").alias("n"), *[F.sum(F.xxhash64(F.lit(k), "doc_id").cast("decimal(38,0)")).alias(f"set{k}")
                                                           for k in (0, 1)])
             .where("a < b and n > 2").groupBy("n", "set0", "set1").agg(F.min("band").alias("band")))
    rest = stage(placed.join(apart, "band").select("band", "doc_id", "component", "n"), "apart")
    more = stage(_links_in_buckets(rest.join(texts, "doc_id"), words, percent), "confirmed")
    if not more.isEmpty():
        found = stage(connected_components(links.union(more)), "components")

    groups = members.join(found.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component_id"))
    return (sketches.select("doc_id", "size").join(groups, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words."""
    return near_duplicates(documents(spark, folder), words=4)
