"""Byte-level BPE encoding and decoding of whole documents.

A long text is cut into chunks that overlap.  Each chunk is pre-tokenised on its
own, in parallel, and two neighbours are stitched at the first pre-token boundary
that both have in their overlap: from there on they agree.  The pieces between
the stitches are encoded separately, and their ids follow one another.  Only
boundaries that no pre-token of the split pattern can span count, namely the end
of a run of letters and white space after something else, so the ids are those
of the whole text.  Chunks without such a boundary in their overlap stay
together in one piece.  A text that fits one chunk is a piece of its own.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm.common import documents

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# White space of the split pattern, which leaves out the four separators \x1c to \x1f.
SPACE = frozenset("\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200b))))
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 11


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once for each Python worker."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def settled(text: str, low: int, high: int) -> list[int]:
    """Pre-token boundaries of ``text`` in [low, high) that hold wherever pre-tokenising began."""
    found = []
    for match in regex.finditer(PATTERN, text):
        at = match.end()
        if at >= high or at >= len(text):
            break
        if at >= low and (text[at - 1].isalpha() and not text[at].isalpha()
                          or text[at - 1] not in SPACE and text[at] in SPACE):
            found.append(at)
    return found


def _chunks(size: int, overlap: int):
    def cut(batches):
        for batch in batches:
            for doc, key, text in zip(*(batch[c].to_pylist() for c in ("doc", "key", "text")), strict=True):
                for k, start in enumerate(range(0, len(text), size)):
                    yield pa.RecordBatch.from_pylist(
                        [{"doc": doc, "key": key, "chunk": k, "text": text[start:start + size + overlap]}],
                        schema=pa.schema([("doc", pa.int64()), ("key", pa.int64()), ("chunk", pa.int32()),
                                          ("text", pa.string())]))
    return cut


def _seams(size: int, overlap: int):
    """Boundaries in the overlap before and after each chunk, under the number of the later chunk."""
    @F.arrow_udf("array<struct<seam:int,ends:array<int>>>")
    def seams(chunks: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for k, text in zip(chunks.to_pylist(), texts.to_pylist(), strict=True):
            own = [{"seam": k, "ends": settled(text, 1, overlap)}] if k else []
            if len(text) > size:
                own.append({"seam": k + 1, "ends": [e - size for e in settled(text, size + 1, size + overlap)]})
            out.append(own)
        return pa.array(out, pa.list_(pa.struct([("seam", pa.int32()), ("ends", pa.list_(pa.int32()))])))
    return seams


def _encoder(ranks):
    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        own = encoding(ranks.value)
        ids = [own.encode_to_numpy(text or "").astype(np.int32) for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))
    return encode_texts


def pieces(long: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Cut texts (doc, key, text) into pieces (doc, key, piece, text) that can be encoded apart."""
    at = ["doc", "key"]
    cut = (long.mapInArrow(_chunks(chunk_chars, overlap), "doc long, key long, chunk int, text string")
           .repartition(*at, "chunk"))
    ends = cut.select(*at, F.explode(_seams(chunk_chars, overlap)("chunk", "text")).alias("s")).select(*at, "s.*")
    # Both neighbours of a seam name their boundaries; the first that they share is the stitch.
    stitch = (ends.groupBy(*at, F.col("seam").alias("chunk"))
              .agg(F.collect_list("ends").alias("sides"))
              .select(*at, "chunk", F.array_min(F.array_intersect(F.col("sides")[0], F.col("sides")[1])).alias("stitch")))
    after = stitch.select(*at, (F.col("chunk") - 1).alias("chunk"), F.col("stitch").alias("next"))
    # Without a stitch before it, a chunk continues the piece of the chunk before.
    begun = stitch.where("stitch is not null").groupBy(*at).agg(F.collect_list("chunk").alias("starts"))
    parts = (cut.join(stitch, [*at, "chunk"], "left").join(after, [*at, "chunk"], "left").join(begun, at, "left")
             .withColumn("piece", F.coalesce(F.array_max(F.filter("starts", lambda s: s <= F.col("chunk"))), F.lit(0)))
             .withColumn("start", F.coalesce("stitch", F.lit(0)))
             .withColumn("end", F.lit(chunk_chars) + F.coalesce("next", F.lit(0)))
             .withColumn("text", F.expr("substring(text, start + 1, end - start)")))
    return (parts.groupBy(*at, "piece").agg(F.sort_array(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
            .select(*at, "piece", F.array_join(F.col("parts.text"), "").alias("text")))


def encode(docs: DataFrame, ranks_path: str, text: str = "text", doc_id: str = "doc_id",
           chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of every whole text: one row (doc_id, ids) for each row of ``docs``.

    Null and empty texts have no ids.  Rows that repeat an id or a text are
    encoded as any other.  Special tokens are not looked for: their names in a
    text are ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    ids = _encoder(ranks)
    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    size = F.length("text")
    short = rows.where(size <= chunk_chars).select(F.col("doc").alias(doc_id), ids("text").alias("ids"))
    # Copies of a row are encoded once and counted.
    long = (rows.where(size > chunk_chars).withColumn("key", F.xxhash64("text"))
            .withColumn("doc", F.col("doc").cast("long")))
    copies = long.groupBy("doc", "key").agg(F.count("*").cast("int").alias("copies"))
    once = long.dropDuplicates(["doc", "key"])
    coded = pieces(once, chunk_chars, overlap).select("doc", "key", "piece", ids("text").alias("ids"))
    whole = (coded.groupBy("doc", "key")
             .agg(F.flatten(F.sort_array(F.collect_list(F.struct("piece", "ids"))).getField("ids")).alias("ids")))
    same = (F.col("w.doc").eqNullSafe(F.col("c.doc"))) & (F.col("w.key") == F.col("c.key"))
    return short.unionByName(whole.alias("w").join(copies.alias("c"), same)
                             .select(F.col("w.doc").alias(doc_id), "ids",
                                     F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy"))


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", output: str = "bytes") -> DataFrame:
    """Add the raw bytes that token ids stand for, one after another."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.arrow_udf("binary")
    def decode_ids(rows: pa.Array) -> pa.Array:
        own, ends, values = encoding(ranks.value), rows.offsets.to_numpy(), rows.values.to_numpy()
        return pa.array([own.decode_bytes(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return tokens.withColumn(output, decode_ids(ids))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the decoded bytes."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    coded = decode(encode(docs, path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
                        .alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both."""
    return token_digests(documents(spark, folder))
