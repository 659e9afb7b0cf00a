"""Document fingerprints by one-permutation MinHash.

Every word shingle of a text is hashed once.  Some bits of the hash choose a bin, and
each bin keeps its lowest hash.  Empty bins borrow from filled ones by optimal
densification: each tries bins in a random order of its own until it meets a
filled one, the same order for every document.  A fingerprint stores 8 bits of each
bin's hash, taken after the bin's number was hashed in, so that bins which borrowed the
same hash don't stand or fall together.  It is hexadecimal text; likeness is the share
of equal bins, corrected for bins that are equal by chance.

Everything here is made of Spark's own functions.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exportlake.llm.common import documents, free_name, stage

BINS = 128
WORDS = 5
EMPTY = "00" * BINS
_random = random.Random(7)
#: The order in which each empty bin tries the others.
TRIES = [_random.sample(range(BINS), BINS) for _ in range(BINS)]
#: So many tries are looked up one by one; few bins need more.
SINGLE_TRIES = 6


def with_fingerprint(df: DataFrame, text: str, output: str, words: int = WORDS) -> DataFrame:
    """Add the fingerprint of a text column.

    Words are runs without ASCII white space.  A text of fewer words than a
    shingle has is one shingle as a whole.  Null and texts without words get
    the empty string.
    """
    names = df.columns
    w, h, low, v = (free_name(df, f"{output}_{x}") for x in ("words", "hashes", "lowest", "bins"))
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda x: x != "")
    df = df.withColumn(w, F.transform(tokens, lambda x: F.xxhash64(x)))
    count = F.size(w)
    starts = F.slice(F.col(w), 1, F.greatest(count - (words - 1), F.lit(0)))
    shingles = F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(F.col(w), i + k) for k in range(1, words))))
    df = df.withColumn(h, F.sort_array(F.when(count >= words, shingles).when(count > 0, F.array(F.xxhash64(F.col(w))))
                                       .otherwise(F.array().cast("array<bigint>"))))
    # The high bits are the bin, so the first hash of each bin in sorted order is its lowest.
    bits = BINS.bit_length() - 1
    bin_of = lambda x: F.shiftright(x, 64 - bits) + BINS // 2
    df = df.withColumn(low, F.filter(F.col(h), lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(F.col(h), i - 1)))))
    df = df.withColumn(v, F.map_from_arrays(F.transform(low, bin_of), F.col(low)))
    bins = F.array(*map(F.lit, range(BINS)))
    # The map is named twice, as Spark would else build it anew for each bin.
    df = df.withColumn(v, F.transform(bins, lambda b: F.when(F.size(v) > 0, F.try_element_at(F.col(v), b.cast("long")))))
    single = [F.array(*(F.lit(order[k]) for order in TRIES)) for k in range(SINGLE_TRIES)]
    every = F.from_json(F.lit(str(TRIES)), "array<array<int>>")
    at = lambda i: F.get(F.col(v), i)
    filled = F.transform(v, lambda x, b: F.coalesce(
        x, *(at(F.get(order, b)) for order in single),
        at(F.get(F.filter(F.get(every, b), lambda i: at(i).isNotNull()), F.lit(0)))))
    # Eight bits as two signs; the ninth keeps leading zeros.
    filled = F.transform(filled, lambda x, b: F.right(F.hex(F.xxhash64(x, b).bitwiseAND(255).bitwiseOR(256)), F.lit(2)))
    return df.withColumn(output, F.lower(F.when(F.size(low) > 0, F.array_join(filled, "")).otherwise(""))).select(*names, output)


def likeness(one: Column, two: Column) -> Column:
    """Estimated share of common shingles of two fingerprints, 0 to 1.

    Different bins agree on their 8 stored bits once in 256 times, which is taken
    off.  Two fingerprints of texts without words are alike; one is like no other.
    """
    raw, other = F.unhex(one), F.unhex(two)
    equal = F.aggregate(F.sequence(F.lit(1), F.lit(BINS)), F.lit(0), lambda n, i: n + (
        F.substring(raw, i, F.lit(1)) == F.substring(other, i, F.lit(1))).cast("int"))
    corrected = F.greatest((equal / BINS - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
    return F.when((one == "") | (two == ""), (one == two).cast("double")).otherwise(corrected)


def next_ids(docs: DataFrame) -> DataFrame:
    """Each id with the next larger one, and the smallest after the largest: (doc_id, next_id, need).

    ``need`` is half the length of the id's text.  Ids are ranged over
    partitions, in which a window looks one row ahead; only the first id of
    each partition crosses over.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).alias("need"))
    ranged = stage(ids.repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "ids")
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    after = firsts.withColumn("after", F.lead("first").over(Window.orderBy("range")))
    least = firsts.agg(F.min("first")).first()[0]
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ranged.withColumn("next_id", within).join(after, "range")
            .select("doc_id", F.coalesce("next_id", "after", F.lit(least)).alias("next_id"), "need"))


def edited_documents(docs: DataFrame) -> DataFrame:
    """Each text, and the text with its last half replaced by the beginning of the next document.

    Returns (doc_id, text, edited, next_id).  Null texts are empty.  Rows that
    repeat an id are kept as they are; rows without an id are left out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    order = stage(next_ids(texts), "order")
    # Each document sends its beginning, as much as is needed, to the one before.
    needed = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), "need")
    heads = (texts.join(needed, "doc_id").where("need > 0")
             .select(F.col("to").alias("doc_id"), F.expr("left(text, cast(need as int))").alias("head")))
    half = F.floor(F.length("text") / 2)
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"),
                      F.coalesce(F.expr("left(head, cast(floor(length(text) / 2) as int))"), F.lit("")))
    return (texts.join(order.select("doc_id", "next_id"), "doc_id").join(heads, "doc_id", "left")
            .select("doc_id", "next_id", "text", F.when(half > 0, edited).otherwise(F.col("text")).alias("edited")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they and the next document are."""
    both = with_fingerprint(with_fingerprint(edited_documents(documents(spark, folder)), "text", "fingerprint"),
                            "edited", "edited_fingerprint")
    # As bytes, digests take half the room on their way through files and shuffles.
    prints = stage(both.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                               F.unhex(F.sha2(F.col("edited").cast("binary"), 256)).alias("edited_sha256"),
                               F.unhex("fingerprint").alias("fingerprint"),
                               F.unhex("edited_fingerprint").alias("edited_fingerprint")), "fingerprints")
    # Of rows that repeat an id, the one with the least values counts.
    facts = [c for c in prints.columns if c != "doc_id"]
    prints = prints.groupBy("doc_id").agg(F.min(F.struct(*facts)).alias("facts")).select("doc_id", "facts.*")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return (prints.join(following, "next_id")
            .select("doc_id", "n_chars", *map(text, ("edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
