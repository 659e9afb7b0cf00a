"""Mixing the sources of a corpus to target weights.

Each source gets a share of all words by its weight, up to a limit of repeats.  Its
documents are dealt into blocks by a hash, and the blocks are drawn in permuted
order, as often as the share asks for.  The last block gives only a part: whole
documents, chosen so that the source comes as near to its share as they allow.

Which output shard gets which blocks is decided by a splitting tree: the root holds
every source's number of blocks, and each node splits its numbers between its two
halves by a multivariate hypergeometric draw, as if all blocks had been shuffled
and cut in two.  A shard finds its own blocks by walking from the root to its
leaf, with random numbers that depend on the node only; what lies left of its way
tells where its blocks begin.  So shards are drawn apart from one another, no block
is drawn twice, and a repeated run gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from exportlake.llm.common import documents, stage, word_count

WEIGHTS = (1.0, 2.0, 3.0)
MOST_REPEATS = 3
#: Words of a block and of an output shard.  Raise both for very large corpora.
BLOCK_WORDS = 1 << 17
SHARD_WORDS = 1 << 21
#: Places to stop at that are tried in a block of which only a part is taken.
STOPS_TRIED = 64


def targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its size, and what is over is reshared."""
    total, limit = float(sum(sizes)), [float(most * s) for s in sizes]
    full: set[int] = set()
    while len(full) < len(sizes):
        free = [i for i in range(len(sizes)) if i not in full]
        unit = (total - sum(limit[i] for i in full)) / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * unit > limit[i]}
        if not over:
            return [limit[i] if i in full else weights[i] * unit for i in range(len(sizes))]
        full |= over
    return limit


def split_shards(spark: SparkSession, blocks: list[int], shards: int, seed: int) -> DataFrame:
    """Every shard's blocks of every source: (source_no, shard, first, n), blocks counted from 0."""
    def walk(batches):
        for batch in batches:
            rows = []
            for shard in batch["id"]:
                left, right = 0, shards
                counts, first = np.array(blocks, np.int64), np.zeros(len(blocks), np.int64)
                while right - left > 1:
                    middle = (left + right) // 2
                    draw = int(counts.sum()) * (middle - left) // (right - left)
                    own = np.random.default_rng([seed, left, right]).multivariate_hypergeometric(
                        counts, draw, method="marginals")
                    if shard < middle:
                        counts, right = own, middle
                    else:
                        counts, first, left = counts - own, first + own, middle
                rows.append(pd.DataFrame({"source_no": np.arange(len(blocks)), "shard": shard, "first": first,
                                          "n": counts}))
            yield pd.concat(rows or [pd.DataFrame(columns=["source_no", "shard", "first", "n"], dtype="int64")])

    return spark.range(shards).mapInPandas(walk, "source_no int, shard long, first long, n long")


def _place(seed: int, doc_id: str, text: Column) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), text)


def sized(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``mix_size``, the number of words, and ``mix_place``, a random place that depends on id and text."""
    return docs.withColumns({"mix_size": word_count(F.col(text)), "mix_place": _place(seed, doc_id, F.col(text))})


def plan_draws(docs: DataFrame, sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
               most: int = MOST_REPEATS, seed: int = 0, source: str = "source",
               block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Add what the mix takes of each document.

    ``docs`` and ``sizes`` have ``mix_size`` and ``mix_place`` (see ``sized``) and the
    source; ``sizes`` is read several times, so it should be a small written
    table.  Adds ``source_size``, ``target`` and ``draws``, a list of (shard, place,
    words) with one entry for each time the document is drawn.  Sources in code
    point order, null last, take the weights in turn.  The list of sources, one row
    each, is the only thing that goes to Spark's driver.
    """
    spark = docs.sparkSession
    found = [(r[0], r[1]) for r in sizes.groupBy(source).agg(F.sum("mix_size")).collect()]
    found.sort(key=lambda s: (s[0] is None, s[0] or ""))
    share = targets([s[1] for s in found], [weights[i % len(weights)] for i in range(len(found))], most)
    rows = []
    for i, ((name, size), target) in enumerate(zip(found, share, strict=True)):
        words = min(round(target), most * size)
        full, rest = divmod(words, size) if size else (0, 0)
        rows.append((name, i, size, target, math.ceil(size / block_words) or 1, full, rest))
    about = spark.createDataFrame(rows, "mix_source string, source_no int, source_size long, target double, "
                                        "blocks int, full int, rest long")
    same = F.col(source).eqNullSafe(F.col("mix_source"))
    blocked = (sizes.where("mix_size > 0").join(about, same)
               .withColumn("block", F.pmod("mix_place", "blocks").cast("int")))

    # Blocks in the order in which each pass draws them, and how much of the last pass is left at each.
    units = (blocked.groupBy("source_no", "block", "full", "rest").agg(F.sum("mix_size").alias("words"))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("full"))))
             .withColumn("order", F.xxhash64(F.lit(seed), "source_no", "turn", "block")))
    drawn = Window.partitionBy("source_no", "turn").orderBy("order", "block")
    units = (units.withColumn("before", F.coalesce(F.sum("words").over(drawn.rowsBetween(Window.unboundedPreceding, -1)),
                                                   F.lit(0)))
             .withColumn("left", F.when(F.col("turn") < F.col("full"), F.col("words"))
                         .otherwise(F.least(F.col("words"), F.col("rest") - F.col("before"))))
             .where("left > 0")
             .withColumn("number", F.row_number().over(Window.partitionBy("source_no").orderBy("turn", "order", "block")) - 1))
    units = stage(units.select("source_no", "block", "turn", "words", "left", "number"), "mix_units")

    counts = {r[0]: r[1] for r in units.groupBy("source_no").count().collect()}
    shards = max(1, math.ceil(sum(min(round(t), most * s[1]) for t, s in zip(share, found, strict=True)) / shard_words))
    leaves = (split_shards(spark, [counts.get(i, 0) for i in range(len(found))], shards, seed).where("n > 0")
              .select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("number")))
    units = units.join(leaves, ["source_no", "number"])

    # A block that gives only a part takes documents in order of their place, and one from further on, so that
    # both together come nearest to that part.  The last few places to stop at are tried with every document.
    part = units.where("left < words").select("source_no", "block", "turn", "left")
    key = ["source_no", "block", "turn"]
    inside = (blocked.join(part, ["source_no", "block"]).groupBy(*key, "left", "mix_place")
              .agg(F.sum("mix_size").alias("words"))
              .withColumn("upto", F.sum("words").over(Window.partitionBy(*key).orderBy("mix_place"))))
    ends = (inside.where("upto <= left").withColumn("turns", F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("upto"))))
            .where(F.col("turns") <= STOPS_TRIED).groupBy(*key).agg(F.collect_list(F.struct("upto", "mix_place")).alias("stops")))
    start = F.array(F.struct(F.lit(0).cast("long").alias("upto"), F.lit(-(1 << 63)).alias("mix_place")))
    stops = F.concat(F.coalesce("stops", F.array().cast("array<struct<upto: bigint, mix_place: bigint>>")), start)

    def miss(stop: Column, words: Column, fill: Column) -> Column:
        return F.struct(F.abs(F.col("left") - stop["upto"] - words).alias("off"), stop["mix_place"].alias("cut_place"),
                        fill.cast("long").alias("fill_place"))

    further = F.filter(stops, lambda s: s["mix_place"] < F.col("mix_place"))
    tried = F.concat(F.transform(further, lambda s: miss(s, F.col("words"), F.col("mix_place"))),
                     F.transform(stops, lambda s: miss(s, F.lit(0), F.lit(None))))
    cut = (inside.join(ends, key, "left").groupBy(*key).agg(F.min(F.array_min(tried)).alias("best"))
           .select(*key, "best.cut_place", "best.fill_place"))
    plan = (units.join(cut, key, "left")
            .groupBy("source_no", "block").agg(F.collect_list(F.struct("turn", "shard", "cut_place", "fill_place")).alias("takes")))

    def taken(t: Column) -> Column:
        """Whether one draw of a block takes this document."""
        return (t["cut_place"].isNull() | (F.col("mix_place") <= t["cut_place"])
                | F.coalesce(F.col("mix_place") == t["fill_place"], F.lit(False)))

    plan = plan.withColumnsRenamed({"source_no": "plan_source", "block": "plan_block"})
    names = docs.columns
    placed = docs.join(about, same, "left").withColumn("mix_block", F.pmod("mix_place", "blocks").cast("int"))
    joined = placed.join(plan, (F.col("source_no") == F.col("plan_source")) & (F.col("mix_block") == F.col("plan_block")),
                         "left")
    takes = F.filter(F.coalesce("takes", F.array().cast(plan.schema["takes"].dataType)), taken)
    draws = F.transform(takes, lambda t: F.struct(
        t["shard"].alias("shard"), F.xxhash64(F.lit(seed), t["turn"], "mix_place").alias("place"),
        F.col("mix_size").alias("words")))
    # Documents without words can share a block with others, but are never drawn.
    draws = F.when(F.col("mix_size") > 0, draws).otherwise(F.array().cast("array<struct<shard: bigint, place: bigint, words: bigint>>"))
    return joined.select(*names, "source_size", "target", draws.alias("draws"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0,
        source: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as they are drawn, in shards and shuffled within each.

    Rows are taken whole, with all their columns.  Documents without words aren't
    drawn.  A null source is a source of its own, and repeated rows are drawn like others.
    """
    # The row travels as one value, so its columns can't clash with those that are added.
    ready = (docs.select(F.struct("*").alias("mix_row"), F.col(source).alias("source"), word_count(F.col(text)).alias("mix_size"),
                         _place(seed, doc_id, F.col(text)).alias("mix_place")))
    sizes = stage(ready.drop("mix_row"), "mix_sizes")
    drawn = (plan_draws(ready, sizes, weights, most, seed).withColumn("mix_draw", F.explode("draws"))
             .repartition("mix_draw.shard").sortWithinPartitions("mix_draw.shard", "mix_draw.place"))
    return drawn.select("mix_row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix of all sources takes of every document."""
    sizes = stage(sized(documents(spark, folder)).select("doc_id", "source", "mix_size", "mix_place"), "mix_sizes")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda sum, draw: sum + draw["words"])
    return plan_draws(sizes, sizes).select("doc_id", F.col("mix_size").alias("size"), "source_size", "target",
                                           taken.alias("taken"))
