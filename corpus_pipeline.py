"""From raw documents to token ids, in five stages.

Toxic documents go, one document of each group of near-duplicates stays, secrets are
covered, sources are mixed to their target weights, and the mix is encoded.
Each stage takes what the one before returned, read back from Parquet, so a
stage can be run again on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exportlake.llm import bpe, mixing, neardup, secret_scan, toxicity
from exportlake.llm.common import documents, free_name, stage
from exportlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score under 0.5 for toxicity; null and empty texts stay, and so do repeated rows."""
    model = toxicity.learn(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, output=score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and rows without an id.

    Different texts under one id all stay; rows that repeat both go.
    """
    kept = neardup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    once = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cover_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew; null texts stay null."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources have their target weights.

    Documents without words aren't drawn; a null source is a source of its own.
    """
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix; a null text has none."""
    coded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", cover_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
