"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import lines, minhash, mixing, packing, quality
from quayside.llm.queries import table
from quayside.sinks.files import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    trusted = quality.trusted_documents(table(spark, sf_dir, "labels"))
    return quality.judge(docs, trusted).where("verdict.kept").select(docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; one that loses all its lines goes."""
    rest = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.size("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return rest.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return minhash.one_of_each(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, each with its token ids and its place in a sequence of 4096 tokens."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
