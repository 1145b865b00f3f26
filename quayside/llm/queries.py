"""The corpus operators applied to the tables of a folder: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import lines, minhash, mixing, neighbours, packing, quality, sharding, suffixes, vectors
from quayside.llm.batches import crc_rest


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of near-equal bytes."""
    docs = table(spark, folder, "documents")
    return sharding.shard_documents(docs).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scores = neighbours.quality_scores(docs, labels.where(crc_rest("doc_id", 4) != 2))
    return scores.select("doc_id", (crc_rest("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and keep-or-drop verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    trusted = quality.trusted_documents(table(spark, folder, "labels"))
    return quality.judge(docs, trusted).select(
        "doc_id", *[f"verdict.{name}" for name in quality.SURFACE], "verdict.base_failed", "verdict.kept",
        "verdict.log_ratio")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix of sources with given weights."""
    mixed = mixing.mix_sources(table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates each document belongs to."""
    return minhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without repeated runs of lines, and the numbers of the deleted lines."""
    docs = lines.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.size("removed_lines").cast("bigint").alias("n_removed"), "removed_lines", "text")


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that an earlier one has."""
    rest = suffixes.drop_repeated_text(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
