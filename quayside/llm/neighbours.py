"""Quality classifier: labelled neighbours vote in a latent semantic space.

A bounded sample of labelled documents is described by hashed byte 4-grams and a few surface terms
(how much of the text repeats, how many symbols it has), weighted by inverse document frequency and
reduced to a small space by a singular value decomposition.  The sample's vectors go to every task;
each document is compared with all of them in blocks, and its nearest neighbours vote with their labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import hashed_grams, map_batches, utf8_bytes
from quayside.llm.quality import surface_counts

GRAM_TERMS = 2048
# Surface shares are cut into levels, each a term of its own.
SURFACE_LEVELS = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75])
SURFACE_TERMS = 4 * (len(SURFACE_LEVELS) + 1)
TERMS = GRAM_TERMS + SURFACE_TERMS
ROWS = 250


def term_weights(texts: pa.Array) -> np.ndarray:
    """One row per text: root of each gram term's share, then the surface terms."""
    slot, offsets = hashed_grams(*utf8_bytes(texts), GRAM_TERMS)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.zeros((len(texts), TERMS), np.float32)
    grams = np.bincount(row * GRAM_TERMS + slot, minlength=len(texts) * GRAM_TERMS).reshape(-1, GRAM_TERMS)
    out[:, :GRAM_TERMS] = np.sqrt(grams / np.maximum(grams.sum(1, keepdims=True), 1))
    counts = surface_counts(texts)
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    shares = (counts["n_repeat_words"] / words, counts["n_symbols"] / chars, counts["n_dup_lines"] * 10 / words,
              10 / (10 + words))
    for i, share in enumerate(shares):
        term = GRAM_TERMS + i * (len(SURFACE_LEVELS) + 1) + np.searchsorted(SURFACE_LEVELS, share)
        out[np.arange(len(texts)), term] = 0.5
    return out


def labelled_terms(docs: DataFrame, labels: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Term weights and labels of the labelled documents; their number is bounded by ``labels``."""
    ids = np.array(sorted(labels), np.int64)

    def describe(batches):
        for batch in batches:
            known = np.isin(batch.column(0).to_numpy(zero_copy_only=False), ids)
            some = batch.filter(pa.array(known))
            for at in range(0, len(some), ROWS):
                part = some.slice(at, ROWS)
                terms = term_weights(part.column(1)).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in terms], pa.binary())], ["doc_id", "terms"])

    rows = map_batches(docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), "text"),
                       describe, "doc_id bigint, terms binary").groupBy("doc_id").agg(F.min("terms").alias("terms")) \
        .orderBy("doc_id").toArrow()
    terms = np.frombuffer(b"".join(rows["terms"].to_pylist()), np.float16).reshape(-1, TERMS)
    return terms, np.array([labels[i] for i in rows["doc_id"].to_pylist()], np.float32)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


class NeighbourVote:
    """Sample vectors with their labels, and the way from a text to a score from 0 to 1."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray, balance: np.ndarray, dimensions: int, nearest: int):
        frequency = (terms > 0).sum(0)
        self.weight = (np.log((1 + len(terms)) / (1 + frequency)) + 1).astype(np.float32)
        gram = np.zeros((TERMS, TERMS), np.float32)
        for at in range(0, len(terms), 1000):
            part = unit_rows(terms[at:at + 1000].astype(np.float32) * self.weight)
            gram += part.T @ part
        _, vectors = np.linalg.eigh(gram)
        self.space = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions]).astype(np.float32)
        self.sample = np.concatenate([self.project(terms[at:at + 1000].astype(np.float32))
                                      for at in range(0, len(terms), 1000)])
        self.labels, self.balance, self.nearest = labels, balance, min(nearest, len(labels))

    def project(self, terms: np.ndarray) -> np.ndarray:
        return unit_rows((terms * self.weight) @ self.space)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among the nearest sample rows, each weighted by its similarity."""
        near = self.project(term_weights(texts)) @ self.sample.T
        top = np.argpartition(near, -self.nearest, axis=1)[:, -self.nearest:]
        votes = np.maximum(np.take_along_axis(near, top, 1), 1e-6) ** 8 * self.balance[top]
        return np.clip((votes * self.labels[top]).sum(1) / votes.sum(1), 0, 1).astype(np.float64)


def sample_labels(labels: DataFrame, most_per_class: int = 3000) -> tuple[dict[int, int], dict[int, float]]:
    """Up to ``most_per_class`` labelled ids of either class by a hash of the id, and what one row stands for.

    An id with several labels takes the smallest; null ids and labels other than 0 and 1 are left out.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null") \
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sizes = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    chosen = {}
    for quality in sizes:
        rows = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class)
        chosen |= {row.doc_id: quality for row in rows.collect()}
    return chosen, {q: n / min(n, most_per_class) for q, n in sizes.items()}


def quality_scores(docs: DataFrame, labels: DataFrame, most_per_class: int = 3000, dimensions: int = 48,
                   nearest: int = 25) -> DataFrame:
    """(doc_id, score): for every document how likely label 1 is, from 0 to 1.

    ``labels`` holds the rows to learn from; at most ``most_per_class`` of either class are used.  Null and
    empty texts are scored like any other, by what their surface terms have in common with the sample.
    Without any labelled document every score is 0.5.
    """
    chosen, weight = sample_labels(labels, most_per_class)
    terms, marks = labelled_terms(docs, chosen) if chosen else (np.zeros((0, TERMS)), np.zeros(0))
    balance = np.array([weight[int(mark)] for mark in marks], np.float32)
    vote = NeighbourVote(terms, marks, balance, dimensions, nearest) if len(terms) else None

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                scores = vote.score(part.column(1)) if vote else np.full(len(part), 0.5)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
