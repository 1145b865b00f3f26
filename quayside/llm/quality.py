"""Quality rules: does a text read more like trusted text than like the raw corpus?

Two multinomials over hashed byte 4-grams are fitted, one to trusted documents and one to the whole
corpus.  A document's score is the log of the likelihood ratio between them per gram, so long and
short texts compare.  What trusted documents score when they are left out of the fit sets the bar for all others.
Plain surface rules reject very short and very repetitive texts first.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import IS_SPACE, hashed_grams, map_batches, prepare, sums_between, utf8_bytes, without
from quayside.sinks.files import materialize

BUCKETS = 1 << 16
# Most sets of 64 ids that are sent to every task, about 100 MB.
SENT_SETS = 2_000_000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SURFACE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VERDICT = "struct<" + ",".join(f"{name}:bigint" for name in SURFACE) + \
    ",base_failed:boolean,log_ratio:double,kept:boolean>"


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more in the text."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    often = Counter(runs)
    inside = np.zeros(len(words), bool)
    at = np.fromiter((often[run] > 1 for run in runs), bool, len(runs))
    for shift in range(3):
        inside[shift:shift + len(runs)] |= at
    return int(inside.sum())


def surface_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in SURFACE for each text; a null text counts as empty."""
    data, offsets = utf8_bytes(texts)
    space = IS_SPACE[data]
    starts = ~space
    if len(data):
        starts[1:] &= space[:-1]
        first = offsets[:-1][np.diff(offsets) > 0]
        starts[first] = ~space[first]
    out = {
        "n_words": sums_between(starts, offsets),
        "word_chars": sums_between(~space & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums_between(SYMBOLS[data], offsets),
    }
    plain = [text or "" for text in texts.to_pylist()]
    out["n_dup_lines"] = np.fromiter(map(repeated_lines, plain), np.int64, len(plain))
    out["n_repeat_words"] = np.fromiter((repeated_words(text.encode().split()) for text in plain), np.int64, len(plain))
    return out


def fails_base(counts: dict[str, np.ndarray], min_words: int, max_repeated: float) -> np.ndarray:
    """Whether texts with these surface counts are too short or too repetitive."""
    words = counts["n_words"]
    return (words < min_words) | (counts["n_repeat_words"] > max_repeated * words)


def mark_trusted(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(is_trusted, text) of every document.

    Ids are packed into sets of 64 neighbours, which are sent to the texts; only too many sets are joined by an exchange.
    """
    place = F.col("doc_id").cast("bigint")
    block, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    sets = materialize(trusted.where(place.isNotNull()).groupBy(block.alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("members")), "trusted-ids")
    if sets.count() <= SENT_SETS:
        sets = F.broadcast(sets)
    return docs.select(block.alias("doc_block"), bit.alias("bit"), "text").join(sets, F.col("doc_block") == F.col("block"), "left") \
        .select(F.coalesce(F.getbit("members", "bit") == 1, F.lit(False)).alias("is_trusted"), "text")


def gram_counts(marked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Grams of every hash bucket in all documents and in the trusted ones, each plus one."""
    def count(batches):
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            slot, offsets = hashed_grams(*utf8_bytes(batch.column(1)), BUCKETS)
            seen[0] += np.bincount(slot, minlength=BUCKETS)
            trusted = batch.column(0).to_numpy(zero_copy_only=False)
            seen[1] += np.bincount(slot[np.repeat(trusted, np.diff(offsets))], minlength=BUCKETS)
        full = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(seen[0][full]), pa.array(seen[1][full])],
                                         ["slot", "raw", "trusted"])

    found = map_batches(marked, count, "slot bigint, raw bigint, trusted bigint") \
        .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[found["slot"]] += found["raw"]
    trusted[found["slot"]] += found["trusted"]
    return raw, trusted


def log_ratio(raw: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """log(trusted probability / corpus probability) of every hash bucket."""
    return np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())


def lowest_trusted(marked: DataFrame, raw: np.ndarray, trusted: np.ndarray, share: float, min_words: int,
                   max_repeated: float) -> float:
    """The log ratio that all but ``share`` of the trusted documents reach that pass the base rules.

    Each is scored without its own grams among the trusted ones, as a document is that nobody has labelled.
    """
    all_raw, all_trusted = np.log(raw / raw.sum()), trusted.sum()

    def score(batches):
        for batch in batches:
            passed = np.flatnonzero(~fails_base(surface_counts(batch.column(0)), min_words, max_repeated))
            slot, offsets = hashed_grams(*utf8_bytes(batch.column(0)), BUCKETS)
            ratios = []
            for row in passed:
                slots, own = np.unique(slot[offsets[row]:offsets[row + 1]], return_counts=True)
                others = np.log((trusted[slots] - own) / (all_trusted - own.sum())) - all_raw[slots]
                ratios.append(float(others @ own / max(own.sum(), 1)))
            yield pa.RecordBatch.from_arrays([pa.array(ratios, pa.float64())], ["ratio"])

    lowest = map_batches(marked.where("is_trusted").select("text"), score, "ratio double").agg(F.percentile_approx("ratio", share, 100_000)).first()[0]
    return -np.inf if lowest is None else lowest


def trusted_documents(labels: DataFrame) -> DataFrame:
    """(doc_id) of all documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id").distinct()


def judge(docs: DataFrame, trusted: DataFrame | set[int], min_log_ratio: float | None = None, min_words: int = 50,
          max_repeated: float = 0.5, trusted_loss: float = 0.01) -> DataFrame:
    """Add the column ``verdict``: surface counts, ``base_failed``, ``log_ratio`` and ``kept``.

    ``trusted`` holds the ids of trusted documents, as a table with the column ``doc_id`` or as a set.
    A text fails the base rules with fewer than ``min_words`` words or more than ``max_repeated`` of them
    in repeated three-word runs.  Otherwise it is kept if its mean log ratio is at least
    ``min_log_ratio``, by default what all but ``trusted_loss`` of the trusted documents reach when left out of the fit.  Null and empty texts have no words and fail.  Without trusted documents the
    ratio says nothing, so only the base rules decide.  An input column ``verdict`` is replaced.
    """
    docs = without(docs, "verdict")
    weights, least = np.zeros(BUCKETS), -np.inf
    if not isinstance(trusted, DataFrame):
        trusted = docs.sparkSession.createDataFrame([(i,) for i in sorted(trusted)], "doc_id bigint")
    if not trusted.isEmpty():
        marked = mark_trusted(docs, trusted)
        raw, good = gram_counts(marked)
        weights, least = log_ratio(raw, good), min_log_ratio
        if least is None:
            least = lowest_trusted(marked, raw, good, trusted_loss, min_words, max_repeated)
    prepare(docs.sparkSession)

    @F.arrow_udf(VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        counts = surface_counts(texts)
        slot, offsets = hashed_grams(*utf8_bytes(texts), BUCKETS)
        ratio = sums_between(weights[slot], offsets) / np.maximum(np.diff(offsets), 1)
        failed = fails_base(counts, min_words, max_repeated)
        columns = [pa.array(counts[name]) for name in SURFACE]
        columns += [pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= least))]
        return pa.StructArray.from_arrays(columns, [*SURFACE, "base_failed", "log_ratio", "kept"])

    return docs.withColumn("verdict", verdict("text"))
