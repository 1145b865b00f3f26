"""Shared pieces: the word rule, Arrow batches seen as byte arrays, and Python steps inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ship_to_workers

# A word is a run of characters other than the ASCII space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
# Rows handed to Python at a time; texts can be long, so far fewer than Spark's default.
ROWS_PER_BATCH = 1000

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LOWER_BYTES = np.frombuffer(LOWER, np.uint8)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def prepare(spark: SparkSession) -> None:
    """Make this package importable in Python workers and keep their batches small."""
    ship_to_workers(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def map_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Run ``step`` over each partition's Arrow batches."""
    prepare(df.sparkSession)
    return df.mapInArrow(step, schema)


def crc_rest(column: str, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that share a name, in any case, with columns an operator adds."""
    taken = {name.lower() for name in names}
    return df.select([df[c] for c in df.columns if c.lower() not in taken])


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the n + 1 offsets where its texts start and end."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring offsets; 0 where they are equal."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64),
                            np.cumsum(values, dtype=None if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def hashed_grams(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all runs of four bytes (A-Z lower-cased) that lie inside one text.

    Returns the buckets and the n + 1 offsets of each text's grams.  ``buckets`` is a power of two.
    """
    if len(data) < 4:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    low = LOWER_BYTES[data].astype(np.uint32)
    gram = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    gram *= np.uint32(2654435761)
    gram ^= gram >> np.uint32(15)
    gram *= np.uint32(2246822519)
    slot = (gram >> np.uint32(32 - int(buckets).bit_length() + 1)).astype(np.int64)
    inside = np.ones(len(data), bool)
    for back in (1, 2, 3):
        edge = offsets[1:] - back
        inside[edge[edge >= offsets[:-1]]] = False
    counts = np.maximum(np.diff(offsets) - 3, 0)
    return slot[inside[:len(slot)]], np.concatenate([[0], np.cumsum(counts)])


def slices(batch: pa.RecordBatch, text: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts (column ``text``) take about ``most_bytes``; a longer text comes alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + most_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE, BASE_INVERSE = 0x9E3779B97F4A7C13, pow(0x9E3779B97F4A7C13, -1, 1 << 64)


@lru_cache(maxsize=4)
def power_table(base: int, size: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]).cumprod(dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, from a table kept for the next batch of like size."""
    return power_table(base, 1 << int(count).bit_length())[:count]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the n + 1 offsets of each text's words.

    A word's hash is a difference of running sums, so the whole batch is hashed at once.
    """
    space = np.ones(len(data) + 1, bool)
    space[:-1] = IS_SPACE[data]
    start = ~space[:-1]
    start[1:] &= space[:-2]
    edge = offsets[:-1][np.diff(offsets) > 0]
    start[edge] = ~space[edge]
    end = ~space[:-1] & space[1:]
    end[offsets[1:][np.diff(offsets) > 0] - 1] = ~space[:-1][offsets[1:][np.diff(offsets) > 0] - 1]
    total = np.concatenate([[np.uint64(0)], np.cumsum(
        BYTE_VALUES[LOWER_BYTES[data]] * powers(BASE, len(data)), dtype=np.uint64)])
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = (total[last] - total[first]) * powers(BASE_INVERSE, len(data))[first]
    return mix64(hashes + (last - first).astype(np.uint64)), np.searchsorted(first, offsets)
