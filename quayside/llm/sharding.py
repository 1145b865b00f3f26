"""Equal-sized shards by a histogram sort.

Documents are ordered by a key made of their text's checksum and a hash of their id, so equal
texts lie side by side while a large group of copies can still be cut anywhere.  Boundaries are
found without moving a row: every round counts the exact bytes below a set of candidate keys and
narrows the range of each boundary, until the count is within tolerance of its goal.  Then the rows
are exchanged once, into ranges small enough for one task to sort.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, prepare, without
from quayside.sinks.files import materialize

KEY_END = 1 << 63
ROW_OVERHEAD = 8
ADDED = ("shard", "slot", "size", "shard_key", "shard_range", "range_start")


def order_key() -> Column:
    """63-bit sort key: the text's crc32, then 31 bits of a hash of the id."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.crc32(text) * F.lit(1 << 31) + F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1 << 31))


def text_size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_OVERHEAD


def totals_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is below each probe (sorted), and in total as the last entry."""
    def count(batches):
        size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(size, at, batch.column(1).to_numpy(zero_copy_only=False))
            rows += np.bincount(at, minlength=len(rows))
        full = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(size[full]), pa.array(rows[full])],
                                         ["at", "size", "n"])

    found = map_batches(keys.select("shard_key", "size"), count, "at bigint, size bigint, n bigint") \
        .groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas()
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    size[found["at"]], rows[found["at"]] = found["size"], found["n"]
    return np.cumsum(size), np.cumsum(rows)


def find_splitters(keys: DataFrame, parts: int, total: int, tolerance: float, probes_each: int = 32) -> np.ndarray:
    """``parts - 1`` keys that cut the table into parts of equal bytes.

    A boundary is settled when its count is within ``tolerance`` of a part's size, or when its
    range has shrunk to one key, which no boundary can cut.
    """
    goal = total * np.arange(1, parts) / parts
    low, high = np.zeros(parts - 1, np.int64), np.full(parts - 1, KEY_END - 1, np.int64)
    low_size, high_size = np.zeros(parts - 1), np.full(parts - 1, float(total))
    best, miss = high.copy(), total - goal
    while (open_ := (miss > tolerance * total / parts) & (high - low > 1)).any():
        steps = np.arange(1, probes_each + 1) / (probes_each + 1)
        span = (high - low)[open_, None].astype(float)
        grid = low[open_, None] + np.maximum(1, span * steps).astype(np.int64)
        # One probe where the boundary would lie if bytes were spread evenly over its range.
        share = (goal - low_size)[open_] / np.maximum(high_size - low_size, 1)[open_]
        even = low[open_] + np.maximum(1, span[:, 0] * share).astype(np.int64)
        probes = np.unique(np.minimum(np.concatenate([grid.ravel(), even]), KEY_END - 1))
        below = totals_below(keys, probes)[0][:-1]
        for i in np.flatnonzero(open_):
            k = np.searchsorted(below, goal[i])
            for j in (k - 1, k):
                if 0 <= j < len(probes) and abs(below[j] - goal[i]) < miss[i]:
                    best[i], miss[i] = probes[j], abs(below[j] - goal[i])
            if k > 0 and probes[k - 1] > low[i]:
                low[i], low_size[i] = probes[k - 1], below[k - 1]
            if k < len(probes) and probes[k] < high[i]:
                high[i], high_size[i] = probes[k], below[k]
    return np.maximum.accumulate(best)


def shard_documents(docs: DataFrame, shards: int = 24, tolerance: float = 0.001,
                    range_bytes: int = 32 << 20, most_ranges: int = 1 << 16) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Adds ``size`` (UTF-8 bytes of the text, null as none, plus 8), ``shard`` (from 0) and ``slot``
    (place in the shard, gapless from 0).  Input columns of those names are replaced.  Rows that
    agree in both id and text share one key and stay in one shard; their order among themselves is
    open.  Null ids count as one id.  No rows give no rows.

    A shard is sorted in ranges of about ``range_bytes``, at most ``most_ranges`` in all, which bounds
    the table of range starts that every task receives.
    """
    docs = without(docs, *ADDED).withColumns({"shard_key": order_key(), "size": text_size()})
    keys = materialize(docs.select("shard_key", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = int(min(max(1, -(-total // (shards * range_bytes))), max(1, most_ranges // shards)))
    splitters = find_splitters(keys, shards * each, total, tolerance * each if each > 1 else tolerance) \
        if total else np.zeros(0, np.int64)
    rows = np.diff(totals_below(keys, splitters)[1], prepend=0) if total else np.zeros(1, np.int64)
    starts = np.concatenate([np.cumsum(np.insert(part, 0, 0))[:-1]
                             for part in np.split(rows, np.arange(each, len(rows), each))])
    prepare(docs.sparkSession)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    first = docs.sparkSession.createDataFrame(
        pd.DataFrame({"shard_range": np.arange(len(starts), dtype=np.int32), "range_start": starts}))
    order = Window.partitionBy("shard_range").orderBy("shard_key", "doc_id")
    return (docs.withColumn("shard_range", range_of("shard_key"))
            .withColumn("slot", F.row_number().over(order).cast("bigint") - 1)
            .join(F.broadcast(first), "shard_range")
            .withColumns({"slot": F.col("slot") + F.col("range_start"),
                          "shard": F.floor(F.col("shard_range") / each).cast("int")})
            .drop("shard_range", "range_start", "shard_key"))


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shards of ``docs`` as Parquet, one folder each."""
    shard_documents(docs, **options).write.partitionBy("shard").parquet(path)
