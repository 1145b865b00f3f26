"""Join building blocks: size-checked broadcasts and bucketed interval joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a table that may be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the table's size; otherwise leave the choice to the planner.

    The check is one count over the (small, fixed) table.  A table above
    the bound is joined by shuffle, and adaptive execution can still
    broadcast it at run time if its real size turns out small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, lower_ms: int, upper_ms: int,
                  how: str = "inner") -> DataFrame:
    """Rows with equal keys and ``left_ts + lower_ms <= right_ts <= left_ts + upper_ms`` (bounds included).

    Both sides are also keyed by an event-time bucket as wide as the range,
    so a single hot key is spread over its buckets instead of landing in one
    task, and the range test runs on few candidates.  Each left row visits
    the (at most two) right buckets its range touches, so every matching
    pair is produced exactly once.
    """
    width = max(upper_ms - lower_ms, 1)
    lo = F.floor((F.col(left_ts) + F.lit(lower_ms)) / F.lit(width))
    hi = F.floor((F.col(left_ts) + F.lit(upper_ms)) / F.lit(width))
    l2 = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    r2 = right.withColumn("_bucket", F.floor(F.col(right_ts) / F.lit(width)))
    cond: Column = (l2[left_key] == r2[right_key]) & (l2["_bucket"] == r2["_bucket"]) & \
        r2[right_ts].between(l2[left_ts] + F.lit(lower_ms), l2[left_ts] + F.lit(upper_ms))
    return l2.join(r2, cond, how).drop(l2["_bucket"]).drop(r2["_bucket"])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, key: str,
                    buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, with their rank (1-based).

    Two levels, so no task sorts a whole group: rows are first ranked
    within (group, hash bucket of ``key``) and only each bucket's first
    ``k`` survive; the final ranking sees at most ``buckets * k`` rows per
    group.  Exact, because every row of the global top k is also in the
    top k of its own bucket.
    """
    from pyspark.sql import Window

    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    survivors = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k).drop("_local")
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)
