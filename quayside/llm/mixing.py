"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash.  A source's share is filled by the documents whose hash lies below
the source's threshold, so nothing is sorted and reruns agree.  The threshold comes from nested
histograms: tokens are summed by source and hash bucket, the bucket in which the budget runs out
is found, and only that bucket is looked at again, in finer buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import WORD, without
from quayside.operators.joins import broadcast_if_small
from quayside.session import work_root
from quayside.sinks.files import materialize

BITS_PER_LEVEL = 12
LEVELS = 5
HASH_BITS = BITS_PER_LEVEL * LEVELS
ADDED = ("size", "source_size", "target", "copies", "whole", "threshold", "mix_hash", "mix_source")


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")


def document_hash() -> Column:
    """60 bits that depend on nothing but the document."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget: float, most_repeats: float) -> DataFrame:
    """(source, source_size, target): shares of ``budget`` times all sizes, by weight.

    A target stops at ``most_repeats`` times its source's size; the excess is shared among the others.
    With sources ordered by that limit per weight, the common level of the unlimited ones is the largest
    level that follows from taking all sources before some point as limited.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source, so these windows over all of them are small.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    each = each.withColumn("place", rank).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               (F.col("place") % len(weights) + 1).cast("int")))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * most_repeats
    before = Window.orderBy(limit / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (each.withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(limit, F.col("level") * F.col("weight")).alias("target")))


def hash_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``whole`` (times every document of the source is taken) and ``threshold``: documents with a
    smaller hash are taken once more."""
    spark = sizes.sparkSession
    work_root(spark)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole.cast("int")).withColumns({
        "budget": F.col("target") - F.col("whole") * F.col("source_size"), "threshold": F.lit(0).cast("bigint")
    }).checkpoint()
    for level in range(LEVELS):
        width = HASH_BITS - BITS_PER_LEVEL * (level + 1)
        # Hashes that share the threshold's leading bits lie in the bucket where the budget runs out.
        inside = F.shiftright("mix_hash", width + BITS_PER_LEVEL) == F.shiftright("threshold", width + BITS_PER_LEVEL)
        histogram = (sizes.withColumnRenamed("source", "mix_source")
                     .join(broadcast_if_small(state.select("source", "threshold")), F.col("mix_source").eqNullSafe(F.col("source")))
                     .where(inside)
                     .groupBy("source", F.shiftright("mix_hash", width).alias("bucket"))
                     .agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        full = (histogram.withColumn("upto", upto).withColumnRenamed("source", "mix_source")
                .join(broadcast_if_small(state.select("source", "budget")), F.col("mix_source").eqNullSafe(F.col("source"))))
        # The last level's buckets are single hashes: the one at the boundary is taken if that comes closer.
        fits = F.col("upto") <= F.col("budget") if width else F.col("upto") - F.col("size") / 2 <= F.col("budget")
        cut = full.groupBy("mix_source").agg(
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("used"),
            F.min(F.when(~fits, F.col("bucket"))).alias("next"),
            (F.max("bucket") + 1).alias("end"))
        state = (state.join(cut, F.col("mix_source").eqNullSafe(F.col("source")), "left")
                 .select("source", "source_size", "target", "whole",
                         (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
                         F.coalesce(F.shiftleft(F.coalesce("next", "end"), width), "threshold").alias("threshold"))
                 .checkpoint())
    return state.drop("budget")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), budget: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """Choose how often each document enters a mix with given source weights.

    Sources in code point order, null last, get ``weights`` in turn.  Adds ``size`` (words; null text 0),
    ``source_size``, ``target`` (words wanted from the source) and ``copies`` (0 to ``most_repeats``).
    Input columns of those names are replaced.  A source's taken words miss its target by at most half
    the size of one document; rows equal in id and text have one hash and are taken together.  Documents
    without words, and all documents of a corpus without words, may be taken or not: they weigh nothing.
    """
    docs = without(docs, *ADDED).withColumns({"size": word_count(), "mix_hash": document_hash()})
    sizes = materialize(docs.select("source", "size", "mix_hash"), "mix-sizes")
    plan = hash_thresholds(sizes, source_targets(sizes, weights, budget, float(most_repeats)))
    plan = plan.withColumnRenamed("source", "mix_source")
    copies = F.col("whole") + F.when(F.col("mix_hash") < F.col("threshold"), 1).otherwise(0)
    return (docs.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("mix_source")))
            .withColumn("copies", F.least(copies, F.lit(most_repeats)).cast("int"))
            .drop("mix_source", "mix_hash", "whole", "threshold"))
