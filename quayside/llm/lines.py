"""Delete passages that repeat an earlier one, by hashes of all short runs of lines.

Lines are cut further at their sentence ends, so that a passage inside a longer line is found as well.  A
gram is the shortest run of these lines, from a given one on, with at least 120 characters, or six lines if they are
shorter.  The gram at every line is looked up among all others, so each one that occurs earlier in the corpus is deleted.
Up to two more lines after it go with it if they follow its first occurrence too, since a shorter rest has no gram.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import without
from quayside.sinks.files import materialize

GRAM_CHARS = 120
GRAM_LINES = 6
# Grams with at least this share of all occurrences; there can't be more than its inverse.
HOT_SHARE = 1e-3
LINE_END = r"(?<=\n)|(?<=[.!?]\x20)"
BLANKS = " \t\n\x0b\f\r"
KEY = ["doc_id", "text_key"]


def line_grams(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, gram, start, reach, after, after_reach, further, further_reach): the gram at every line.

    ``gram`` is a hash, ``start`` is its first line, counted from 0 in the text, and ``reach`` how far away its last one is.
    ``after`` and ``further`` are hashes of the two lines after it.  Lines without a word are passed over.
    """
    # One exchange by document serves the removal of repeated rows and all windows.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").repartition(*KEY).dropDuplicates(KEY)
    lines = texts.select(*KEY, F.split("text", LINE_END).alias("lines")).select(*KEY, F.posexplode("lines").alias("place", "content"))
    lines = lines.withColumn("content", F.trim("content", F.lit(BLANKS))).where("content != ''")
    lines = lines.select(*KEY, "place", F.struct(F.xxhash64("content").alias("hash"), "place").alias("at"), F.length("content").alias("chars"))
    order = Window.partitionBy(*KEY).orderBy("place")
    at = ["at", *(f"at{k}" for k in range(1, GRAM_LINES + 2))]
    lines = lines.select(*KEY, "place", "at", "chars", *[F.lead("at", k).over(order).alias(at[k]) for k in range(1, GRAM_LINES + 2)],
                         *[F.lead("chars", k).over(order).alias(f"chars{k}") for k in range(1, GRAM_LINES - 1)])
    chars = [F.col("chars"), *(F.col(f"chars{k}") for k in range(1, GRAM_LINES - 1))]
    enough = [reduce(lambda x, y: x + y, chars[:k]) >= GRAM_CHARS for k in range(1, GRAM_LINES)]
    found = lambda k: F.struct(F.xxhash64(*[f"{c}.hash" for c in at[:k]]).alias("gram"), F.col(at[k - 1]).alias("last"),
                               F.col(at[k]).alias("after"), F.col(at[k + 1]).alias("further"))
    grams = lines.select(*KEY, F.col("place").alias("start"), F.coalesce(
        *[F.when(enough[k - 1], found(k)) for k in range(1, GRAM_LINES)],
        F.when(F.col(at[GRAM_LINES - 1]).isNotNull(), found(GRAM_LINES))).alias("found")).where("found is not null")
    # Short hashes and distances keep the exchanges of grams small.
    reach = lambda line: F.col(f"found.{line}.place") - F.col("start")
    short = lambda line: F.when(F.col(f"found.{line}").isNotNull(), F.hash(f"found.{line}.hash")).alias(line)
    return grams.select(*KEY, "found.gram", "start", reach("last").alias("reach"), short("after"), reach("after").alias("after_reach"),
                        short("further"), reach("further").alias("further_reach"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, removed_lines): places of all lines in a run that repeats an earlier one."""
    grams = materialize(line_grams(docs), "line-grams")
    first = F.min(F.struct(*KEY, "start", "after", "further"))
    repeated = materialize(grams.groupBy("gram").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-grams")
    hot = F.broadcast(repeated.where(F.col("n") >= max(2, grams.count() * HOT_SHARE)))
    rest = grams.join(hot.select("gram"), "gram", "left_anti").join(repeated, "gram")
    later = grams.join(hot, "gram").unionByName(rest).where(F.struct(*KEY, "start") != F.struct(*[f"first.{c}" for c in [*KEY, "start"]]))
    after = F.col("after") == F.col("first.after")
    reach = F.when(after & (F.col("further") == F.col("first.further")), F.col("further_reach")) \
        .when(after, F.col("after_reach")).otherwise(F.col("reach"))
    runs = later.select(*KEY, "start", (F.col("start") + reach).alias("stop"))
    places = F.flatten(F.transform(F.collect_set(F.struct("start", "stop")), lambda run: F.sequence(run["start"], run["stop"])))
    return runs.groupBy(*KEY).agg(F.array_sort(F.array_distinct(places)).alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier run, and with ``removed_lines``, their numbers from 0.

    A line ends after a line break or a sentence; what stays is not altered.
    Earlier means a smaller id (null first), then an earlier place; so of every passage the first copy stays.  Lines are
    compared without white space at their ends.  Null and empty texts stay as they are.  Rows equal in
    id and text count as one document and lose the same lines.  Other columns stay; an input
    column ``removed_lines`` is replaced.
    """
    docs = without(docs, "removed_lines")
    cut = repeated_lines(docs).withColumnsRenamed({"doc_id": "cut_id", "text_key": "cut_key"})
    joined = docs.join(cut, F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_key")), "left")
    # Marks in the order of lines, so that a text is cut in one pass however long it is.
    places = F.sequence(F.lit(0), F.array_max("removed_lines"))
    marks = F.array_sort(F.concat(
        F.transform("removed_lines", lambda place: F.struct(place.alias("place"), F.lit(True).alias("gone"))),
        F.transform(F.array_except(places, "removed_lines"), lambda place: F.struct(place.alias("place"), F.lit(False).alias("gone")))))
    rest = F.zip_with(F.split("text", LINE_END), marks, lambda line, mark: F.when(mark["gone"], "").otherwise(line))
    return joined.select(
        *[F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "")).alias(c)
          if c.lower() == "text" else docs[c] for c in docs.columns],
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))
