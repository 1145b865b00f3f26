"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each document's set of distinct five-word shingles gets 128 minima.  Hashes of four minima at a
time are band keys: documents that share one are candidates.  Only the low four bits of the minima are
kept, packed into eight numbers; counting equal groups of bits, less those that agree by chance, estimates
the similarity of two candidates, and pairs that may qualify are confirmed on their full sets.

Documents with equal sets are one node from the start.  A band's members are linked to its smallest
member rather than to each other, which yields groups of possible duplicates.  In a group, a pair is
looked at only while its two documents are not yet connected, so a large group of copies takes about
one comparison per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, mix64, prepare, utf8_bytes, word_hashes
from quayside.llm.components import components
from quayside.sinks.files import materialize

WORDS = 5
MINIMA = 128
BAND_ROWS = 4
LOW_BITS = 4
ROWS = 200
# A block of a group fits one task: this many documents or shingles.
BLOCK_DOCUMENTS = 2000
BLOCK_SHINGLES = 4_000_000
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct five-word shingles; a shorter text is one shingle, a blank one none."""
    words, at = word_hashes(*utf8_bytes(texts))
    runs = np.zeros(max(len(words) - WORDS + 1, 0), np.uint64)
    for i in range(WORDS):
        runs = mix64(runs + words[i:i + len(runs)]) if i else mix64(words[:len(runs)])
    out = []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= WORDS:
            out.append(np.unique(runs[start:end - WORDS + 1]))
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for at_word in range(start, end):
                whole = mix64(whole + words[at_word:at_word + 1])
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set, a part of the set at a time."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        part = short[at:at + 1024]
        np.minimum(low, ((part[None, :] ^ MASKS[:, None]) * FACTORS[:, None]).min(1), out=low)
    return low


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The low bits of all minima, packed into 64-bit numbers."""
    nibbles = (low & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, 64 // LOW_BITS)
    return np.bitwise_or.reduce(nibbles << np.arange(0, 64, LOW_BITS, dtype=np.uint64), axis=1)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of equal minima between one packed signature and others, corrected for chance agreement."""
    differ = one ^ others
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(1)
    chance = 1 / (1 << LOW_BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def set_hash(shingles: np.ndarray) -> np.ndarray:
    """One hash for a whole set."""
    return mix64(np.array([mix64(shingles + np.uint64(7)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, node, n_shingles, bands): ``node`` is the hash of the shingle set."""
    def sign(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                sets = shingle_sets(part.column(2))
                nodes = signed(np.concatenate([set_hash(s) for s in sets]))
                low = np.stack([minima(s) for s in sets]).astype(np.uint64).reshape(len(sets), -1, BAND_ROWS)
                keys = np.zeros(low.shape[:2], np.uint64) + np.arange(low.shape[1], dtype=np.uint64)
                for i in range(BAND_ROWS):
                    keys = mix64(keys + low[:, :, i])
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)), pa.array(signed(keys.ravel())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(nodes),
                     pa.array(np.array([len(s) for s in sets], np.int64)), bands],
                    ["doc_id", "text_key", "node", "n_shingles", "bands"])

    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), sign,
                       f"doc_id {dict(docs.dtypes)['doc_id']}, text_key bigint, node bigint, n_shingles bigint, "
                       "bands array<bigint>")


def candidate_groups(signed_docs: DataFrame) -> DataFrame:
    """(node, root): nodes that share band keys, directly or through others."""
    nodes = signed_docs.where("n_shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"))
    members = materialize(nodes.select("node", F.explode("bands").alias("band")), "bands")
    shared = members.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return components(members.join(shared, "band").select(F.col("node").alias("a"), "b"))


def connect(sets: list[np.ndarray], bits: np.ndarray, roots: np.ndarray, percent: int,
            pivots: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect documents which were not connected before; ``roots`` are their components so far.

    Every pair of a pivot with a document of another component is estimated, and confirmed if the
    estimate is within five standard deviations of the threshold.
    """
    links = []
    least = percent / 100 - 5 * np.sqrt(0.25 / MINIMA)
    for i in pivots:
        near = np.flatnonzero((roots != roots[i]) & (estimated_similarity(bits[i], bits) >= least))
        for j in near:
            if roots[i] != roots[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    links.append((int(i), int(j)))
                    roots[roots == roots[j]] = roots[i]
    return links


def connected(table: pa.Table, percent: int) -> pa.Table:
    """The links ``connect`` finds in one block: pivots are the rows marked so."""
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    bits = np.stack([packed_bits(minima(s)) for s in sets])
    nodes = table["node"].to_numpy()
    pivots = np.flatnonzero(table["pivot"].to_numpy())
    pivots = pivots[np.argsort(nodes[pivots])]
    links = connect(sets, bits, np.unique(table["label"].to_numpy(), return_inverse=True)[1], percent, pivots)
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})


def group_members(docs: DataFrame, signed_docs: DataFrame, groups: DataFrame) -> DataFrame:
    """(root, node, n_shingles, shingles, blocks): one row for every node of a group, however many copies its text has."""
    row_key = F.xxhash64("doc_id", "text_key").alias("row_key")
    wanted = signed_docs.select("node", "n_shingles", row_key).join(groups, "node").groupBy("node", "root").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n_shingles"))

    def describe(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2),
                     pa.array([s.tobytes() for s in shingle_sets(part.column(3))], pa.binary())],
                    ["node", "root", "n_shingles", "shingles"])

    # Copies under other ids have other keys; rows that repeat id and text are dropped after the join.
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").select(row_key, "text") \
        .join(wanted, "row_key").dropDuplicates(["row_key"])
    members = map_batches(texts.select("node", "root", "n_shingles", "text"), describe,
                          "node bigint, root bigint, n_shingles bigint, shingles binary")
    sizes = wanted.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    return materialize(members.join(sizes, "root"), "group-members")


def confirmed_links(docs: DataFrame, signed_docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """(a, b): confirmed links that connect all linked nodes of every group."""
    members = group_members(docs, signed_docs, groups)
    links = "a bigint, b bigint"
    prepare(docs.sparkSession)

    def look(table: pa.Table) -> pa.Table:
        return connected(table, percent)

    # Each block is connected in itself and to the group's smallest node, which joins every block.
    own = F.array(F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)
    blocks = members.withColumn("block", F.explode(F.when(F.col("node") == F.col("root"), every).otherwise(own)))
    first = materialize(blocks.select("root", "block", "node", F.col("node").alias("label"),
                                      F.lit(True).alias("pivot"), "shingles")
                        .groupBy("root", "block").applyInArrow(look, links), "links")

    # Groups of several blocks may hold nodes outside the largest component: compare those with all others.
    large = members.where("blocks > 1")
    labels = components(first).withColumnRenamed("root", "label")
    large = large.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    counts = large.groupBy("root", "label").count()
    main = counts.groupBy("root").agg(F.max_by("label", "count").alias("main"), F.sum("count").alias("n"),
                                      F.max("count").alias("most")).where("most < n")
    large = large.join(main, "root").withColumn("pivots", F.ceil((F.col("n") - F.col("most")) / BLOCK_DOCUMENTS))
    outside = large.where("label != main").withColumns({
        "pivot": F.lit(True), "part": F.pmod(F.xxhash64("node"), "pivots").cast("int")})
    against = large.withColumns({"pivot": F.lit(False), "part": F.explode(F.sequence(F.lit(0), F.col("pivots").cast("int") - 1))})
    fields = ["root", "part", "block", "node", "label", "pivot", "shingles"]
    second = (outside.withColumn("block", F.explode(every)).select(fields)
              .unionByName(against.withColumn("block", own[0]).select(fields))
              .groupBy("root", "part", "block").applyInArrow(look, links))
    return first.unionByName(second)


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id, kept) for every document.

    Documents are linked if their sets share at least ``percent`` percent of all their shingles;
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the document that has it.
    A text without words, or null, has no shingles and is its own component.  Null ids link like others
    but never name a component unless all its ids are null; then its rows have a null ``component_id`` and are kept.
    """
    signed_docs = materialize(signatures(docs), "signatures")
    groups = materialize(candidate_groups(signed_docs), "candidate-groups")
    found = components(confirmed_links(docs, signed_docs, groups, percent))
    rows = (signed_docs.select("doc_id", "text_key", "n_shingles", "node").join(found, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    names = rows.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    blank = F.col("n_shingles") == 0
    return (rows.join(names, "root", "left")
            .withColumn("component_id", F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates; documents without words stay.

    Of rows that share id and text one stays.
    """
    key = lambda text: F.xxhash64("doc_id", text).alias("row_key")
    chosen = near_duplicates(docs, percent).where("kept").select(key("text_key"))
    rows = docs.select(F.struct("*").alias("row"), key(F.xxhash64("text")))
    return rows.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
