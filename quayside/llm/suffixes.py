"""Delete long strings that also occur in an earlier document, by sorting suffixes.

Sorting the suffixes at every byte would move fifty times the corpus.  Instead, every string of 50 bytes
names one of its places as its anchor: the 12-byte gram with the smallest hash.  Equal strings have equal
anchors, so it is enough to bring together the text around equal anchors.  Sampled splitters cut
the anchors into ranges by their leading bytes; each range is one bucket.  A bucket drops strings whose hash
occurs once, sorts the others, eight bytes at a time within runs that are still equal, and compares
neighbours.  Equal anchors never lie in two buckets, so nothing is left to compare across their borders.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches, prepare, slices, utf8_bytes
from quayside.sinks.files import materialize

LENGTH = 50
GRAM = 12
BUCKET_BYTES = 2 << 20
SPLITTER_SAMPLE = 16 << 20
HASH_BLOCK = 1 << 18
STRINGS_AT_ONCE = 1 << 20
FILTER_SLOTS = 1 << 23
LAST_ID = (1 << 63) - 1
CODEC = "zstd"
PACKED = ("ids", "keys", "starts", "counts", "around")


def leading_words(data: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """Eight bytes from each place on as one big-endian number, so numbers sort as the bytes do."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].copy().view(">u8").ravel().astype(np.uint64)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as a number; past the end come zeros."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    out = np.empty(len(data) + 8 & ~7, np.uint64)
    for i in range(8):
        out[i::8] = padded[i:i + len(out)].view(np.uint64)
    return out[:len(data)]


def string_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes from each of the ascending places on; different strings may share one.

    It is put together from 8, 16 and 32 bytes for every place of a block, so that memory follows the block.
    """
    hashes = np.empty(len(places), np.uint64)
    for begin in range(0, len(data), HASH_BLOCK):
        first, last = np.searchsorted(places, (begin, begin + HASH_BLOCK))
        part = words_at(data[begin:begin + HASH_BLOCK + LENGTH])
        for step in (8, 16, LENGTH - 32):
            part = part[:-step] * np.uint64(0x9E3779B97F4A7C15) + part[step:]
            part ^= part >> np.uint64(31)
        hashes[first:last] = part[places[first:last] - begin] * np.uint64(0xBF58476D1CE4E5B9)
    return hashes


def least_grams(data: np.ndarray) -> np.ndarray:
    """For every 50-byte string, the place of its 12-byte gram with the smallest hash; the first of equal ones."""
    low = words_at(data)
    high = np.concatenate([low[8:], np.zeros(8, np.uint64)]) & np.uint64(0xFFFFFFFF)
    order = low * np.uint64(0x9E3779B97F4A7C15) ^ high * np.uint64(0xC2B2AE3D27D4EB4F)
    order = (order ^ order >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    least = order >> np.uint64(32) << np.uint64(32) | np.arange(len(data), dtype=np.uint64)
    span, window = 1, LENGTH - GRAM + 1
    while 2 * span <= window:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (window - span)], least[window - span:])
    return (least[:len(data) - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring 50-byte strings that share an anchor: first start, number of starts, anchor."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    starts = len(data) - LENGTH + 1
    anchor = np.empty(starts, np.int64)
    for begin in range(0, starts, HASH_BLOCK):
        end = min(begin + HASH_BLOCK, starts)
        anchor[begin:end] = least_grams(data[begin:end + LENGTH - 1]) + begin
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= LENGTH
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:starts]) > 0
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    new[offsets[:-1][long]] = True
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False))
    return first, ends - first + 1, anchor[first]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of ranges with the given starts and lengths, one after another."""
    out = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    out += np.arange(len(out))
    return out


def packed(values: np.ndarray) -> bytes:
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, CODEC, asbytes=True)


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(pa.decompress(v[8:], int.from_bytes(v[:8], "little"), CODEC, asbytes=True)
                                  for v in column.to_pylist()), kind)


def find_splitters(docs: DataFrame, total: int) -> np.ndarray:
    """Leading bytes that cut the anchors of a sample of documents into equal ranges."""
    def sample(batches):
        for batch in (part for whole in batches for part in slices(whole, 0)):
            data, offsets = utf8_bytes(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leading_words(data, anchors(data, offsets)[2][::8]).view(np.int64) if len(data) >= LENGTH else [], pa.int64())], ["word"])

    part = docs.select("text").sample(min(1.0, SPLITTER_SAMPLE / max(total, 1)), seed=3)
    words = np.sort(map_batches(part, sample, "word bigint").toPandas()["word"].to_numpy(np.int64).view(np.uint64))
    buckets = -(-total // BUCKET_BYTES)
    return np.unique(words[np.arange(1, buckets) * len(words) // buckets]) if len(words) else words


def surroundings(docs: DataFrame, splitters: np.ndarray) -> DataFrame:
    """The text around every anchor, packed by bucket."""
    def pack(batches):
        for batch in (part for whole in batches for part in slices(whole, 2)):
            data, offsets = utf8_bytes(batch.column(2))
            first, count, anchor = anchors(data, offsets)
            if not len(first):
                continue
            bucket = np.searchsorted(splitters, leading_words(data, anchor), side="right")
            order = np.argsort(bucket, kind="stable")
            first, count, bucket = first[order], count[order], bucket[order]
            owner = np.searchsorted(offsets, first, side="right") - 1
            ids, keys = batch.column(0).to_numpy()[owner], batch.column(1).to_numpy()[owner]
            cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                around = data[ragged(first[a:b], count[a:b] + LENGTH - 1)]
                rows.append((int(bucket[a]), packed(ids[a:b]), packed(keys[a:b]), packed(first[a:b] - offsets[owner[a:b]]),
                             packed(count[a:b].astype(np.uint8)), packed(around)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", *PACKED])

    return map_batches(docs, pack, "bucket bigint, " + ", ".join(f"{name} binary" for name in PACKED))


def equal_runs(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the 50-byte strings at ``places`` and number the runs of equal ones; strings that occur once are left out.

    Each round sorts by the next eight bytes within the runs that the earlier bytes left equal.
    """
    run = np.zeros(len(places), np.int64)
    for at in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = leading_words(data, places + at)
        order = np.lexsort((word, run))
        places, run, word = places[order], run[order], word[order]
        new = np.ones(len(places), bool)
        new[1:] = (run[1:] != run[:-1]) | (word[1:] != word[:-1])
        run = np.cumsum(new) - 1
        several = np.bincount(run, minlength=1)[run] > 1
        places, run = places[several], run[several]
    return places, run


def later_strings(data: np.ndarray, places: np.ndarray, hashes: np.ndarray, chosen: np.ndarray, begin: np.ndarray,
                  ids: np.ndarray) -> np.ndarray:
    """Places of the chosen strings that a document with a smaller id has too."""
    # A sort of numbers that hold the hash's leading bits and the index is far quicker than one of indices.
    bits = np.uint64(int(len(chosen)).bit_length())
    ordered = np.sort(hashes[chosen] >> bits << bits | np.arange(len(chosen), dtype=np.uint64))
    same = ordered[1:] >> bits == ordered[:-1] >> bits
    often = (ordered & ((np.uint64(1) << bits) - np.uint64(1)))[np.append(same, False) | np.insert(same, 0, False)].astype(np.int64)
    del ordered, same
    found, run = equal_runs(data, places[chosen[np.sort(often)]])
    owner = ids[np.searchsorted(begin, found, side="right") - 1]
    smallest = np.full(run.max(initial=-1) + 1, LAST_ID)
    np.minimum.at(smallest, run, owner)
    return found[owner > smallest[run]]


def repeated_in(table: pa.Table) -> pa.Table:
    """Spans of one bucket that a document with a smaller id has too."""
    ids, keys, starts = (unpacked(table[name], np.int64) for name in PACKED[:3])
    count, data = unpacked(table["counts"], np.uint8).astype(np.int64), unpacked(table["around"], np.uint8)
    begin = np.cumsum(count + LENGTH - 1) - (count + LENGTH - 1)
    places = ragged(begin, count)
    hashes = string_hashes(data, places)
    # Equal strings have equal hashes, so the strings are compared in parts by hash, which bounds the memory of the sorts.
    parts = 1 << (len(places) // STRINGS_AT_ONCE).bit_length()
    part = (hashes & np.uint64(parts - 1)).astype(np.min_scalar_type(parts))
    later = [later_strings(data, places, hashes, np.flatnonzero(part == i), begin, ids) for i in range(parts)]
    del hashes, places
    later = np.concatenate(later)
    later.sort()
    record = np.searchsorted(begin, later, side="right") - 1
    new = np.ones(len(later), bool)
    new[1:] = (np.diff(later) > 1) | (np.diff(record) > 0)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(later))[:new.sum()] - 1
    at = starts[record[first]] + later[first] - begin[record[first]]
    return pa.table({"id": ids[record[first]], "text_key": keys[record[first]], "start": at,
                     "end": at + later[last] - later[first] + LENGTH})


def drop_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): what stays of every document, and the spans that go.

    A byte is removed if a string of 50 bytes over it also starts in a document with a smaller id; ``removed`` has
    the maximal runs of removed bytes as (start, end), ``kept`` the other bytes.  Texts are taken as UTF-8, null as empty, and
    strings are judged on the input.  A null id counts as larger than all others; rows of one id never remove from each other.
    """
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    prepare(docs.sparkSession)
    spans = surroundings(keyed, find_splitters(docs, total)).groupBy("bucket").applyInArrow(
        lambda table: repeated_in(table), "id bigint, text_key bigint, start bigint, end bigint")
    spans = materialize(spans.groupBy("id", "text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    # Which documents have spans, as a table of fixed size that never misses one: all others need not be moved.
    slot = F.pmod(F.xxhash64("id", "text_key"), F.lit(FILTER_SLOTS))
    touched = np.zeros(FILTER_SLOTS, bool)
    touched[spans.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True

    @F.arrow_udf("boolean")
    def has_spans(slots: pa.Array) -> pa.Array:
        return pa.array(touched[slots.to_numpy()])

    def shrink(batches):
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([packed(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                ["id", "text_key", "text"])

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                raw = pa.decompress(text[8:], int.from_bytes(text[:8], "little"), CODEC, asbytes=True)
                removed = []
                for span in spans or ():
                    if removed and span["start"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                    else:
                        removed.append(dict(span))
                edges = [0, *(edge for span in removed for edge in (span["start"], span["end"])), len(raw)]
                rows.append((len(raw), removed, b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            ids = pa.array([None if i == LAST_ID else i for i in batch.column(0).to_pylist()], pa.int64())
            kinds = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*rows), kinds)], ["doc_id", "n_bytes", "removed", "kept"])

    keyed = keyed.withColumn("moved", has_spans(slot))
    small = map_batches(keyed.where("moved").select("id", "text_key", "text"), shrink, "id bigint, text_key bigint, text binary")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    shortened = map_batches(small.join(spans, ["id", "text_key"], "left").select("id", "text", "spans"), cut, schema)
    whole = keyed.where("not moved").select(
        F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.array().cast(shortened.schema["removed"].dataType).alias("removed"), F.col("text").cast("binary").alias("kept"))
    return shortened.unionByName(whole)
