"""Pack tokenized documents into training sequences by vector best-fit.

Documents become pieces of at most one sequence's length.  Pieces of equal length are alike to the
packing, so it is planned on the histogram of lengths, whose size does not depend on the corpus: a
sequence is opened with the longest piece left, then takes, again and again, the length with the largest
weighted dot product with what is left of its capacities (tokens, documents, attention cost).  The same
filling is repeated while the histogram allows.  Every piece then finds its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.batches import map_batches
from quayside.sinks.files import materialize

CACHED_WORDS = 1_000_000
# The tokenizer's words: unlike str.split(), it takes U+001C to U+001F for symbols, not for white space.
WORD = re.compile(r"[\S\x1C-\x1F]+")
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Byte-level vocabularies write a byte that prints as its character, the others as characters from 256 on.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTED)}


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit bytes, encoded when first asked for.

    For tokenizers that treat words apart, drop white space, fold case and keep a run of symbols together.
    Plain words go straight to the model; all others take the whole way.  Full stops and commas at a word's end
    are encoded apart if they follow an ASCII letter or digit, so that no other symbol is in their run.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        core = word.rstrip(".,")
        low = core.lower()
        if core != word and core[-1:].isascii() and core[-1:].isalnum():
            ids = self[low if low.isalpha() and "Σ" not in core else core] + self[word[len(core):]]
        elif core == word and low.isalpha() and "Σ" not in core and unicodedata.is_normalized("NFC", low):
            spelt = low.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            ids = np.array([token.id for token in self.model.tokenize(spelt)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        split = any(symbol in text for symbol in "\x1C\x1D\x1E\x1F")
        return b"".join(map(self.__getitem__, WORD.findall(text) if split else text.split()))


@lru_cache(maxsize=1)
def word_tokens(definition: str) -> WordTokens:
    """One cache per worker process, kept from task to task."""
    return WordTokens(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and ``ids`` if asked for.

    A document is its tokens and then ``end_id``; a null or empty text is ``end_id`` alone.  Only a
    document longer than ``length`` is cut.  ``block`` and ``rank`` number the pieces of a length within
    a task, so write the result before using them.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "rank"]
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        tokens, block, seen = word_tokens(definition), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            rows, owners, texts = [], [], batch.column(1).to_pylist()
            for row, text in enumerate(texts):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    size = len(part) // 4
                    rows.append((piece, at // 4, size, zlib.crc32(part), block, int(seen[size]), part))
                    owners.append(row)
                    seen[size] += 1
            columns = list(zip(*rows))[:7 if keep_ids else 6]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners)), *map(pa.array, columns, kinds)],
                names + ["ids"] * keep_ids)

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start bigint, length bigint, ids_crc32 bigint, " \
             "block int, rank bigint" + ", ids binary" * keep_ids
    return map_batches(docs.select("doc_id", "text"), cut, schema)


def plan_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: np.ndarray,
                   weights: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, first sequence, repeats, offset) per place of a filling.

    ``capacity`` is in tokens, documents and attention cost.  Pieces ``first rank`` to ``first rank +
    repeats - 1`` of a length lie at ``offset`` in as many sequences in a row.
    """
    order = np.argsort(-lengths)
    lengths, left = lengths[order], counts[order].copy()
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    scaled = need / capacity * weights
    rank = np.zeros(len(lengths), np.int64)
    places, sequence = [], 0
    while (open_ := np.flatnonzero(left)).size:
        # An oversized piece (alone above a capacity) still gets a sequence of its own.
        filling, used, room = [open_[0]], np.zeros(len(lengths), np.int64), capacity - need[open_[0]]
        used[open_[0]] = 1
        while (fits := open_[(left > used)[open_] & (need[open_] <= room).all(1)]).size:
            best = fits[np.argmax(scaled[fits] @ (room / capacity))]
            filling.append(best)
            used[best] += 1
            room = room - need[best]
        repeats = int((left[used > 0] // used[used > 0]).min())
        offset = 0
        for i in filling:
            places.append((int(lengths[i]), int(rank[i]), sequence, repeats, offset))
            rank[i] += repeats
            offset += int(lengths[i])
        left -= used * repeats
        sequence += repeats
    return places


def pack(pieces: DataFrame, length: int = 4096, most_documents: int | None = None,
         most_attention: float | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to written pieces, whatever else they carry.

    No sequence exceeds ``length`` tokens, ``most_documents`` pieces or ``most_attention``, the sum of squared
    piece lengths; by default the last two are as wide as a full sequence can need.  A piece that
    alone exceeds a capacity gets a sequence of its own.  No pieces give no rows.
    """
    capacity = np.array([length, most_documents or length, most_attention or float(length) ** 2], float)
    sizes = pieces.groupBy("block", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = materialize(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-lengths")
    histogram = sizes.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    places = plan_sequences(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64),
                            capacity, np.array(weights))
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    # Length and rank in one sortable number; a length is at most 2^20 and a rank below 2^43.
    starts = (table[:, 0] << 43) + table[:, 1]

    def place(batches):
        for batch in batches:
            rank = batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(starts, (batch.column("length").to_numpy() << 43) + rank, side="right") - 1
            kept = [name for name in batch.schema.names if name not in ("rank", "before", "block")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(table[at, 2] + rank - table[at, 1]),
                 pa.array(table[at, 4])], [*kept, "sequence_id", "offset"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes if name not in ("rank", "block"))
    ranked = pieces.join(sizes.select("block", "length", "before"), ["block", "length"]) \
        .select(*pieces.columns, "before")
    return map_batches(ranked, place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096,
                   keep_ids: bool = False, **capacities) -> DataFrame:
    """Tokenize and pack ``docs``; see ``token_pieces`` and ``pack``.

    ``tokenizer_file`` defaults to the lower-casing word vocabulary in the folder TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, tokenizer_file, length, keep_ids=keep_ids), "token-pieces")
    return pack(pieces, length, **capacities)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of each sequence as little-endian 32-bit bytes, from packed pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids"))
