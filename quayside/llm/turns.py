"""Conversation turns in order, and digests of texts joined in order.

A conversation table has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
``turn`` (null first), then by role and text, so that repeated turn numbers give the same order on every run.
A null role or text counts as empty.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, turn, role, text), positions from 1; the result is dealt by ``conv_id``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("position", F.row_number().over(order).cast("bigint")) \
        .select("conv_id", "position", "turn", "role", "text")


def joined_digests(rows: DataFrame, keys: list[str], order: str, text: str, separator: str = "") -> DataFrame:
    """(keys, digest): SHA-256 in lowercase hex of each group's texts, joined by ``separator`` in the given order.

    Rows are dealt by the keys and sorted on disk if need be; a task then holds one hash state, not a group's texts.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(len(keys))]
            for key, piece in zip(zip(*columns), batch.column(len(keys)).to_pylist()):
                if state is None or key != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
                done = []
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in zip((*current, state.hexdigest()), types)], names)

    sorted_rows = rows.select(*keys, order, F.coalesce(text, F.lit("")).alias("_piece")) \
        .repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, "_piece")
    names = [*keys, "digest"]
    types = [*(_arrow_type(sorted_rows.schema[key].dataType) for key in keys), pa.string()]
    schema = ", ".join(f"{key} {sorted_rows.schema[key].dataType.simpleString()}" for key in keys)
    return map_batches(sorted_rows, digest, f"{schema}, digest string")


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(data_type)
