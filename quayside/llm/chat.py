"""Conversations as training text: formatting by a template, and reading the formatted text back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches
from quayside.llm.templates import compile_template, unescape

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
# Users ask in [INST] ... [/INST], assistants answer up to </s>, and any other role is named before its text.
TEMPLATE = (
    "<s>{% for turn in turns %}"
    "{% if turn.role == 'user' %}[INST]{{ turn.text }}[/INST]"
    "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ turn.role }}[/ROLE]{{ turn.text }}</s>{% endif %}"
    "{% endfor %}")
TURN = re.compile(r"\[INST\](?P<asked>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)</s>|(?P<answered>.*?)</s>",
                  re.DOTALL)

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def format_conversations(conversations: DataFrame, template: str = TEMPLATE, control: tuple[str, ...] = CONTROL) -> DataFrame:
    """(conv_id, formatted, learn): each conversation as one text, and the spans of it that a model learns to write.

    Turns are ordered by ``turn`` (null first), then role and text; a null role or text is empty; rows without a
    ``conv_id`` make up one conversation.  Spans count code points.  The template sees ``turns``, each with ``role``
    and ``text``.  A conversation becomes one value, so its text must fit in a row (2 GB).
    """
    compile_template(template, control)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, control)
        for batch in batches:
            for part in _few_at_a_time(batch):
                done = [write(turns=turns) for turns in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(["".join(out.parts) for out in done], pa.string()),
                     pa.array([[{"start": a, "end": b} for a, b in out.spans] for out in done], SPANS)],
                    ["conv_id", "formatted", "learn"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    return map_batches(whole, render, f"conv_id {whole.schema['conv_id'].dataType.simpleString()}, formatted string, "
                                      "learn array<struct<start: bigint, end: bigint>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """(conv_id, turns, learnt, n_chars): the turns in texts written with ``TEMPLATE``, and all text under their spans.

    ``n_chars`` is the length of the formatted text.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _few_at_a_time(batch):
                texts, spans = part.column(1).to_pylist(), part.column(2).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([_turns(text) for text in texts], TURNS),
                     pa.array([unescape("".join(text[s["start"]:s["end"]] for s in marked))
                               for text, marked in zip(texts, spans)], pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())],
                    ["conv_id", "turns", "learnt", "n_chars"])

    return map_batches(formatted.select("conv_id", "formatted", "learn"), parse,
                       f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, "
                       "turns array<struct<role: string, text: string>>, learnt string, n_chars bigint")


def _few_at_a_time(batch: pa.RecordBatch, rows: int = 50) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def _turns(text: str) -> list[dict]:
    turns = []
    for found in TURN.finditer(text, len("<s>")):
        if found["asked"] is not None:
            role, said = "user", found["asked"]
        elif found["role"] is not None:
            role, said = unescape(found["role"]), found["other"]
        else:
            role, said = "assistant", found["answered"]
        turns.append({"role": role, "text": unescape(said)})
    return turns
