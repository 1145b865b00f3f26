"""Repair of broken conversations by aligning their turns with the turns a conversation should have.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn.  The
cheapest edits that make one so are found by aligning its turns with the role string of every feasible length
(Wagner-Fischer).  All these strings end alike, so one table of costs from the end serves them all, and only cells
that an alignment as cheap as the best one known so far can cross are filled in (Ukkonen's band).

Before the alignment a turn shrinks to one letter for its role and fault; texts stay in Spark's own rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import map_batches
from quayside.llm.turns import in_order

# Costs of the edits; a cut-off turn that stays costs CUT_OFF more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SOUND_PAIRS = ("su", "ua", "au")
# A turn's letter: s, u, a or o (any other role), in upper case if it is cut off, x if it must go.
MUST_GO = "x"

VISIBLE = r"[^\x20\x09-\x0D]"


def turn_faults(conversations: DataFrame) -> DataFrame:
    """Every turn with its first ``fault``, if any, and ``illegal``: whether its role can't follow the one before.

    A turn is ``blank`` without a visible character, a ``duplicate`` if an earlier turn of the conversation has its
    role and text, and ``truncated`` if its last visible character is no full stop, exclamation or question mark.
    """
    order = Window.partitionBy("conv_id").orderBy("position")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    pair = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank")
             .when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return in_order(conversations).withColumn("fault", fault) \
        .withColumn("illegal", F.coalesce(~pair.isin(*SOUND_PAIRS), F.lit(False))) \
        .withColumn("turn_before", F.lag("turn").over(order))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with its turns (from :func:`turn_faults`), and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate``, ``truncated`` and ``illegal`` count turns.  ``audit``
    has a letter per edit, Keep, Rerole, Delete or Insert, the least in ASCII order among the cheapest, and ``cost``
    their cost.  ``repaired`` lists the turns of the result: ``source``, the position of the turn it comes from (null:
    inserted without text), and ``role``, its new role (null: unchanged).
    """
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO) \
        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    new_number = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    found = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count(F.when(new_number, 1)), F.lit(0)).alias("gaps"),
        *[F.count(F.when(F.col("fault") == name, 1)).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count(F.when(F.col("illegal"), 1)).alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", letter.alias("letter")))),
                                 lambda x: x["letter"]), "").alias("letters"))
    kept = [f for f in found.schema.fields if f.name != "letters"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
    return map_batches(found, _align, f"{schema}, cost bigint, audit string, "
                                      "repaired array<struct<source: bigint, role: string>>")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations."""
    wanted = audits.select("conv_id", F.posexplode("repaired").alias("place", "edit")).select(
        F.col("conv_id").alias("_conv"), (F.col("place") + 1).cast("bigint").alias("place"),
        F.col("edit.source").alias("_source"), F.col("edit.role").alias("new_role"))
    joined = wanted.join(turns.select("conv_id", "position", "role", "text"),
                         F.col("_conv").eqNullSafe(F.col("conv_id")) & (F.col("_source") == F.col("position")), "left")
    return joined.select(F.col("_conv").alias("conv_id"), F.col("place").alias("position"),
                         F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    result = pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        letters = batch.column(batch.num_columns - 1).to_pylist()
        cost, audit = zip(*map(cheapest_edits, letters))
        repaired = [apply_edits(text, edits) for text, edits in zip(letters, audit)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(repaired, result)],
            [*batch.schema.names[:-1], "cost", "audit", "repaired"])


def _wanted(left: int) -> str:
    """The role due when ``left`` turns are left of the pairs: they end with an assistant turn."""
    return "a" if left % 2 else "u"


def _stay(letter: str, role: str) -> int:
    """Cost of letting a turn stay in the place of ``role``."""
    return (letter.lower() != role) * REROLE + letter.isupper() * CUT_OFF


def _first_guess(letters: str) -> int:
    """Cost of a plain repair: faulty turns go, and turns out of order all go or all change their role."""
    sound = [letter for letter in letters if letter.islower() and letter != MUST_GO]
    costs = []
    for out_of_order in (DELETE, REROLE):
        total, due = (len(letters) - len(sound)) * DELETE, "u"
        for place, letter in enumerate(sound):
            if letter == "s" and place == 0 and len(sound) > 1:
                continue
            fits = letter == due
            total += 0 if fits else out_of_order
            if fits or out_of_order == REROLE:
                due = "a" if due == "u" else "u"
        costs.append(total + (INSERT if due == "a" else 0))
    # Deleting everything always works, also where the system turn would stay alone.
    return min(len(letters) * DELETE, *(cost + DELETE for cost in costs))


@lru_cache(maxsize=10_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of a conversation given by its turns' letters.

    Memory and time grow with the turns times the width of the band, which is about the number of faults
    that have no certain cost.
    """
    most = _first_guess(letters)
    # What the turns before each place cost at least: a faulty one is deleted or costs more.
    spent = [0]
    for letter in letters:
        spent.append(spent[-1] + (0 if letter.islower() and letter != MUST_GO else DELETE))

    # pairs[i][left]: cost of making turns i on into the last ``left`` roles of the alternation.
    # opening[i][left]: the same if a system turn must come first.
    pairs: list[dict[int, int]] = [{} for _ in range(len(letters) + 1)]
    opening: list[dict[int, int]] = [{} for _ in range(len(letters) + 1)]
    for i in range(len(letters), -1, -1):
        row, room = pairs[i], most - spent[i]
        below = pairs[i + 1] if i < len(letters) else {0: -DELETE}
        letter = letters[i] if i < len(letters) else MUST_GO
        left, last = min(below, default=0), max(below, default=-1) + 1
        while left <= last or left - 1 in row:
            cost = below.get(left, most) + DELETE
            if left and letter != MUST_GO:
                cost = min(cost, below.get(left - 1, most + 1) + _stay(letter, _wanted(left)))
            cost = min(cost, row.get(left - 1, most + 1) + INSERT)
            if cost <= room:
                row[left] = cost
            left += 1
        if i < len(letters):
            for left in set(opening[i + 1]) | {n for n in below if n and n % 2 == 0}:
                cost = opening[i + 1].get(left, most + 1) + DELETE
                if letter in "sS":
                    cost = min(cost, below.get(left, most + 1) + _stay(letter, "s"))
                if cost <= room:
                    opening[i][left] = cost

    ends = [(cost, False, left) for left, cost in pairs[0].items() if left % 2 == 0]
    ends += [(cost, True, left) for left, cost in opening[0].items()]
    best = min(cost for cost, _, _ in ends)
    return best, min(_trace(letters, pairs, opening, first, left) for cost, first, left in ends if cost == best)


def _trace(letters: str, pairs: list[dict[int, int]], opening: list[dict[int, int]], system_due: bool, left: int) -> str:
    """The audit, least in ASCII order, of the cheapest alignment with one role string."""
    audit, i = [], 0
    while i < len(letters) or left:
        if system_due:
            if opening[i + 1].get(left, -DELETE - 1) + DELETE == opening[i][left]:
                audit.append("D")
            else:
                audit.append("K")
                system_due = False
            i += 1
            continue
        cost = pairs[i][left]
        if i < len(letters) and pairs[i + 1].get(left, -DELETE - 1) + DELETE == cost:
            audit.append("D")
            i += 1
        elif left and pairs[i].get(left - 1, -INSERT - 1) + INSERT == cost:
            audit.append("I")
            left -= 1
        else:
            audit.append("K" if letters[i].lower() == _wanted(left) else "R")
            i, left = i + 1, left - 1
    return "".join(audit)


def apply_edits(letters: str, audit: str) -> list[dict]:
    """The repaired turns: position of the source turn and new role, each null where there is none."""
    left = len(audit) - audit.count("D")
    roles = {"u": "user", "a": "assistant"}
    out, position = [], 0
    for edit in audit:
        position += edit != "I"
        if edit != "D":
            out.append({"source": None if edit == "I" else position,
                        "role": None if edit == "K" else roles[_wanted(left)]})
            left -= 1
    return out
