"""Repair of the turn structure of conversations at the least cost.

Faults are found by grouping; each turn is then two characters long, and parts
of at most ``PART`` turns are searched for their cheapest edits (see
``edit_search``).  A conversation of any length is searched by many tasks, and
its parts are joined by what was written last before and after them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keypool.llm.common import runs, saved
from keypool.llm.edit_search import ENDS, START, extended, part_edits
from keypool.llm.numbering import numbered

PART = 512
WHITE = " \t\n\x0b\x0c\r"
ROLES = ("user", "assistant")
EDITS = "array<struct<start: int, end: int, cost: long, letters: string>>"
OUTPUT_ROWS = 10_000


@dataclass(frozen=True)
class Repair:
    """What was wrong with each conversation, and all conversations repaired.

    ``report``: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
    ``turns``: conv_id, turn (from 0), role, text.
    """

    report: DataFrame
    turns: DataFrame


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: b (blank), d (repeated), t (truncated) or - (none)."""
    kept = F.rtrim(text, F.lit(WHITE))
    return F.when(kept == "", "b").when(repeated, "d").when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")


def described(rows: DataFrame) -> DataFrame:
    """conv_id, turn, number, and the two characters of each of the numbered ``rows``."""
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("number").alias("first")).select("first")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    # Joined on a number that no two rows share, so a turn repeated very often is no hot key.
    joined = rows.select("conv_id", "turn", "number", initial.alias("initial"), fault(F.col("text"), F.lit(False)).alias("fault"))
    joined = joined.join(first, joined["number"] == first["first"], "left")
    found = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    return joined.select("conv_id", "turn", "number", F.concat("initial", found).alias("code"))


def searched_parts(coded: DataFrame) -> DataFrame:
    """conv_id, part, first_number, codes and the edits between all states, per part."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part_edits(c, p == 1) for c, p in zip(batch.column("codes").to_pylist(), batch.column("part").to_pylist())]
            made = [[dict(zip(("start", "end", "cost", "letters"), e)) for e in edits] for edits in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, to_arrow_type(schema["edits"].dataType))], schema.names)

    code = F.array_sort(F.collect_list(F.struct("number", "code")))["code"]
    parts = coded.groupBy("conv_id", F.floor(F.col("number") / PART).alias("block")).agg(F.min("number").alias("first_number"), F.array_join(code, "").alias("codes"))
    part = F.row_number().over(Window.partitionBy("conv_id").orderBy("block"))
    parts = parts.select("conv_id", part.alias("part"), "first_number", "codes")
    schema = parts.withColumn("edits", F.lit(None).cast(EDITS)).schema
    return parts.mapInArrow(search, schema)


def cheapest_audits(parts: DataFrame) -> DataFrame:
    """conv_id, first_number, illegal, cost and audit from the ``parts`` of each conversation."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, reached, last = None, {}, ""

        def close() -> pa.RecordBatch:
            cost, audit = min(reached[end] for end in ENDS if end in reached)
            return pa.RecordBatch.from_pylist([row | {"cost": cost, "audit": audit}], schema=arrow)

        for (conv_id,), piece in runs(batches, ["conv_id"]):
            for part in piece.to_pylist():
                if part["part"] == 1:
                    if row:
                        yield close()
                    row, reached, last = {"conv_id": conv_id, "first_number": part["first_number"], "illegal": 0}, {START: (0, "")}, ""
                initials = last + part["codes"][::2]
                row["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                last = initials[-1]
                reached = extended(reached, [tuple(e.values()) for e in part["edits"]])
        if row:
            yield close()

    kind = parts.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", to_arrow_type(kind)), ("first_number", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(join, f"conv_id {kind.simpleString()}, first_number long, illegal long, cost long, audit string")


def written_turns(audits: DataFrame) -> DataFrame:
    """conv_id, turn, number and new_role of every turn that the edits leave or insert.

    ``number`` is the turn's own number, null if inserted; ``new_role`` is null
    where the role stays.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for batch in batches:
            for conv_id, number, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "first_number", "audit"))):
                system = (len(audit) - audit.count("D")) % 2  # pairs follow one system turn or none
                turn = 0
                for letter in audit:
                    if letter != "D":
                        role = None if letter == "K" else ROLES[(turn - system) % 2]
                        found.append((conv_id, turn, None if letter == "I" else number, role))
                        turn += 1
                    number += letter != "I"
                    if len(found) >= OUTPUT_ROWS:
                        yield packed(found)
                        found = []
        yield packed(found)

    def packed(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    kind = audits.schema["conv_id"].dataType
    arrow = pa.schema([("conv_id", to_arrow_type(kind)), ("turn", pa.int64()), ("number", pa.int64()), ("new_role", pa.string())])
    return audits.select("conv_id", "first_number", "audit").mapInArrow(write, f"conv_id {kind.simpleString()}, turn long, number long, new_role string")


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of ``turns`` (conv_id, turn, role, text) and repair them.

    Turns are read by number, those without one first; turns of the same number
    in the order of role and text.  A turn is blank without anything but white
    space, duplicate if role and text came before in the conversation, and
    truncated if it doesn't end in ``.``, ``!`` or ``?``; its first fault
    counts.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles can't follow each other.  Null roles and texts are empty; rows without
    conv_id are one conversation; other columns are ignored.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(100)), F.xxhash64("text")]
    rows = numbered(rows, order)
    coded = saved(described(rows), "turn-codes")

    faults = {name: F.count_if(F.right("code", F.lit(1)) == letter).alias(name) for name, letter in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))}
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = coded.groupBy(F.col("conv_id").alias("counted_id")).agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *faults.values())
    audits = saved(cheapest_audits(searched_parts(coded)), "conversation-audits")
    report = counts.join(audits, counts["counted_id"].eqNullSafe(audits["conv_id"]))

    texts = rows.select(F.col("number").alias("own_number"), "role", "text")
    written = written_turns(audits)
    written = written.join(texts, written["number"] == texts["own_number"], "left")
    return Repair(
        report.select("conv_id", "gaps", *faults, "illegal", "cost", "audit"),
        written.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")),
    )


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the digest of ``role:text`` lines in order of ``turn``.

    The sorted turns of a conversation stream through its digest.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for key, piece in runs(batches, ["conv_id"]):
            if state is None or key != current:
                if state:
                    yield pa.RecordBatch.from_arrays([pa.array(current, arrow), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])
                current, state, between = key, hashlib.sha256(), ""
            for role, text in zip(piece.column("role").to_pylist(), piece.column("text").to_pylist()):
                state.update(f"{between}{role}:{text}".encode())
                between = "\n"
        if state:
            yield pa.RecordBatch.from_arrays([pa.array(current, arrow), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType
    arrow = to_arrow_type(kind)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.mapInArrow(digest, f"conv_id {kind.simpleString()}, repaired_sha256 string")
