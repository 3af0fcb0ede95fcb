"""Chat turns as training text, with typed content parts and a loss mask.

A turn is written as::

    <turn>role
    content</turn>

Control strings all begin with ``<``.  In texts and roles a backslash goes
before every ``<`` and every backslash, so no text can imitate a control
string and every text can be read back.  Images, audio and documents appear in
their place as ``<image 0>``, ``<audio 1>``, ``<document 2>``, numbered within
the turn; their references and sizes in tokens are listed beside the text.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keypool.llm.common import runs

# Content parts: text for "text"; uri and units for the others, the units being
# image patches, seconds of audio or document pages.
PARTS = "array<struct<type: string, text: string, uri: string, units: double>>"
TOKENS_PER_UNIT = {"image": 1.0, "audio": 25.0, "document": 600.0}
ATTACHMENTS = "array<struct<position: int, type: string, uri: string, tokens: long>>"
FORMATTED = f"turn_text string, loss_spans array<struct<start: int, stop: int>>, attachments {ATTACHMENTS}, attachment_tokens long"
TRAINED = "assistant"  # the role whose text the model learns to write


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class TurnVisitor:
    """Visits the parts of a turn in order and builds its text."""

    role: str
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind == "text":
            self.visit_text(part)
        elif kind in TOKENS_PER_UNIT:
            self.visit_attachment(kind, part)
        else:
            raise ValueError(f"unknown content part: {kind}")

    def visit_text(self, part: dict) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if self.role == TRAINED and self.length > start:
            self.loss.append({"start": start, "stop": self.length})

    def visit_attachment(self, kind: str, part: dict) -> None:
        position = len(self.attachments)
        self.write(f"<{kind} {position}>")
        tokens = max(1, math.ceil((part["units"] or 0) * TOKENS_PER_UNIT[kind]))
        self.attachments.append({"position": position, "type": kind, "uri": part["uri"], "tokens": tokens})


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn's text, loss spans, attachments and their total of tokens."""
    visitor = TurnVisitor(role or "")
    visitor.write(f"<turn>{escape(role or '').replace(chr(10), chr(92) + chr(10))}\n")
    for part in parts or []:
        visitor.visit(part)
    visitor.write("</turn>\n")
    return {
        "turn_text": "".join(visitor.pieces),
        "loss_spans": visitor.loss,
        "attachments": visitor.attachments,
        "attachment_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


TURN = re.compile(r"<turn>((?:\\.|[^\\\n])*)\n((?:\\.|[^\\])*)</turn>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"(\\.)|<(?:image|audio|document) \d+>", re.DOTALL)


def read_turn(turn_text: str) -> tuple[str, str]:
    """Role and text of a formatted turn, without its attachments."""
    role, content = TURN.fullmatch(turn_text).groups()
    return unescape(role), unescape(PLACEHOLDER.sub(lambda m: m[1] or "", content))


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns with one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("double").alias("units"))
    return turns.select("conv_id", "turn", "role", F.array(part).cast(PARTS).alias("parts"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Format turns (conv_id, turn, role, parts), one row per turn.

    A conversation's training text is its ``turn_text`` values in order of
    ``turn``.  ``loss_spans`` mark the assistant's text in it.  Rows are
    formatted one by one, so a conversation of any length is never gathered.
    A null role or text is empty; null parts give a turn without content; a
    part without a type is text; an unknown type is an error.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(r, p) for r, p in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
            made = pa.RecordBatch.from_pylist(rows, schema=arrow)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *made.columns], ["conv_id", "turn", *arrow.names])

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    attachment = pa.struct([("position", pa.int32()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])
    arrow = pa.schema([("turn_text", pa.string()), ("loss_spans", pa.list_(span)), ("attachments", pa.list_(attachment)), ("attachment_tokens", pa.int64())])
    kinds = dict(turns.dtypes)
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(write, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest every conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (characters and digest of the text
    under the loss mask), formatted_chars.  Turns with the same number are
    ordered by their text.  The sorted turns of a conversation stream through
    its digest one piece at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, turns, loss = None, None, None

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], schema=arrow)

        for (conv_id,), piece in runs(batches, ["conv_id"]):
            if row is None or row["conv_id"] != conv_id:
                if row:
                    yield close()
                row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for text, spans in zip(piece.column("turn_text").to_pylist(), piece.column("loss_spans").to_pylist()):
                turns.update("{}\n{}\n".format(*read_turn(text)).encode())
                learned = "".join(unescape(text[s["start"] : s["stop"]]) for s in spans)
                loss.update(learned.encode())
                row["n_turns"] += 1
                row["loss_chars"] += len(learned)
                row["formatted_chars"] += len(text)
        if row:
            yield close()

    kind = formatted.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    arrow = pa.schema([("conv_id", to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = formatted.select("conv_id", "turn", "turn_text", "loss_spans").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "turn_text")
    return ordered.mapInArrow(digest, schema)
