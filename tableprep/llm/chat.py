"""Formats conversations of typed content parts as training texts.

A visitor flattens each turn's parts in order.  Text is written as it is;
images, audio and documents become numbered placeholders, and a record of each
keeps what it refers to and how many tokens the model will expand it to.

The template::

    <turn>assistant
    the turn's text
    </turn>

A control string counts only at the start of a line, or as a placeholder of
its own.  Inside texts and roles every control string gets one backslash more
than it has, and backslashes at the end of a text are written as their number, so ``read_turns`` gives back exactly what was formatted.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.blocks import groups

PARTS = "array<struct<kind:string,text:string,reference:string,size:double>>"
#: Tokens that an attachment expands to for each unit of its size: pixels, seconds or pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 25.0, "document": 500.0}

_CONTROLS = r"(?:</?turn>|<(?:image|audio|document|backslashes) [0-9]+>)"
_CONTROL = re.compile(rf"(?<!\\)\\*(?={_CONTROLS})")
_ESCAPED = re.compile(rf"\\(\\*{_CONTROLS})|<backslashes ([0-9]+)>")
_TURN = re.compile(r"<turn>(.*?)\n(.*?)\n</turn>\n", re.DOTALL)

_FORMATTED = "formatted string, loss array<struct<start:int,end:int>>, attachments array<struct<number:int,kind:string,reference:string,tokens:int>>, n_turns bigint, attachment_tokens bigint"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] or "\\" * int(m[2]), text)


class Flattener:
    """Visits the parts of a conversation and writes its text, loss spans and attachment records."""

    def __init__(self):
        self.written: list[str] = []
        self.length = 0
        self.loss: list[dict] = []
        self.attachments: list[dict] = []
        self.turns = 0

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit_turn(self, role: str | None, parts: Iterable[dict]) -> None:
        # A line break in a role would end it early.
        self._write(f"<turn>{escape((role or '').replace('%', '%25').replace(chr(10), '%0A'))}\n")
        start = self.length
        self._write("".join(self.visit_parts(parts)))
        if role == "assistant":
            self.loss.append({"start": start, "end": self.length})
        self._write("\n</turn>\n")
        self.turns += 1

    def visit_parts(self, parts: Iterable[dict]) -> Iterator[str]:
        """Neighbouring texts are escaped as one, since a control string may begin in one and end in the next."""
        for attached, some in groupby(parts, lambda part: part["kind"] in TOKENS_PER_UNIT):
            if attached:
                yield from map(self.visit_attachment, some)
            else:
                yield self.visit_text("".join(part["text"] or "" for part in some))

    def visit_text(self, text: str) -> str:
        """A placeholder may follow, which backslashes at the text's end would turn into text; they get one of their own."""
        body = text.rstrip("\\")
        return escape(body) + (f"<backslashes {len(text) - len(body)}>" if len(body) < len(text) else "")

    def visit_attachment(self, part: dict) -> str:
        number, tokens = len(self.attachments) + 1, max(1, math.ceil((part["size"] or 0) * TOKENS_PER_UNIT[part["kind"]]))
        self.attachments.append({"number": number, "kind": part["kind"], "reference": part["reference"], "tokens": tokens})
        return f"<{part['kind']} {number}>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation; placeholders stay as they are."""
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn") -> DataFrame:
    """One formatted text per conversation, from turns with ``role`` and ``parts`` (see ``PARTS``).

    Returns the id, ``formatted``, ``loss`` (spans of the assistant's texts, in
    code points), ``attachments`` with their numbers, references and expanded
    tokens, ``n_turns`` and ``attachment_tokens``.

    Turns are in the order of their numbers, those without one last; turns
    with the same number are in the order of their roles and parts.  Repeated
    rows are repeated turns.  A null role is an empty one, null parts are no
    text, and rows without a conversation id form one conversation.  A part of
    an unknown kind counts as text.

    Turns are sorted on disk and streamed, so a task holds one conversation.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for conversation in groups(batches, "place"):
            flat = Flattener()
            for role, parts in zip(conversation["role"].to_pylist(), conversation["parts"].to_pylist(), strict=True):
                flat.visit_turn(role, parts or [])
            row = {
                "id": conversation["id"][0].as_py(), "formatted": "".join(flat.written), "loss": flat.loss, "attachments": flat.attachments,
                "n_turns": flat.turns, "attachment_tokens": sum(a["tokens"] for a in flat.attachments),
            }
            schema = schema or pa.schema(
                [
                    ("id", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("attachments", pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int32())]))),
                    ("n_turns", pa.int64()), ("attachment_tokens", pa.int64()),
                ]
            )
            yield pa.RecordBatch.from_pylist([row], schema)

    rows = turns.select(
        turns[id_column].cast("bigint").alias("id"), turns[turn_column].alias("turn"), turns["role"].cast("string").alias("role"),
        turns["parts"].cast(PARTS).alias("parts"),
    ).withColumn("place", F.coalesce("id", F.lit(-(2**63))))
    ordered = rows.repartition("place").sortWithinPartitions("place", F.col("turn").asc_nulls_last(), "role", "parts")
    return ordered.select("place", "id", "role", "parts").mapInArrow(write, f"id bigint, {_FORMATTED}").withColumnRenamed("id", id_column)


def text_parts(turns: DataFrame, text_column: str = "text") -> DataFrame:
    """Turns of plain text as turns with one text part each, in the column ``parts``."""
    nothing = F.lit(None)
    part = F.struct(F.lit("text").alias("kind"), turns[text_column].alias("text"), nothing.cast("string").alias("reference"), nothing.cast("double").alias("size"))
    return turns.withColumn("parts", F.array(part))


def formatted_digests(conversations: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Checksums of what a trainer reads back from formatted conversations: all turns, and all text under the loss mask."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                text = "".join(f"{role}\n{text}\n" for role, text in turns)
                loss = "".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss"])
                sums = [hashlib.sha256(x.encode()).hexdigest() for x in (text, loss)]
                rows.append((row["id"], len(turns), sums[0], len(loss), sums[1], len(row["formatted"])))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    read = conversations.select(conversations[id_column].alias("id"), "formatted", "loss")
    schema = "id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return read.mapInArrow(digest, schema).withColumnRenamed("id", id_column)
