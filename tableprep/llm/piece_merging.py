"""Encodes texts into the pieces of a merge-type SentencePiece vocabulary, and decodes them.

A text starts as single characters.  An agenda holds every pair of neighbours
that together are a piece; the pair with the best score is joined, the left one
if several are equal, and the pairs that it forms with its own neighbours go on
the agenda.  Characters without a piece become pieces of single bytes.

No piece goes on after a space or holds certain characters next to others, so
texts are cut there and equal parts are encoded once.  The ``sentencepiece``
library encodes each new part of an Arrow batch as well, and a difference stops
the job: a vocabulary of another type or with text normalisation isn't for this
operator.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tableprep.llm.words import text_slices
from tableprep.sources.readers import read_named_table

#: A worker forgets its encoded parts when it knows so many; longer parts than this many characters are never kept.
MOST_PARTS, LONGEST_PART = 1 << 19, 64
#: Lists of ids that are decoded at a time.
DECODED_ROWS = 256
_SPACE = "▁"  # stands for a space in vocabularies


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("tableprep-one-byte", _one_byte)


class PieceMerger:
    """Encodes and decodes with one vocabulary, given as the content of its model file."""

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        library, size = self._library, self._library.vocab_size()
        names = [library.id_to_piece(i).replace(_SPACE, " ") for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self._ids = {names[i]: i for i in plain}
        self._ranks = {names[i]: -library.get_score(i) for i in plain if len(names[i]) > 1}
        self._bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._end = library.eos_id()
        self._spaced = {i for piece, i in self._ids.items() if piece[0] == " "}
        if any(" " in name.lstrip(" ") for name in self._ranks):
            raise ValueError("a piece of this vocabulary goes on after a space")
        joined = set("".join(self._ranks))
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in joined and c != " "))
        self._parts = re.compile(f" *[^ {alone}]+| +|[{alone}]+" if alone else " *[^ ]+| +")
        self._known: dict[str, bytes] = {}
        self._spelled = [name.encode() for name in names]
        for byte, i in enumerate(self._bytes):
            self._spelled[i] = bytes([byte])
        for i in range(size):
            if library.is_control(i):
                self._spelled[i] = b""
            elif library.is_unknown(i):
                self._spelled[i] = " ⁇ ".encode()

    def merge(self, text: str) -> list[str]:
        """Joins the characters of a text into pieces, best scores first."""
        parts, rank = list(text), self._ranks.get
        size = len(parts)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        agenda = [(r, i) for i, r in enumerate(map(rank, map(str.__add__, parts, parts[1:]))) if r is not None]
        heapq.heapify(agenda)
        while agenda:
            score, left = heapq.heappop(agenda)
            right = after[left]
            # An entry is out of date if either side was joined with another since.
            if right == size or not parts[left] or rank(both := parts[left] + parts[right]) != score:
                continue
            parts[left], parts[right] = both, ""
            after[left] = further = after[right]
            if further < size:
                before[further] = left
                if (r := rank(both + parts[further])) is not None:
                    heapq.heappush(agenda, (r, left))
            if before[left] >= 0 and (r := rank(parts[before[left]] + both)) is not None:
                heapq.heappush(agenda, (r, before[left]))
        return [part for part in parts if part]

    def _encode_part(self, part: str) -> bytes:
        ids: list[int] = []
        for piece in self.merge(part):
            known = self._ids.get(piece)
            ids += [known] if known is not None else [self._bytes[byte] for byte in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None], end: bool = True) -> list[bytes]:
        """The ids of each text as 32-bit integers, with the vocabulary's end id last if asked for."""
        # A vocabulary's texts begin with a space, so that a first word is like any other.
        cut = [self._parts.findall(" " + text.replace(_SPACE, " ")) if text else [] for text in texts]
        known = self._known
        new = sorted(set().union(*cut) - known.keys())
        if len(known) + len(new) > MOST_PARTS:
            known.clear()
            new = sorted(set().union(*cut))
        known.update(zip(new, map(self._encode_part, new), strict=True))
        # The library puts the space in front of a text by itself.
        checked = [part for part in new if part[0] == " " and part != " "]
        for part, ids in zip(checked, self._library.encode([part[1:] for part in checked], num_threads=1), strict=True):
            if known[part] != np.array(ids, np.int32).tobytes():
                raise ValueError(f"the sentencepiece library encodes {part[:80]!r} in another way; is this a merge-type vocabulary without normalisation?")
        last = np.array([self._end] if end else [], np.int32).tobytes()
        encoded = [b"".join(map(known.__getitem__, parts)) + last for parts in cut]
        for part in new:
            if len(part) > LONGEST_PART:
                del known[part]
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that form no character become one replacement character each."""
        spelled = b"".join(map(self._spelled.__getitem__, ids))
        # The first piece has the space that texts begin with; a byte or an unknown piece has its own.
        if next(filter(self._spelled.__getitem__, ids), None) in self._spaced:
            spelled = spelled[1:]
        return spelled.decode("utf-8", "tableprep-one-byte")


@lru_cache(maxsize=2)
def _merger(model: bytes) -> PieceMerger:
    """Built once per Python worker."""
    return PieceMerger(model)


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", end: bool = True) -> DataFrame:
    """Encodes whole texts: one row per row, with the id and ``ids``.

    ``model`` is the content of a merge-type model file whose vocabulary has a
    piece for every byte.  With ``end``, the vocabulary's end id comes last, so
    a null or empty text is that id alone, without it an empty list.  Rows with
    null or repeated ids stay; an empty table gives no rows.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                encoded = _merger(model).encode(texts.to_pylist(), end)
                offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in encoded])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], [id_column, "ids"])
                at += len(texts)

    source = docs.select(docs[id_column].alias(id_column), docs[text_column].cast("string").alias("__text"))
    return source.mapInArrow(encode, StructType([source.schema[0], *StructType.fromDDL("ids array<int>")]))


def decode_pieces(encoded: DataFrame, model: bytes, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """Decodes lists of ids: one row per row, with the id, ``ids`` and ``decoded``; null lists give an empty text, nulls in a list count for nothing."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(model)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                some = batch.slice(at, DECODED_ROWS)
                texts = [merger.decode(ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []) for ids in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], [id_column, "ids", "decoded"])

    source = encoded.select(encoded[id_column].alias(id_column), encoded[ids_column].cast("array<int>").alias("ids"))
    return source.mapInArrow(decode, StructType([*source.schema, *StructType.fromDDL("decoded string")]))


def run_piece_digests(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Encodes and decodes the whole corpus; ids and texts come back as checksums.

    ``model`` is the path of a model file, by default that of ``$TOKENIZER_DIR``.
    """
    content = Path(model or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
    decoded = decode_pieces(encode_pieces(read_named_table(spark, tables, "documents"), content), content)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
