"""Packs tokenized documents into sequences of a fixed length, by minimum bin slack.

A document longer than a sequence first fills whole ones.  What remains of it
waits with the rests of other documents.  For each new sequence the longest
rest is taken, and a dynamic program over a bitset of reachable sums picks the
other lengths that come closest to the capacity.  If they leave a gap, one more
rest is cut to close it.  A task's last few tokens are cut at powers of two,
which need no padding.

Tasks pack their own documents, so nothing is shuffled, and the rests that
wait are few.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.token_counts import default_pieces
from tableprep.llm.words import text_slices
from tableprep.sources.readers import read_named_table

CAPACITY = 1024
END_TOKEN = 0
#: A mark that texts may hold as one token; its id follows those of the vocabulary's pieces.
END_OF_TEXT = "<|endoftext|>"
#: Packing starts when so many rests wait, and stops when so few are left to choose from.
MOST_WAITING, LEAST_WAITING = 2048, 512

#: How the vocabulary's texts are split before merging: contractions, letters, digits, other marks, white space.
SPLITS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


#: The splitter can't step back over a run of blanks much longer than this.
_LONG_BLANKS = re.compile(r"\s{10000,}(?=\s\S)")


@lru_cache(maxsize=2)
def _tokenizer(pieces: tuple[bytes, ...]):
    """Built once per Python worker; pieces are in the order of their ids."""
    import tiktoken

    ranks = {p: i for i, p in enumerate(pieces)}
    return tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(pieces)})


def _encode(tokenizer, text: str) -> array:
    """The ids of a text, encoded in parts that end before the last blank of a very long run, where it would be split anyway."""
    ids, at = array("I"), 0
    for blanks in _LONG_BLANKS.finditer(text):
        ids.extend(tokenizer.encode(text[at : blanks.end()], allowed_special="all"))
        at = blanks.end()
    ids.extend(tokenizer.encode(text[at:], allowed_special="all"))
    return ids


def closest_lengths(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths, each used at most as often as it occurs, whose sum comes closest to ``capacity`` from below."""
    reached, steps = 1, []
    limit = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            wider = reached | reached << length & limit
            if wider == reached:
                break
            steps.append((reached, length))
            reached = wider
        if reached >> capacity:
            break
    rest, chosen = reached.bit_length() - 1, []
    for before, length in reversed(steps):
        if not before >> rest & 1:
            chosen.append(length)
            rest -= length
    return chosen


class Packer:
    """Collects rests of documents and fills sequences with them; a piece is (document, start, ids, document's tokens)."""

    def __init__(self, first_sequence: int):
        self._waiting: dict[int, list[tuple]] = defaultdict(list)
        self._rests = self._tokens = 0
        self._sequence = first_sequence
        self.rows: list[tuple] = []

    def _put(self, piece: tuple) -> None:
        self._waiting[len(piece[2]) // 4].append(piece)
        self._rests, self._tokens = self._rests + 1, self._tokens + len(piece[2]) // 4

    def _take(self, length: int) -> tuple:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            del self._waiting[length]
        self._rests, self._tokens = self._rests - 1, self._tokens - length
        return piece

    def _write(self, pieces: list[tuple]) -> None:
        offset = 0
        for document, start, ids, total in pieces:
            self.rows.append((document, start, len(ids) // 4, ids, total, self._sequence, offset))
            offset += len(ids) // 4
        self._sequence += 1

    def add(self, document, ids: bytes) -> None:
        total, step = len(ids) // 4, 4 * CAPACITY
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self._write([(document, at // 4, ids[at : at + step], total)])
        if whole < len(ids):
            self._put((document, whole // 4, ids[whole:], total))
        if self._rests >= MOST_WAITING:
            self._pack(LEAST_WAITING)

    def _fill(self, capacity: int) -> None:
        """Fills one sequence of ``capacity`` tokens to the last; so many must wait."""
        pieces, room = [], capacity
        while room:
            longest = max((n for n in self._waiting if n <= room), default=0)
            if longest:
                pieces.append(self._take(longest))
                room -= longest
                counts = {n: len(waiting) for n, waiting in self._waiting.items() if n <= room}
                for length in closest_lengths(counts, room) if room else []:
                    pieces.append(self._take(length))
                    room -= length
            if room:
                document, start, ids, total = self._take(max(self._waiting))
                head = min(4 * room, len(ids))
                pieces.append((document, start, ids[:head], total))
                room -= head // 4
                if head < len(ids):
                    self._put((document, start + head // 4, ids[head:], total))
        self._write(pieces)

    def _pack(self, least: int) -> None:
        while self._rests > least and self._tokens >= CAPACITY:
            self._fill(CAPACITY)

    def finish(self) -> None:
        self._pack(0)
        while self._tokens:
            self._fill(1 << (self._tokens.bit_length() - 1))


def pack_documents(docs: DataFrame, pieces: tuple[bytes, ...], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenizes documents and packs them into sequences of at most ``CAPACITY`` tokens.

    ``pieces`` are the vocabulary in the order of its ids; ``END_OF_TEXT`` in a
    text is one token with the id after theirs.  Each document ends
    with ``END_TOKEN``, so a null or empty text is that token alone.  Returns a
    row per piece of a document: the id, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Sequences
    shorter than ``CAPACITY`` have a power of two as their length, and a task
    makes at most ten.  Rows with a null or repeated id are packed like others.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(pieces)
        packer = Packer(TaskContext.get().partitionId() << 33)

        def written() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * 7
            packer.rows = []
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                for document, text in zip(batch.column(0).slice(at, len(texts)).to_pylist(), texts.to_pylist(), strict=True):
                    ids = _encode(tokenizer, text or "")
                    ids.append(END_TOKEN)
                    packer.add(document, ids.tobytes())
                at += len(texts)
                yield written()
        packer.finish()
        yield written()

    source = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"))
    packed = source.mapInArrow(
        pack, "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", id_column)


def run_pack_documents(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Packs the whole corpus; the ids of each piece come back as a checksum.

    ``vocabulary`` is the path of a rank file in the order of its ids.
    """
    packed = pack_documents(read_named_table(spark, tables, "documents"), default_pieces(vocabulary))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
