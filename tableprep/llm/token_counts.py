"""Word-piece counts of whole texts, by a linear longest-match automaton.

A word is read as a space and its bytes, and is cut greedily into the longest
pieces of a vocabulary.  The automaton is the vocabulary's trie.  Where a byte
has no branch, a failure link pops the pieces that are certain by then and
goes on with what is left; how many it pops is worked out beforehand.  So each
byte is read once and no piece is ever built.

Links are followed ahead of time as well: one table gives, for each state and
byte, the next state and the pieces popped on the way.  All words of a slice
step through it side by side.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableprep.llm.words import Words, find_words, text_slices
from tableprep.sources.readers import read_named_table

_STATE_BITS = 21
#: Below so many words left, the rest of each is read on its own.
_FEW_WORDS = 16


class LongestMatch:
    """Counts the pieces of words; ``table[state, byte]`` holds the next state and the pieces popped."""

    def __init__(self, pieces: Iterable[bytes]):
        states, branches, ends = {b"": 0}, [(0, 0)], {0: False}
        for piece in sorted(pieces, key=len):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in states:
                    states[piece[:n]] = len(states)
                    branches.append((states[piece[: n - 1]], piece[n - 1]))
            ends[states[piece]] = len(piece) > 0
        self.dead = len(states)
        link = np.full(self.dead + 1, self.dead)
        popped = np.zeros(self.dead + 1, np.int64)
        branch = np.full((self.dead + 1, 256), -1, np.int32)
        for state, (parent, byte) in enumerate(branches[1:], 1):
            branch[parent, byte] = state
        order = sorted(range(1, self.dead), key=lambda s: self._depth(s, branches))
        for state in order:
            parent, byte = branches[state]
            if ends.get(state):
                link[state], popped[state] = 0, 1
                continue
            at, count = link[parent], popped[parent]
            while at != self.dead and branch[at, byte] < 0:
                count, at = count + popped[at], link[at]
            if at != self.dead:
                link[state], popped[state] = branch[at, byte], count
        self.rest = np.zeros(self.dead + 1, np.int64)  # pieces of what is read but not popped when a word ends
        self.stuck = np.zeros(self.dead + 1, bool)
        self.stuck[self.dead] = True
        self.table = branch
        self.table[self.dead] = self.dead
        self.table[0][self.table[0] < 0] = self.dead
        for state in order:
            row, onward = self.table[state], link[state]
            missing = row < 0
            row[missing] = self.table[onward][missing] + (int(popped[state]) << _STATE_BITS)
            self.rest[state] = popped[state] + self.rest[onward]
            self.stuck[state] = self.stuck[onward]

    @staticmethod
    def _depth(state: int, branches: list[tuple[int, int]]) -> int:
        depth = 0
        while state:
            state, depth = branches[state][0], depth + 1
        return depth

    def counts(self, words: Words) -> np.ndarray:
        """Pieces of each word; 1 for a word that the vocabulary can't spell."""
        mask, table = (1 << _STATE_BITS) - 1, self.table.ravel()
        lengths = words.ends - words.starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = words.starts[order], lengths[order]
        first = int(self.table[0, ord(" ")])
        states, counts = np.full(len(order), first & mask, np.int64), np.full(len(order), first >> _STATE_BITS, np.int64)
        at, active = 0, len(order)
        while active > _FEW_WORDS:
            step = table[(states[:active] << 8) + words.data[starts[:active] + at]]
            states[:active] = step & mask
            counts[:active] += step >> _STATE_BITS
            at += 1
            active = int(np.searchsorted(-lengths, -at, "left"))
        for word in range(active):
            state, count = int(states[word]), int(counts[word])
            for byte in words.data[starts[word] + at : starts[word] + lengths[word]].tobytes():
                step = int(table[(state << 8) + byte])
                state, count = step & mask, count + (step >> _STATE_BITS)
            states[word], counts[word] = state, count
        out = np.empty(len(order), np.int64)
        out[order] = np.where(self.stuck[states], 1, counts + self.rest[states])
        return out


@lru_cache(maxsize=2)
def _automaton(pieces: tuple[bytes, ...]) -> LongestMatch:
    """Built once per Python worker."""
    return LongestMatch(pieces)


def read_pieces(path: str) -> tuple[bytes, ...]:
    """The vocabulary of a rank file: a piece in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return tuple(base64.b64decode(line.split()[0]) for line in lines if line.strip())


def default_pieces(vocabulary: str | None = None) -> tuple[bytes, ...]:
    """The pieces of a rank file, by default of the byte-level vocabulary in ``$TOKENIZER_DIR``."""
    return read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_counts(docs: DataFrame, pieces: tuple[bytes, ...], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts each text's words and word pieces: the id, ``n_words`` and ``n_tokens``.

    ``pieces`` that begin a word begin with a space.  A word with a part that
    no piece spells is one unknown token.  Null, empty and blank texts have
    neither words nor tokens.  One row comes back per row, in any order, also
    for null or repeated ids.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(pieces)
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                total = np.concatenate([[0], np.cumsum(automaton.counts(words))])
                columns = [batch.column(0).slice(at, len(texts)), pa.array(words.counts), pa.array(np.diff(total[words.first]))]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "n_words", "n_tokens"])
                at += len(texts)

    source = docs.select(docs[id_column], docs[text_column].cast("string"))
    return source.mapInArrow(count, source.select(source[0].alias(id_column)).schema.add("n_words", "long").add("n_tokens", "long"))


def run_token_counts(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Word pieces of the whole corpus; ``vocabulary`` is the path of a rank file."""
    return token_counts(read_named_table(spark, tables, "documents"), default_pieces(vocabulary))
