"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; a text's end also ends its last word.  Working on
whole Arrow buffers keeps per-text Python work out of the hot loops.  All
hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
#: Texts are worked on in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.Generator(np.random.PCG64(20231)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


@dataclass
class Words:
    """The words of some texts: where each lies, and each text's first word."""

    data: np.ndarray  # bytes of all texts, A-Z lower-cased if asked for
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word; one more entry than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.LargeStringArray]:
    """Cuts a text column into runs of rows of about ``slice_bytes``; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield column.slice(at, to - at)
        at = to


def find_words(texts: pa.LargeStringArray, lower: bool = False, terms: bool = False) -> Words:
    """Finds the words of each text; null texts have none.

    With ``terms``, ASCII punctuation also ends a word and belongs to none.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.zeros(size + 1, bool)
    inside[:size] = (_IS_TERM if terms else _IS_WORD)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[offsets < size]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    stops = ~inside
    stops[borders] = True
    # A word ends at the first space or text border after its start.
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")] if len(starts) else starts
    return Words(_LOWER[data] if lower else data, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        made = []
        for base in (_BASE, _INVERSE):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = (made[0], made[1])
    return _powers


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word's bytes, from running sums of a polynomial over all bytes."""
    n = len(words.data)
    up, down = _powers_to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[words.data] * up[:n], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, repeats included, and each text's first shingle.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, counts = word_hashes(words), words.counts
    numbers = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(numbers)])
    text = np.repeat(np.arange(len(counts)), numbers)
    at = words.first[text] + np.arange(first[-1]) - first[text]
    to = words.first[text + 1]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = mix(out + np.where(at + k < to, padded[at + k], np.uint64(k))) + np.uint64(k + 1)
    return out, first
