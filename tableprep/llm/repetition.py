"""Finds stretches of a text that repeat themselves, as in a page that prints one passage over and over.

A suffix automaton holds every sequence of words that a text contains.  Each of
its states knows where it last ended, and a link-cut tree keeps states with the
same last end on common paths.  When a word is appended, the path from its state
to the root takes the new end; each piece of an old path met on the way says
which sequence ended here and also ``d`` words earlier.  If that sequence is
longer than ``d``, the text repeats with period ``d``, and the sequence's length
tells how far back.  A repetition that the next word doesn't go on with is a run.

Words that occur in a stretch less often than a run repeats can't lie in one,
so texts are first cut at these.  Little of a normal text is left after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.llm.words import Words, find_words, mix, text_slices, word_hashes

#: A run has at least so many words and repeats its period so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_automaton(words: Sequence) -> tuple[list[int], list[int], list[int]]:
    """Each state's suffix link (-1 for the first) and longest length, and the state of each prefix."""
    steps: list[dict] = [{}]
    links, lengths, prefixes, last = [-1], [0], [], 0
    for word in words:
        state = len(steps)
        steps.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if lengths[target] > lengths[at] + 1:
                # The shorter sequences of the target get a state of their own.
                shorter = len(steps)
                steps.append(dict(steps[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = shorter
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = shorter
                    at = links[at]
                target = shorter
            links[state] = target
        prefixes.append(state)
        last = state
    return links, lengths, prefixes


class LastEnds:
    """A link-cut tree over the automaton's links; the states of a path share the place where they last ended.

    Every path is a splay tree in order of depth, and its root holds the place.
    """

    def __init__(self, links: list[int]):
        self._up = list(links)
        self._above = [-1] * len(links)
        self._below = [-1] * len(links)
        self._end = [-1] * len(links)

    def _in_path(self, state: int, parent: int) -> bool:
        return parent >= 0 and (self._above[parent] == state or self._below[parent] == state)

    def _rotate(self, state: int, parent: int) -> None:
        up, above, below = self._up, self._above, self._below
        further = up[parent]
        if above[parent] == state:
            moved = above[parent] = below[state]
            below[state] = parent
        else:
            moved = below[parent] = above[state]
            above[state] = parent
        if moved >= 0:
            up[moved] = parent
        if further >= 0:
            if above[further] == parent:
                above[further] = state
            elif below[further] == parent:
                below[further] = state
        up[parent], up[state] = state, further
        self._end[state] = self._end[parent]

    def _splay(self, state: int) -> None:
        up, above = self._up, self._above
        while self._in_path(state, parent := up[state]):
            further = up[parent]
            if self._in_path(parent, further):
                if (above[further] == parent) == (above[parent] == state):
                    self._rotate(parent, further)
                else:
                    self._rotate(state, parent)
                    parent = further
            self._rotate(state, parent)

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Gives the path from ``state`` to the root a new end; returns each old path's deepest state on it and its end."""
        met, joined, at = [], -1, state
        while at >= 0:
            self._splay(at)
            met.append((at, self._end[at]))
            if self._below[at] >= 0:
                self._end[self._below[at]] = self._end[at]
            self._below[at] = joined
            joined, at = at, self._up[at]
        self._splay(state)
        self._end[state] = end
        return met


def find_runs(words: Sequence, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, by start and then period.

    A run is a stretch with smallest period ``period`` and at least
    ``least_times`` (2 or more) periods and ``least_words`` words, which no
    neighbouring word extends.
    """
    links, lengths, prefixes = suffix_automaton(words)
    ends, found = LastEnds(links), []
    for at, state in enumerate(prefixes):
        for deepest, end in ends.access(state, at):
            period = at - end
            length = lengths[deepest] + period
            if end >= 0 and length >= max(least_words, least_times * period):
                if at + 1 == len(words) or words[at + 1] != words[at + 1 - period]:
                    found.append((at + 1 - length, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: Words, least_words: int, least_times: int) -> Iterator[np.ndarray]:
    """The words that may lie in runs, as stretches of neighbours in one text."""
    hashes, at = word_hashes(words), np.arange(len(words.starts))
    part = np.repeat(np.arange(len(words.counts)), words.counts)
    while len(at):
        _, which, counts = np.unique(hashes[at] ^ mix(part.astype(np.uint64)), return_inverse=True, return_counts=True)
        kept = counts[which] >= least_times
        at, before = at[kept], part[kept]
        part = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(before) > 0)]))[: len(at)]
        long = np.bincount(part, minlength=1)[part] >= least_words
        at, part = at[long], part[long]
        if kept.all() and long.all():
            yield from np.split(at, np.flatnonzero(np.diff(part)) + 1)
            return


def _runs_of_texts(words: Words, least_words: int, least_times: int) -> dict[int, list[tuple[int, int, int]]]:
    found: dict[int, list[tuple[int, int, int]]] = {}
    for stretch in _stretches(words, least_words, least_times):
        spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts[stretch], words.ends[stretch], strict=True)]
        text = int(np.searchsorted(words.first, stretch[0], "right")) - 1
        first = int(stretch[0] - words.first[text])
        runs = [(first + start, length, period) for start, length, period in find_runs(spelled, least_words, least_times)]
        if runs:
            found.setdefault(text, []).extend(runs)
    return found


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words that no run repeats, with one space between them."""
    words = text.split()
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    return b" ".join([word for word, times in zip(words, np.cumsum(repeated)[:-1], strict=True) if not times] if runs else words)


def repeated_runs(
    docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Finds each text's runs of repeated words and the text without the repeats.

    Returns one row per row: the id, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start and then period) and ``collapsed``: the words
    with one space between them, less those that a run holds after its first
    period.  Words lie between spaces, tabs and line breaks and are compared
    exactly.  Null, empty and blank texts have no runs and an empty
    ``collapsed``; an empty table gives no rows.  Null and repeated ids stay.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                runs = _runs_of_texts(find_words(texts), least_words, least_times)
                lists = [[{"start": s, "length": n, "period": p} for s, n, p in runs.get(i, ())] for i in range(len(texts))]
                whole = texts.cast(pa.large_binary()).to_pylist()
                collapsed = [_collapsed(text or b"", runs.get(i, [])) for i, text in enumerate(whole)]
                columns = [batch.column(0).slice(at, len(texts)), pa.array(lists, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "runs", "collapsed"])
                at += len(texts)

    source = docs.select(docs[id_column].alias(id_column), docs[text_column].cast("string").alias("__text"))
    added = StructType.fromDDL("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return source.mapInArrow(find, StructType([source.schema[0], *added]))


def _numbers(run: Column, *fields: str) -> Column:
    return F.concat_ws(",", *[run[field].cast("string") for field in fields])


def run_summary(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per text of ``repeated_runs``: its number of runs, the longest one, and checksums of the runs and of what is left.

    ``exponent_milli`` is the number of periods in the longest run, in
    thousandths.  Of equally long runs the first counts, then the one with the
    smaller period.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    longest = found.withColumn("longest", F.array_max(ranked))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(_numbers(r, "start", "length", "period"), F.lit("\n"))), "")
    length, period = F.col("longest.length"), -F.col("longest.period")
    return longest.select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
