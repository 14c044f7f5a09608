"""Streams Arrow batches of a sorted partition as whole groups of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cuts batches at each change of ``key``; a group may run over several batches.

    The rows must arrive with equal keys next to each other, as
    ``sortWithinPartitions`` leaves them.  Only one group is held at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for at, to in zip(cuts[:-1], cuts[1:], strict=True):
            if held and keys[at] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(at, to - at))
            last = keys[at]
    if held:
        yield pa.Table.from_batches(held)


def linked_to_first(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, each row's first row that it reaches over any number of links."""
    n = len(linked)
    label = np.arange(n)
    while True:
        nearest = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1, initial=n))
        nearest = nearest[nearest]
        if np.array_equal(nearest, label):
            return label
        label = nearest
