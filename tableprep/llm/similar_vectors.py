"""Embedding near-duplicates within a label and vector length, by an epsilon grid order join.

Unit vectors of cosine ``c`` or more lie within ``epsilon = sqrt(2 - 2c)`` of
each other.  Vectors are turned onto principal axes, cut into grid cells of
width epsilon on the leading ones and sorted by label and cell.  The sorted
sequence is stored in blocks.  Two blocks are joined only if their leading
cells touch and their bounding boxes lie within epsilon; the join halves the
two intervals again and again and skips parts that are provably too far apart.
What remains is compared by cosine in double precision.

Equal vectors of a label are one entry of the sequence that knows their number,
so a vector that fills a third of the table costs no more than any other.  A
task holds two blocks, however common a label is.  It returns a count of links
per entry and a spanning forest of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.blocks import groups, linked_to_first
from tableprep.llm.vectors import matrix, usable, vector_column
from tableprep.operators.graph import component_roots
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import cut_lineage

#: The principal axes are fitted on at most so many vectors, those with the smallest hashes of their ids.
AXIS_SAMPLE_ROWS = 4096
#: Leading axes that bound distances; those that order the sequence come first.
AXES, ORDER_AXES = 12, 4
BLOCK_ROWS = 1024
LEAF_ROWS = 64
#: Covers the rounding of coordinates, so that no true link is skipped.
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def _principal_axes(sample: np.ndarray) -> np.ndarray:
    """The directions of the sample's greatest variance, greatest first, as columns."""
    _, axes = np.linalg.eigh(np.atleast_2d(np.cov(_unit(sample).T)))
    return np.ascontiguousarray(axes[:, ::-1][:, :AXES])


def _coordinates(units: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    """Places unit vectors of one length on its leading axes; a length without fitted ones takes its first components."""
    size = units.shape[1]
    at = units @ axes[size] if size in axes else units[:, :AXES]
    return np.pad(at, ((0, 0), (0, AXES - at.shape[1])))


def _locate(axes: dict[int, np.ndarray], epsilon: float):
    """Adds each vector's grid cell on the leading axes."""

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, sizes = batch.column(2), batch.column(2).value_lengths().to_numpy()
            cells = np.zeros((batch.num_rows, ORDER_AXES), np.int32)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                at = _coordinates(_unit(matrix(vectors.take(pa.array(own)))), axes)
                cells[own] = np.floor(at[:, :ORDER_AXES] / epsilon)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, *"abcd"])

    return locate


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts a sorted partition into blocks, none of which holds two labels or two leading cells."""
    part, block, held, last = TaskContext.get().partitionId() << 32, -1, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        labels, leading = batch.column(1).to_numpy(), batch.column(4).to_numpy()
        numbers = np.empty(len(labels), np.int64)
        changes = np.flatnonzero((labels[1:] != labels[:-1]) | (leading[1:] != leading[:-1])) + 1
        for a, b in zip([0, *changes], [*changes, len(labels)], strict=True):
            if (labels[a], leading[a]) != last:
                block, held, last = block + 1, 0, (labels[a], leading[a])
            at = held + np.arange(b - a)
            numbers[a:b] = part + block + at // BLOCK_ROWS
            block, held = block + int(at[-1] // BLOCK_ROWS), int(at[-1] % BLOCK_ROWS) + 1
            if held == BLOCK_ROWS:
                block, held = block + 1, 0
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(numbers)], ["id", "label", "vector", "copies", "leading", "block"])


def _boxes(axes: dict[int, np.ndarray]):
    """The bounding box of each block on the leading axes."""

    def box(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            at = _coordinates(_unit(matrix(block["vector"])), axes)
            low, high = pa.array([at.min(axis=0)]), pa.array([at.max(axis=0)])
            one = block.slice(0, 1).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays(
                [one["label"], one["leading"], one["block"], low, high], ["label", "leading", "block", "low", "high"]
            )

    return box


def _gap(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> float:
    """The squared distance between two boxes."""
    apart = np.maximum(0, np.maximum(low_a - high_b, low_b - high_a))
    return float(apart @ apart)


def _close_pairs(units: np.ndarray, at: np.ndarray, split: int, same: bool, cosine: float) -> np.ndarray:
    """Which rows before ``split`` are linked with which from it on (or all with all), as a symmetric matrix."""
    linked = np.zeros((len(units), len(units)), bool)
    reach = 2 - 2 * cosine + SLACK
    boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def box(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        if (a, b) not in boxes:
            boxes[a, b] = at[a:b].min(axis=0), at[a:b].max(axis=0)
        return boxes[a, b]

    todo = [(0, len(units), 0, len(units))] if same else [(0, split, split, len(units))]
    while todo:
        a, b, c, d = todo.pop()
        if a > c or a == b or c == d or _gap(*box(a, b), *box(c, d)) > reach:
            continue
        if max(b - a, d - c) <= LEAF_ROWS:
            linked[a:b, c:d] = units[a:b] @ units[c:d].T >= cosine
            linked[c:d, a:b] = linked[a:b, c:d].T
            continue
        halves = [(x, y) if y - x <= LEAF_ROWS else (x, (x + y) // 2, y) for x, y in ((a, b), (c, d))]
        todo += [(*x, *y) for x in zip(halves[0], halves[0][1:]) for y in zip(halves[1], halves[1][1:])]
    np.fill_diagonal(linked, False)
    return linked


def _join(axes: dict[int, np.ndarray], cosine: float):
    epsilon = (2 - 2 * cosine) ** 0.5

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, "cell"):
            blocks = cell["block"].to_numpy()
            units, ids, copies = _unit(matrix(cell["vector"])), cell["id"].to_numpy(), cell["copies"].to_numpy()
            at = _coordinates(units, axes)
            order = np.lexsort((*np.floor(at[:, ORDER_AXES - 1 :: -1] / epsilon).T, blocks))
            units, ids, copies, at = units[order], ids[order], copies[order], at[order]
            split = int(np.searchsorted(blocks, blocks[0], "right"))
            linked = _close_pairs(units, at, split, split == len(ids), cosine)
            own = np.flatnonzero(linked.any(axis=1))
            if len(own):
                first = linked_to_first(linked[np.ix_(own, own)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[own]), pa.array(linked[own] @ copies), pa.array(ids[own][first])],
                    ["id", "n", "first"],
                )

    return join


def _digests(vector: Column) -> list[Column]:
    """Two hashes that only equal vectors share."""
    return [F.xxhash64(vector).alias("x"), F.xxhash64(F.lit(1), vector).alias("y")]


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.98, id_column: str = "vec_id", vector_column_name: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Links vectors of the same label whose cosine is ``cosine`` (above 0) or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is the row's own id).

    Links with nothing: a row without id or label, and a vector that is null,
    all zero or holds a null or non-finite component.  Vectors of each length
    are linked among themselves.  An empty table gives no rows.  Ids should be unique; repeated rows are linked with each
    other, and different vectors of one id are in one component.  A row without
    an id is kept.
    """
    vector = vector_column(vectors, vector_column_name)
    named = vectors[id_column].isNotNull() & vectors[label_column].isNotNull()
    rows = vectors.select(
        vectors[id_column].cast("bigint").alias("id"), F.when(named, F.xxhash64(vectors[label_column], F.size(vector))).alias("label"), vector.alias("vector")
    )
    joined = rows.where("label is not null").where(usable(F.col("vector")))
    sample = [r["vector"] for r in joined.orderBy(F.xxhash64("id"), "id").limit(AXIS_SAMPLE_ROWS).select("vector").collect()]
    sized: dict[int, list] = {}
    for v in sample:
        sized.setdefault(len(v), []).append(v)
    axes = {size: _principal_axes(np.array(some, np.float64)) for size, some in sized.items() if len(some) > 1}
    joined = joined.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    joined = joined.select("id", "label", "vector", "copies")

    element = dict(joined.dtypes)["vector"]
    order = ["label", *"abcd"]
    located = joined.mapInArrow(_locate(axes, (2 - 2 * cosine) ** 0.5), f"id bigint, label bigint, vector {element}, copies bigint, a int, b int, c int, d int")
    blocked = cut_lineage(
        located.repartitionByRange(*order, "id").sortWithinPartitions(*order, "id")
        .mapInArrow(_cut, f"id bigint, label bigint, vector {element}, copies bigint, leading int, block bigint"),
        "grid_order",
    )
    # One row per block from each task that holds a part of it; their boxes are then united.
    boxes = blocked.mapInArrow(_boxes(axes), "label bigint, leading int, block bigint, low array<double>, high array<double>")
    sides = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(AXES)]
    boxes = cut_lineage(boxes.groupBy("label", "leading", "block").agg(*sides), "boxes")
    near = boxes.withColumn("leading", F.explode(F.array(F.col("leading") - 1, F.col("leading"), F.col("leading") + 1)))
    apart = [F.greatest(F.lit(0.0), F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}") - F.col(f"x.high{i}")) for i in range(AXES)]
    pairs = (
        boxes.alias("x").join(near.alias("y"), ["label", "leading"])
        .where((F.col("x.block") <= F.col("y.block")) & (sum(a * a for a in apart) <= 2 - 2 * cosine + SLACK))
        .select(F.col("x.block").alias("x"), F.col("y.block").alias("y"))
    )
    cells = pairs.select(F.xxhash64("x", "y").alias("cell"), F.explode(F.array_distinct(F.array("x", "y"))).alias("block"))
    links = (
        cells.join(blocked.select("block", "id", "vector", "copies"), "block")
        .repartition("cell").sortWithinPartitions("cell", "block")
        .mapInArrow(_join(axes, cosine), "id bigint, n bigint, first bigint")
    )
    links = cut_lineage(links, "vector_links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    roots = component_roots(links, "id", "first")
    entries = blocked.select("id", "label", *_digests(F.col("vector")), "copies").join(counts, "id", "left")
    entries = entries.join(roots, F.col("id") == F.col("node"), "left").select(
        "label", "x", "y", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component")
    )
    out = rows.select("id", "label", *_digests(F.col("vector"))).join(entries, ["label", "x", "y"], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def run_similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings of each label."""
    return similar_vectors(read_named_table(spark, tables, "embeddings"))
