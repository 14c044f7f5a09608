"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each permutation of the shingle hashes gives two signature values, the
smallest and the largest, so a signature of ``2 * PERMUTATIONS`` values costs
half the hashing that minima alone would.  Both are unbiased for the Jaccard
similarity.  Signatures are cut into bands; documents that agree on a band meet
in a bucket.

The stages, and what keeps each bounded:

* Documents with equal shingle sets become one node, by a grouped minimum.
* Buckets are found by counting.  Buckets with the same members are one.
* A bucket is compared in cells of a block or two of documents, so a very large
  group of near copies spreads over many tasks.  A cell counts all intersections
  with one matrix product and returns only a spanning forest of its links,
  never the pairs.
* Each block first meets itself and its bucket's first document, which joins
  most near copies.  Documents outside the bucket's largest component then meet
  all others; two inside it need no comparison, since their link adds nothing.
* Connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.blocks import groups, linked_to_first
from tableprep.llm.words import find_words, mix, shingle_hashes, text_slices
from tableprep.operators.graph import component_roots
from tableprep.operators.joins import fits_broadcast
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import cut_lineage

PERMUTATIONS = 80
#: Signature values in a band: two sets of similarity 0.8 share no band of 32 once in 300,000 times.
BAND_VALUES = 5
#: Documents in a block; a cell holds two blocks at most.
BLOCK_DOCS = 256
#: Distinct shared shingles in one matrix product, which bounds a cell's memory.
PRODUCT_COLUMNS = 8192

_FACTORS = np.random.Generator(np.random.PCG64(80)).integers(0, 2**31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _shingle_sets(texts: pa.LargeStringArray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingle_hashes(find_words(texts, lower=True), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _band_values(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per set and band, from the smallest and largest shingle under each permutation."""
    joined = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    signature = np.empty((2 * len(_FACTORS), len(sets)), np.uint64)
    permuted = np.empty_like(joined)
    for k, factor in enumerate(_FACTORS):
        np.multiply(joined, factor, out=permuted)
        signature[2 * k] = np.minimum.reduceat(permuted, first)
        signature[2 * k + 1] = np.maximum.reduceat(permuted, first)
    bands = np.empty((len(signature) // BAND_VALUES, len(sets)), np.uint64)
    for band in range(len(bands)):
        value = np.full(len(sets), band, np.uint64)
        for row in signature[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
            value = mix(value ^ row) + np.uint64(band)
        bands[band] = value
    return bands.T


def _signatures(size: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                sets = _shingle_sets(texts, size)
                lengths = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(lengths)
                digests = np.zeros((2, len(sets)), np.uint64)
                bands: list = [None] * len(sets)
                if len(filled):
                    kept = [sets[i] for i in filled]
                    first = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
                    joined = np.concatenate(kept)
                    digests[0, filled] = np.add.reduceat(joined, first)
                    digests[1, filled] = np.add.reduceat(mix(joined), first)
                    for i, row in zip(filled, _band_values(kept).view(np.int64), strict=True):
                        bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)), pa.array(lengths), pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)), pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands"],
                )
                at += len(texts)

    return sign


def _sets(size: int):
    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                sets = pa.array([s.tobytes() for s in _shingle_sets(texts, size)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), sets], ["id", "shingles"])
                at += len(texts)

    return shingle


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a cell are linked: ``100 * intersection >= percent * union``, counted exactly."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(shared.sum()), PRODUCT_COLUMNS):
        a, b = np.searchsorted(column, [low, low + PRODUCT_COLUMNS])
        part = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    union = sizes[:, None] + sizes[None, :] - both
    linked = 100 * both >= percent * union
    np.fill_diagonal(linked, False)
    return linked


def _links(percent: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, "cell"):
            ids = cell["id"].to_numpy()
            sets = [np.frombuffer(x, np.uint64) for x in cell["shingles"].to_pylist()]
            first = linked_to_first(_similar(sets, percent))
            own = np.flatnonzero(first != np.arange(len(first)))
            if len(own):
                yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[first[own]])], ["src", "dst"])

    return link


def _blocks(documents: Column) -> Column:
    return F.ceil(documents / BLOCK_DOCS).cast("int")


def _first_cells(members: DataFrame) -> DataFrame:
    """Puts each document into its block's cell, and a bucket's first document into all of them."""
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = members.select("id", "bucket", F.explode(F.when(F.col("id") == F.col("low"), every).otherwise(own)).alias("block"))
    return met.select("id", F.xxhash64("bucket", "block").alias("cell"))


def _open_cells(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs the blocks outside each bucket's largest component with all blocks of the bucket."""
    named = members.where("blocks > 1").join(roots, F.col("id") == F.col("node"), "left")
    named = named.select("id", "bucket", F.coalesce("root", "id").alias("root"))
    parts = named.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "root")).alias("largest"), F.sum("n").alias("n")).where("n > largest.n")
    outside, inside = _blocks(F.col("n") - F.col("largest.n")), _blocks(F.col("largest.n"))
    within = F.col("root") == F.col("largest.root")
    own = F.when(within, outside + F.pmod(F.xxhash64("id"), inside)).otherwise(F.pmod(F.xxhash64("id"), outside))
    others = F.sequence(F.lit(0), F.when(within, outside).otherwise(outside + inside) - 1)
    met = named.join(largest, "bucket").select("id", "bucket", own.cast("int").alias("own"), F.explode(others).alias("other"))
    return met.select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))


def near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Groups documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) and split at white space.  A text with fewer
    words than a shingle has one shingle, its whole sequence.  Returns one row
    per input row: the id, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether
    that is the row's own id, so one id of each group stays).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that share an id but not their text are judged each by its own.  A row
    without an id has no component, is linked with nothing and is kept.  Ids must fit a bigint;
    other columns are ignored.
    """
    source = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"))
    signed = cut_lineage(
        source.mapInArrow(
            _signatures(shingle_words), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
        ),
        "signatures",
    )
    named = signed.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = named.groupBy("set_a", "set_b", "n_shingles").agg(F.min(F.struct("id", "bands")).alias("first"))
    classes = cut_lineage(classes.select("set_a", "set_b", "n_shingles", "first.*"), "classes")

    banded = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.max("id").alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
        )
        .where("low != high")
        .groupBy("n", "low", "high", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "low", _blocks(F.col("n")).alias("blocks"))
    )
    members = cut_lineage(banded.join(buckets, "bucket").select("bucket", "low", "blocks", "id"), "buckets")

    def compare(cells: DataFrame, documents: DataFrame) -> DataFrame:
        wanted = documents.select("id").distinct()
        wanted = F.broadcast(wanted) if fits_broadcast(wanted) else wanted
        sets = source.join(wanted, "id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles binary")
        return (
            cells.join(sets, "id").select("cell", "id", "shingles")
            .repartition("cell").sortWithinPartitions("cell", "id")
            .mapInArrow(_links(percent), "src bigint, dst bigint")
        )

    roots = component_roots(compare(_first_cells(members), members))
    if not members.where("blocks > 1").isEmpty():
        cells = cut_lineage(_open_cells(members, roots), "open_cells")
        if not cells.isEmpty():
            roots = component_roots(roots.select(F.col("node").alias("src"), F.col("root").alias("dst")).unionByName(compare(cells, cells)))
    # Only one document of each class is in the graph, so a class of any size adds no links.
    nodes = classes.select("set_a", "set_b", F.col("id").alias("first"))
    found = nodes.join(roots, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("root", "first").alias("component")
    )
    out = signed.join(found, ["set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return out.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def run_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups the corpus's near copies by four-word shingles."""
    return near_copies(read_named_table(spark, tables, "documents"), shingle_words=4)
