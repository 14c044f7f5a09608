"""Approximate nearest neighbours by inner product, with a forest of sorted hash strings.

Rows are dealt into segments.  Each segment has one sorted array of long hash
strings per tree, made from random hyperplanes.  A query descends each tree to
its longest matching prefix; then all trees ascend together, one bit at a
time, until the prefixes hold enough candidates.  Candidates are scored on the
original vectors in double precision.

Hyperplanes compare directions, so a segment's vectors get one more component
that brings all of them to the same length; the nearest direction is then the
largest inner product.  Their mean is taken off first, which changes all of a
query's products alike.  How many candidates are enough depends on how the
vectors lie, so each task finds out on some of its queries.

Queries are dealt into blocks, and each pair of a segment and a block is one
task's work.  Memory depends on these two sizes only, and a hot vector or id
cannot crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.llm.blocks import groups
from tableprep.llm.vectors import matrix, usable, vector_column
from tableprep.sources.readers import read_named_table

TREES = 32
BITS = 32
SEGMENT_ROWS = 8192
QUERY_ROWS = 1024
#: Ascending stops once the trees' prefixes hold this many entries per row of the segment, repeats included.
#: Evenly spread vectors of 64 dimensions need so many for a recall of about 0.97; others get more, by this factor,
#: until the queries tried find this share of their nearest rows.
ENTRIES_PER_ROW = 0.7
MORE_ENTRIES = 1.4
RECALL, TRIED_QUERIES = 0.95, 64
#: Exceeds what a product's score can be off by, for vectors of length 1.
ROUNDING = 1e-12


class Forest:
    """Sorted hash strings of one segment's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        vectors = vectors - vectors.mean(axis=0)
        squares = (vectors**2).sum(axis=1)
        filler = np.sqrt(np.maximum(squares.max() - squares, 0))
        self._planes = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, trees * BITS))
        codes = self._codes(np.column_stack([vectors, filler]))
        self._order = np.argsort(codes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(codes, self._order, axis=1)
        self._rows = len(vectors)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string per tree and vector, as an integer whose first bit is its highest."""
        bits = (vectors @ self._planes > 0).reshape(len(vectors), -1, BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64).T

    def candidates(self, queries: np.ndarray, entries: float) -> Iterator[np.ndarray]:
        """For each query, the rows under the longest common prefixes that hold ``entries`` entries in all."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros_like(codes), np.full_like(codes, self._rows)
        ascending = np.ones(len(queries), bool)
        for prefix in range(BITS, -1, -1):
            rest = BITS - prefix
            at = codes[:, ascending] >> rest << rest
            a, b = np.empty_like(at), np.empty_like(at)
            for tree, keys in enumerate(self._sorted):
                a[tree] = np.searchsorted(keys, at[tree], "left")
                b[tree] = np.searchsorted(keys, at[tree] + (1 << rest), "left")
            low[:, ascending], high[:, ascending] = a, b
            ascending[ascending] = (b - a).sum(axis=0) < entries
            if not ascending.any():
                break
        for query in range(len(queries)):
            found = np.zeros(self._rows, bool)
            for tree, order in enumerate(self._order):
                found[order[low[tree, query] : high[tree, query]]] = True
            yield np.flatnonzero(found)


def _enough_entries(forest: Forest, rows: np.ndarray, queries: np.ndarray, k: int) -> float:
    """How many entries let queries find ``RECALL`` of their ``k`` nearest rows, tried on some of them."""
    entries = max(ENTRIES_PER_ROW * len(rows), 2 * k * TREES)
    if len(rows) <= k:
        return entries
    tried = queries[np.unique(np.linspace(0, len(queries) - 1, TRIED_QUERIES).astype(int))]
    scores = tried @ rows.T
    last = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k]
    while entries < TREES * len(rows):
        found = [min(k, (s[near] >= x).sum()) for s, x, near in zip(scores, last, forest.candidates(tried, entries), strict=True)]
        if sum(found) >= RECALL * k * len(tried):
            break
        entries *= MORE_ENTRIES
    return entries


def _search(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in groups(batches, "cell"):
            asks = cell["asks"].to_numpy()
            ids, vectors = cell["id"].to_numpy(), matrix(cell["vector"])
            queries, query_ids = vectors[asks], ids[asks]
            rows, row_ids = vectors[~asks], ids[~asks]
            if not len(queries) or not len(rows):
                continue
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            forest = Forest(rows)
            entries = _enough_entries(forest, rows, queries, k)
            repeated = len(np.unique(row_ids)) < len(row_ids)
            longest = np.sqrt((rows**2).sum(axis=1).max())
            for query, query_id, near in zip(queries, query_ids, forest.candidates(queries, entries), strict=True):
                near = near[row_ids[near] != query_id]
                scores = rows[near] @ query
                if len(near) > k and not repeated:
                    # Everything that ties with the last place stays until ids are compared.
                    margin = ROUNDING * longest * np.sqrt(query @ query)
                    near = near[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - margin]
                # A matrix product rounds equal rows differently by their position; a sum of each row does not.
                scores = (rows[near] * query).sum(axis=1)
                best = np.lexsort((row_ids[near], -scores))
                if repeated:  # an id counts once, by its best vector
                    best = best[np.sort(np.unique(row_ids[near[best]], return_index=True)[1])]
                best = best[:k]
                found.append((np.full(len(best), query_id), row_ids[near[best]], scores[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "id", "score"]
            )

    return search


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column_name: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id under its own
    column name and ``score``; ties go to the smaller id.  A query with fewer
    than ``k`` candidates gets all that the forest holds.  A query's own id is
    no candidate.  Vectors that are null, all zero or hold a null or
    non-finite component take no part, nor do rows without an id.  A query is
    compared with the vectors that have as many components as its own.  Rows
    may repeat: an id is a neighbour once, by the best of its vectors.
    """

    def parts(df: DataFrame) -> DataFrame:
        vector = vector_column(df, vector_column_name)
        rows = df.select(df[id_column].cast("bigint").alias("id"), vector.alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    rows, asked = parts(vectors), parts(queries)
    segments = max(1, -(-rows.count() // SEGMENT_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        df = df.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(asks)), F.lit(own)).alias("own"), other)
        cell = F.col("own") * blocks + F.col("other") if not asks else F.col("other") * blocks + F.col("own")
        # Vectors of each length meet only each other.
        cell = F.size("vector").cast("bigint") * (segments * blocks) + cell
        return df.select(cell.alias("cell"), F.lit(asks).alias("asks"), "id", "vector")

    cells = dealt(rows, segments, blocks, False).unionByName(dealt(asked, blocks, segments, True))
    found = (
        cells.repartition("cell").sortWithinPartitions("cell", "asks", "id")
        .mapInArrow(_search(k), "query_id bigint, id bigint, score double")
    )
    found = found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def run_nearest(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all others."""
    vectors = read_named_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
