"""Mixes sources to target weights by entropy balancing.

Each source should give a set number of words.  Among all document rates that
do, entropy balancing takes those closest to one copy each: a document's rate
is its share of the limit, tilted exponentially by its size.  The tilt of a
source is the solution of a convex dual, found by Newton steps.  Every step is
one aggregation over a table of distinct sizes, so its cost doesn't depend on
the texts.  Rates are then rounded into whole copies, from the largest
document to the smallest, so that what is lost on one is made up on the next.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.blocks import groups
from tableprep.llm.words import find_words, text_slices
from tableprep.operators.joins import number_rows
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import RoundTables, cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Copies of a document, and words of a source for each of its own, at most.
MOST_COPIES = 2
#: Documents whose rates are rounded together.
BLOCK_DOCS = 8192
TOLERANCE, MOST_STEPS = 1e-6, 60


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [find_words(texts).counts for texts in text_slices(batch.column(2))]
        sizes = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["id", "source", "size"])


def source_targets(sources: DataFrame, total: float, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``target`` to sources with a ``number`` from 0 and ``source_size``.

    Weights repeat over the numbers.  A source gets ``most`` times its size at
    most; the excess goes to the others by weight until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = cut_lineage(sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size")), "sources")
    level = 0.0  # words for each unit of weight
    while True:
        full = F.col("weight") * level >= F.col("limit")
        taken, left = sources.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (total - (taken or 0.0)) / left if left else float("inf")
        if raised <= level * (1 + 1e-12) or not left:
            break
        level = raised
    return sources.withColumn("target", F.when(F.col("weight") * level >= F.col("limit"), F.col("limit")).otherwise(F.col("weight") * level))


def _tilts(sizes: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """The tilt of each source whose target lies below its limit: ``number``, ``tilt``, ``scale``."""
    free = F.col("target") < F.col("limit") * (1 - 1e-9)
    scale = (F.sum(F.col("n") * F.col("size") * F.col("size")) / F.sum(F.col("n") * F.col("size"))).alias("scale")
    scales = sizes.where("size > 0").groupBy("number").agg(scale)
    rounds = RoundTables(sizes.sparkSession, "tilts")
    nothing = F.lit(None).cast("double")
    state = rounds.cut(
        sources.where(free).join(scales, "number").select(
            "number", "target", "scale", F.lit(0.0).alias("tilt"), nothing.alias("low"), nothing.alias("high"), F.lit(1.0).alias("miss")
        )
    )
    for _ in range(MOST_STEPS):
        share = 1 / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
        words = most * F.col("n") * F.col("size")
        sums = sizes.where("size > 0").join(state.select("number", "tilt", "scale"), "number").groupBy("number").agg(
            F.sum(words * share).alias("words"), F.sum(words * share * (1 - share) * F.col("size") / F.col("scale")).alias("slope")
        )
        over = F.col("words") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over >= 0, F.col("tilt")).otherwise(F.col("high"))
        reach = 2 * (1 + F.abs("tilt"))
        step = F.greatest(-reach, F.least(reach, over / F.greatest("slope", F.lit(1e-300))))
        newton = F.col("tilt") - step
        outside = F.coalesce(newton <= low, F.lit(False)) | F.coalesce(newton >= high, F.lit(False))
        close = F.abs(over) <= TOLERANCE * F.col("target")
        tilt = F.when(close, F.col("tilt")).when(outside, (low + high) / 2).otherwise(newton)
        state = rounds.cut(
            state.join(sums, "number").select(
                "number", "target", "scale", tilt.alias("tilt"), low.alias("low"), high.alias("high"), (F.abs(over) / F.col("target")).alias("miss")
            )
        )
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= TOLERANCE:
            break
    # Sums differ in their last digits from run to run; the tilts shouldn't.
    return state.select("number", F.round("tilt", 6).alias("tilt"), F.round("scale", 6).alias("scale"))


def whole_copies(sizes: Sequence[int], rates: Sequence[float], most: int) -> list[int]:
    """Rounds rates to copies, the largest document first, so that the words taken stay close to the words wanted.

    What is still missing or too much at the end, as among a handful of
    documents, is made up by a copy more or less where that helps.
    """
    missing, copies = 0.0, []
    for size, rate in zip(sizes, rates, strict=True):
        missing += rate * size
        low = int(rate)
        copies.append(low + (rate > low and missing >= (low + 0.5) * size) if size else 1)
        missing -= copies[-1] * size
    for at, size in enumerate(sizes):
        change = 1 if missing > 0 else -1
        if size and abs(missing) > size / 2 and 0 <= copies[at] + change <= most:
            copies[at] += change
            missing -= change * size
    return copies


def _rounded(most: int):
    def rounded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            copies = whole_copies(block["size"].to_pylist(), block["rate"].to_pylist(), most)
            names = ["id", "size", "source_size", "target"]
            yield pa.RecordBatch.from_arrays([*(block[n].combine_chunks() for n in names), pa.array(copies, pa.int32())], [*names, "copies"])

    return rounded


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
    id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in the order of their code points, null last, get the weights in
    turn, and together ``share`` times the words of all documents.  Returns
    the id, ``size`` (words of the text), ``source_size``, ``target`` (words
    wanted of the source) and ``copies``, from 0 to ``most``, for each row.
    Texts without words are taken once.  The result is the same on every run;
    rows that agree in id and text are told apart by nothing, so which of them
    is taken more often is open.
    """
    texts = docs.select(
        docs[id_column].cast("bigint").alias("id"), docs[source_column].cast("string").alias("source"), docs[text_column].cast("string").alias("text")
    )
    sized = cut_lineage(texts.mapInArrow(_sizes, "id bigint, source string, size bigint"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    numbered = number_rows(totals, "number", 0, [F.col("source").asc_nulls_last()])
    total = sized.agg(F.sum("size")).first()[0] or 0
    sources = cut_lineage(source_targets(numbered, share * total, weights, most), "targets")

    own = sources.select(F.col("source").alias("own"), "number")
    counts = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.join(own, F.col("source").eqNullSafe(F.col("own"))).select("number", "size", "n"), "size_counts")
    known = sources.join(_tilts(counts, sources, most), "number", "left").withColumnRenamed("source", "own")

    rate = most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("documents") / BLOCK_DOCS))
    rated = sized.join(known, F.col("source").eqNullSafe(F.col("own"))).select(
        "id", "size", "source_size", "target", F.coalesce(rate, F.lit(float(most))).alias("rate"), F.xxhash64("number", part).alias("block")
    )
    order = ["block", F.desc("size"), F.xxhash64("id"), "id"]
    mixed = rated.repartition("block").sortWithinPartitions(*order).mapInArrow(
        _rounded(most), "id bigint, size bigint, source_size bigint, target double, copies int"
    )
    return mixed.withColumnRenamed("id", id_column)


def run_mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that the mix takes of each document of the corpus."""
    mixed = mix_sources(read_named_table(spark, tables, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
