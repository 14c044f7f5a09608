"""Finds texts that one typing error turns into each other, among any number of distinct texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import col
from tableprep.operators.joins import lookup

#: One error changes at most two pairs of neighbouring letters, so of any three one is in both texts.
_RAREST = 3


def letter_pairs(text: Column) -> Column:
    """Each pair of neighbouring characters, the borders included.

    Texts of one character or none are all one error apart, so they get a pair in common.
    """
    padded = F.concat(F.lit("\x02"), text, F.lit("\x03"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) + 1), lambda i: F.substring(padded, i, F.lit(2)))
    return F.when(F.length(text) > 1, pairs).otherwise(F.array_append(pairs, "short"))


def one_error_apart(texts: DataFrame, column: str) -> DataFrame:
    """``a`` and ``b``: each pair of distinct texts of which one is the other with one character inserted, deleted or replaced.

    A text is known by its three rarest letter pairs.  Two texts that are one
    error apart share one of these, so only texts with a rare pair in common
    meet, and no common pair gathers many of them in one task.  What meets is
    confirmed by its edit distance.  NULLs are left out.
    """
    distinct = texts.select(col(column).alias("text")).where("text IS NOT NULL").distinct()
    paired = distinct.select("text", F.explode(letter_pairs(F.col("text"))).alias("pair")).groupBy("text", "pair").agg(F.count(F.lit(1)).alias("times"))
    # A pair that a text holds again is another pair.
    paired = paired.select("text", F.expr("explode(transform(sequence(1, times), i -> concat(pair, i)))").alias("pair"))
    counts = paired.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("text").orderBy("n", "pair"))
    rare = lookup(paired, F.col("pair"), counts, "pair", ["n"]).withColumn("rank", rank)
    rare = rare.where(F.col("rank") <= _RAREST).select("text", "pair")
    met = rare.select(F.col("text").alias("a"), "pair").join(rare.select(F.col("text").alias("b"), "pair"), "pair")
    return met.where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
