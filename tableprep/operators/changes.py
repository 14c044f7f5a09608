"""Compares two tables row by row, as sets with repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import col


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The distinct rows that two tables don't hold equally often, with ``old_rows`` and ``new_rows``.

    Rows are equal if all columns are, NULL with NULL.  ``new`` has the columns
    of ``old`` in any order.  Both tables are counted in one aggregation, which
    adds up repeats before the shuffle; no rows are joined.
    """
    sides = [df.select(*[col(c) for c in old.columns], F.lit(is_new).alias("__new")) for df, is_new in ((old, False), (new, True))]
    counts = sides[0].unionByName(sides[1]).groupBy(*[col(c) for c in old.columns])
    return counts.agg(F.count_if(~F.col("__new")).alias("old_rows"), F.count_if(F.col("__new")).alias("new_rows")).where("old_rows <> new_rows")
