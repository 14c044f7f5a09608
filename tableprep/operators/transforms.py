"""Table-level column transforms: each adds or replaces one column of a DataFrame.

These wrap the expressions of ``tableprep.functions`` for use with
``df.transform``; every one is a single projection, so chains of them collapse
into one stage of generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import any_null, col, concat_key, parse_date, plain_double, prefix, split_tokens
from tableprep.functions.columns import band as band_expression
from tableprep.functions.columns import recode_below as recode_expression


def derive_key(df: DataFrame, name: str, columns: Sequence[str], sep: str = "_", suffix: str = "") -> DataFrame:
    """Add a natural key joining ``columns`` with ``sep`` plus ``suffix``; NULL if any part is NULL."""
    parts: list[str | Column] = []
    for i, c in enumerate(columns):
        if i:
            parts.append(sep)
        parts.append(col(c))
    if suffix:
        parts.append(suffix)
    return df.withColumn(name, concat_key(*parts))


def replace_text(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    """Replace every occurrence of ``old`` by ``new`` in a text column; NULL stays NULL."""
    return df.withColumn(column, F.replace(col(column), F.lit(old), F.lit(new)))


def prefix_key(df: DataFrame, column: str, length: int, name: str) -> DataFrame:
    """Add the first ``length`` characters of a column; NULL when shorter or NULL."""
    return df.withColumn(name, prefix(column, length))


def split_column(df: DataFrame, column: str, separator: str = " ", name: str | None = None) -> DataFrame:
    """Split text into an array on each occurrence of a literal separator."""
    return df.withColumn(name or column, split_tokens(column, separator))


def recode_below(df: DataFrame, column: str, threshold: int, label: str) -> DataFrame:
    """In an array column, replace whole numbers below ``threshold`` by ``label``."""
    return df.withColumn(column, recode_expression(column, threshold, label))


def array_to_columns(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Spread the first elements of an array into columns, one row per input row.

    Missing elements give NULL; extra elements are ignored.
    """
    return df.withColumns({name: F.get(col(column), i) for i, name in enumerate(names)})


def band(
    df: DataFrame,
    column: str,
    bounds: Sequence[float],
    labels: Sequence[str],
    name: str,
    invalid: str = "ERR",
    complete: Sequence[str] | None = None,
) -> DataFrame:
    """Add a band label by inclusive upper bounds; ``invalid`` where a required column is NULL.

    ``complete`` lists the columns that must all be present (default: every
    column of the table).
    """
    required = list(df.columns) if complete is None else list(complete)
    return df.withColumn(name, band_expression(column, bounds, labels, invalid=any_null(required), invalid_label=invalid))


def multiply_columns(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Add the double product of two plain-number text columns; NULL when either is not a number."""
    return df.withColumn(name, plain_double(left) * plain_double(right))


def parse_dates(df: DataFrame, column: str, pattern: str, name: str) -> DataFrame:
    """Add the calendar date of a text column in ``pattern``; NULL when it does not fit exactly."""
    return df.withColumn(name, parse_date(column, pattern))
