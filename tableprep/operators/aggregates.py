"""Aggregations.

All of them are ``groupBy().agg()`` or ``agg()`` calls over algebraic
functions (sum, count, min, max, sketches), so Spark combines partial results
inside each task before the exchange: a key that holds a third of the rows
sends one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions.columns import any_null, col


def as_double(c: Column) -> Column:
    return c.cast("double")


def group_sum(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key tuple; NULL values are skipped."""
    total = F.sum(col(value))
    return df.groupBy(*[col(k) for k in keys]).agg(total.alias(name) if name else total)


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is NULL or zero."""
    return F.when(whole != F.lit(0), F.lit(100.0) * as_double(part) / as_double(whole))


def share_pivot(
    df: DataFrame,
    keys: Sequence[str | Column],
    bucket: Column,
    value: Column,
    buckets: Sequence[tuple[str, object]],
) -> DataFrame:
    """One row per key, one column per bucket: the bucket's percentage of the key total.

    ``buckets`` lists ``(column name, bucket value)`` pairs.  Each cell is
    ``100 * sum(value in bucket) / sum(value)``: a bucket without values is 0,
    and a NULL or zero total makes every cell NULL.  Rows in no listed bucket
    count toward the total only.

    The values are summed once per (key, bucket) -- one exact sum per input
    row, combined inside tasks before the shuffle -- and the small per-bucket
    result is then pivoted, instead of evaluating every bucket's conditional
    sum on every input row.
    """
    key_cols = [col(k) if isinstance(k, str) else k for k in keys]
    per_bucket = df.groupBy(*key_cols, bucket.alias("__bucket")).agg(F.sum(value).alias("__sum"))
    key_names = per_bucket.columns[: len(key_cols)]
    sums = [
        F.sum(F.when(F.col("__bucket") == F.lit(b), F.col("__sum")).otherwise(F.lit(0))).alias(f"__b{i}")
        for i, (_, b) in enumerate(buckets)
    ]
    agg = per_bucket.groupBy(*[col(k) for k in key_names]).agg(F.sum("__sum").alias("__total"), *sums)
    return agg.select(
        *[col(k) for k in key_names],
        *[percent(F.col(f"__b{i}"), F.col("__total")).alias(label) for i, (label, _) in enumerate(buckets)],
    )


def count_share_pivot(
    df: DataFrame,
    keys: Sequence[str | Column],
    bucket: Column,
    buckets: Sequence[tuple[str, object]],
) -> DataFrame:
    """Percentage of each key's rows that fall in each bucket (0 when none)."""
    key_cols = [col(k) if isinstance(k, str) else k for k in keys]
    counts = [F.count_if(bucket == F.lit(b)).alias(f"__b{i}") for i, (_, b) in enumerate(buckets)]
    agg = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__total"), *counts)
    key_names = agg.columns[: len(key_cols)]
    return agg.select(
        *[col(k) for k in key_names],
        *[percent(F.col(f"__b{i}"), F.col("__total")).alias(label) for i, (label, _) in enumerate(buckets)],
    )


def column_totals(df: DataFrame, columns: Mapping[str, Column] | Sequence[str]) -> DataFrame:
    """One row of per-column sums (SQL semantics: NULLs skipped, empty gives NULL)."""
    items = columns.items() if isinstance(columns, Mapping) else [(c, col(c)) for c in columns]
    return df.agg(*[F.sum(c).alias(name) for name, c in items])


def stats_columns(value: Column, name: str) -> list[Column]:
    """Max, min and mean of a column as doubles, skipping NULLs; NULL over no values."""
    return [
        as_double(F.max(value)).alias(f"max_{name}"),
        as_double(F.min(value)).alias(f"min_{name}"),
        F.when(F.count(value) > 0, as_double(F.sum(value)) / F.count(value)).alias(f"mean_{name}"),
    ]


def column_stats(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Global max, min and mean of one column, skipping NULLs, in one pass."""
    return df.agg(*stats_columns(value, name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; NULLs equal each other."""
    return df.distinct()


def null_row_count(df: DataFrame, columns: Sequence[str] | None = None, name: str = "incomplete_rows") -> DataFrame:
    """One row: the number of rows with a NULL in any of ``columns``."""
    columns = list(df.columns) if columns is None else list(columns)
    return df.agg(F.count_if(any_null(columns)).alias(name))


def load_counts(matched: DataFrame, new: DataFrame) -> DataFrame:
    """One row with the sizes of a load's matched and new row sets.

    Both counts come from one job: the two row sets are tagged, unioned and
    counted together.
    """
    a = matched.select(F.lit(1).alias("__m"), F.lit(0).alias("__n"))
    b = new.select(F.lit(0).alias("__m"), F.lit(1).alias("__n"))
    return a.unionByName(b).agg(
        F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("new_rows"),
    )


def null_audit(table_name: str, df: DataFrame) -> DataFrame:
    """Per column of a table: rows, NULLs and rows incomplete in any column.

    One scan of the table computes every count; the one-row result is then
    turned into one row per column.
    """
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows"), F.count_if(any_null(columns)).alias("__incomplete")]
    aggs += [F.count_if(col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(columns)])
    )
    return wide.select(
        F.lit(table_name).alias("table_name"),
        per_column.alias("__c"),
        F.col("__rows").alias("rows"),
        F.col("__incomplete").alias("incomplete_rows"),
    ).select(
        "table_name",
        F.col("__c.column_name").alias("column_name"),
        "rows",
        F.col("__c.nulls").alias("nulls"),
        "incomplete_rows",
    )


_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def normalised_text(column: str | Column) -> Column:
    """Text with outer white space removed, inner runs of white space made one space, lower-cased."""
    trimmed = F.regexp_replace(col(column), f"^{_SPACE}+|{_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{_SPACE}+", " "))


def spelling_variants(df: DataFrame, column: str, name: str = "normalised") -> DataFrame:
    """Labels written more than one way: per normalised text, the raw variants and rows.

    Only keys with at least two distinct raw spellings are returned.  The
    distinct count is planned as a partial aggregation per (key, spelling)
    followed by a count per key, so a hot label stays spread over tasks.
    """
    return (
        df.where(col(column).isNotNull())
        .groupBy(normalised_text(column).alias(name))
        .agg(F.count_distinct(col(column)).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("variants") > 1)
    )
