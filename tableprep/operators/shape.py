"""Projections, filters, sorts and partitioning.

Each function takes and returns a DataFrame, so jobs chain them with
``df.transform``.  Names are taken literally: dots and spaces in a header are
part of the name, not struct access.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tableprep.functions.columns import any_null, col


def select_as(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the listed columns, in mapping order, under new names."""
    return df.select(*[col(old).alias(new) for old, new in mapping.items()])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove columns by name; repeated or unknown names are ignored."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place in one projection; unknown names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name (database catalogues report upper case)."""
    return df.toDF(*[c.lower() for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast columns in place; text that does not convert becomes NULL."""
    return df.withColumns({name: col(name).try_cast(t) for name, t in types.items()})


def to_records(df: DataFrame, schema: StructType, mapping: Mapping[str, str]) -> DataFrame:
    """Map a wide table onto a declared record type, field by field.

    ``mapping`` names the source column of each field of ``schema``; fields
    come out in schema order, converted to the declared type where needed.
    """
    source_types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for field in schema.fields:
        source = mapping[field.name]
        c = col(source)
        if source_types.get(source) != field.dataType:
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return df.select(*out)


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the listed columns."""
    return df.where(~any_null(subset))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly; NULL never matches."""
    return df.where(col(column) == F.lit(value))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column contains the literal text; NULL never matches."""
    return df.where(col(column).contains(F.lit(text)))


def anomaly_rows(
    df: DataFrame,
    condition: Column,
    columns: Sequence[str],
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Rows complete in ``required`` (default: all columns) meeting a condition.

    Repeated rows stay repeated; only ``columns`` are returned.
    """
    required = list(df.columns) if required is None else list(required)
    return df.where(~any_null(required) & condition).select(*[col(c) for c in columns])


def sort_rows(df: DataFrame, columns: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Global ascending sort, NULLs first.

    With ``partitions``, rows are range-partitioned into that many
    partitions and sorted inside each, so partition ``i`` holds only values
    no greater than partition ``i + 1``: one exchange, and a writer emits one
    contiguous range per file.
    """
    order = [col(c) if isinstance(c, str) else c for c in columns]
    if partitions is None:
        return df.orderBy(*order)
    return df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def top_rows(df: DataFrame, n: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    Each partition keeps only its own best ``n`` rows before the merge, so
    the work is a scan plus a merge of ``n`` rows per partition.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A preview of ``n`` rows; with ``order_by`` the first ``n`` in that order, repeatably."""
    if order_by is None:
        return df.limit(n)
    return df.orderBy(*order_by).limit(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin redistribution into ``n`` partitions; rows are unchanged."""
    return df.repartition(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition_id``, ``rows``."""
    return (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def tag_problems(df: DataFrame, checks: Sequence[tuple[Column, str]], reason_name: str = "reason") -> DataFrame:
    """Add the reason of the first failing check, NULL for a good row."""
    reason = None
    for failed, label in checks:
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    return df.withColumn(reason_name, reason if reason is not None else F.lit(None).cast("string"))
