"""Writers.

File sinks refuse to overwrite a folder that holds any file the DataFrame
reads, since that would delete the input before it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def ensure_not_input(df: DataFrame, path: str) -> None:
    """Raise when ``path`` is, or contains, a file that ``df`` reads.

    Spark lists the files of both, so relative paths, escaped characters and
    different spellings of a file system compare as the same file.
    """
    files = df.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        there = files.load(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    if set(there) & set(df.inputFiles()):
        raise ValueError(f"refusing to write over an input of the job: {path}")


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write CSV parts to a folder; NULL is an empty unquoted field.

    Fields holding the delimiter, a quote or a line break are quoted, and
    quotes inside are doubled.  White space around values is kept.
    """
    if mode == "overwrite":
        ensure_not_input(df, path)
    (
        df.write.mode(mode)
        .options(header=header, quote='"', escape='"', emptyValue='""')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a Parquet table folder, optionally partitioned by columns."""
    if mode == "overwrite":
        ensure_not_input(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    create_table_column_types: str | None = None,
) -> None:
    """Append rows to a database table, creating it when absent.

    A table whose key is assigned by the database (an identity column) must be
    created by the caller first; Spark then inserts the other columns.
    """
    writer = df.write.mode("append")
    if create_table_column_types:
        writer = writer.option("createTableColumnTypes", create_table_column_types)
    writer.jdbc(url, table, properties=properties or {})


def write_jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table, schema included."""
    df.write.mode("overwrite").option("truncate", False).jdbc(url, table, properties=properties or {})


def merge_sql(table: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard SQL ``MERGE`` of a staging table into a target table by key.

    Matched rows take the staged values; unmatched staged rows are inserted.
    Identifiers are double-quoted so their case is kept.
    """

    def q(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{q(c)} = s.{q(c)}" for c in values)
    insert_cols = ", ".join(q(c) for c in columns)
    insert_vals = ", ".join(f"s.{q(c)}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {update}" if values else ""
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on}{matched} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    )


def merge_into_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    execute,
    staging_table: str | None = None,
    properties: dict | None = None,
) -> str:
    """Upsert a DataFrame into a database table by key, in one database statement.

    Rows are written in parallel to a staging table (replaced each time), then
    ``execute(sql)`` -- a callable the caller supplies, holding its own database
    connection -- runs one ``MERGE``, so the target changes in a single
    transaction and keeps its database-assigned ids.  Returns the statement.
    The batch must hold each key at most once (see
    ``tableprep.operators.joins.split_upsert_batch``).
    """
    staging = staging_table or f"{table}_staging"
    write_jdbc_overwrite(df, url, staging, properties)
    statement = merge_sql(table, staging, keys, df.columns)
    execute(statement)
    return statement
