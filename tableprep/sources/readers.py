"""Readers: every source returns a DataFrame whose plan Spark can prune.

The text readers take an optional ``schema``.  Declaring it skips the extra
pass over the data that inference costs, which matters on large inputs; with
no schema Spark infers one, as the original exports were read.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.functions.columns import col

_POSITIONAL = re.compile(r"^_c(\d+)$")


def table_path(base: str, name: str) -> str:
    """Location of a named table in a folder of one Parquet file per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_named_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_table(spark: SparkSession, path: str, format: str, schema: StructType | None = None, **options) -> DataFrame:
    """Scan by format name; Spark reads any format it knows or raises."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def name_blank_headers(df: DataFrame, prefix: str = "c") -> DataFrame:
    """Rename Spark's ``_c<position>`` names of blank headers to ``<prefix><position>``."""
    mapping = {}
    for i, name in enumerate(df.columns):
        m = _POSITIONAL.match(name)
        if m and int(m.group(1)) == i:
            mapping[name] = f"{prefix}{i}"
    return df.withColumnsRenamed(mapping) if mapping else df


def _header_name(name: str, position: int, empty_mark: str) -> str:
    """Spark's name for a blank header cell, which the empty-field mark may have filled."""
    if name == empty_mark or (name.startswith(empty_mark) and name[len(empty_mark):] == str(position)):
        return f"_c{position}"
    return name


def plain_header_names(df: DataFrame) -> DataFrame:
    """Flatten export headers: dots and spaces become underscores, and such names are lower-cased.

    ``Engine Information.Driveline`` becomes ``engine_information_driveline``;
    names without dots or spaces keep their case.
    """
    mapping = {}
    for name in df.columns:
        if "." in name or " " in name:
            mapping[name] = re.sub(r"[. ]", "_", name).lower()
    return df.withColumnsRenamed(mapping) if mapping else df


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    header: bool = True,
    schema: StructType | None = None,
    blank_header_prefix: str | None = None,
    **options,
) -> DataFrame:
    """CSV scan with every column as text.

    An empty unquoted field reads as NULL, a quoted empty field (``""``) as
    the empty string.  ``blank_header_prefix`` names blank header cells by
    position.  Pass ``multiLine=True`` when quoted fields hold line breaks.
    """
    # Stands for a quoted empty field while parsing, so that it stays an empty string
    # instead of merging with NULL; made anew for each read, so no field holds it.
    empty_mark = uuid.uuid4().hex
    settings = {"header": header, "inferSchema": False, "escape": '"', **options, "emptyValue": empty_mark}
    reader = spark.read.options(**settings)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    df = df.select(
        *[
            (
                F.when(col(f.name) == F.lit(empty_mark), F.lit("")).otherwise(col(f.name))
                if f.dataType.simpleString() == "string"
                else col(f.name)
            ).alias(_header_name(f.name, i, empty_mark))
            for i, f in enumerate(df.schema.fields)
        ]
    )
    if blank_header_prefix is not None:
        df = name_blank_headers(df, blank_header_prefix)
    return df


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], **options) -> DataFrame:
    """CSV scan with a header and inferred column types."""
    return spark.read.options(header=True, inferSchema=True, **options).csv(path)


def read_csv_multiline(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = "|",
    quote: str = '"',
    escape: str = '"',
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Delimited scan whose quoted fields may hold the delimiter or line breaks.

    Records may span lines, so each file is read by one task: split large
    exports into many files.
    """
    settings = {"header": True, "multiLine": True, "inferSchema": schema is None, **options}
    reader = spark.read.options(sep=sep, quote=quote, escape=escape, **settings)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json_lines(
    spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """One JSON object per line; nested arrays and structs kept.

    With ``multi_line`` each file holds one JSON document (an object or an
    array of objects) that may span lines; such files are read whole by one
    task each.
    """
    reader = spark.read.options(multiLine=multi_line, encoding="UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: StructType | None = None) -> DataFrame:
    """One row per ``row_tag`` element.

    Attributes become fields prefixed with ``_``, child elements nested
    fields; element text is trimmed of outer white space.
    """
    reader = spark.read.format("xml").options(rowTag=row_tag, attributePrefix="_", ignoreSurroundingSpaces=True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line in column ``value``, without line-break characters."""
    return spark.read.text(path)


def read_by_format(spark: SparkSession, path: str, format_name: str, row_tag: str = "widget", **options) -> DataFrame:
    """Read a file by a format name given in any letter case.

    ``csv``, ``json``, ``xml`` and ``txt`` choose the pipe-delimited,
    JSON Lines, XML and text readers of this module.  Any other name is handed
    to Spark as a data source name, which reads it or raises; an unknown name
    never returns silently.
    """
    kind = format_name.strip().lower()
    if kind == "csv":
        return read_csv_multiline(spark, path, **options)
    if kind == "json":
        return read_json_lines(spark, path, **options)
    if kind == "xml":
        return read_xml(spark, path, row_tag, **options)
    if kind == "txt":
        return read_text(spark, path)
    return read_table(spark, path, format_name, **options)


def read_jdbc_where_in(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    values: Iterable[str],
    properties: dict | None = None,
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Database scan restricted to rows whose ``column`` is in ``values``.

    ``split`` is a numeric column, its lowest and highest value and a number of
    tasks, which then read the table side by side; without it one task reads.

    The list travels as literal values of an ``IN`` predicate that Spark
    pushes into the database query, so values are data and never statement
    text.  An empty list reads no rows.
    """
    distinct_values = list(dict.fromkeys(values))
    parts = dict(zip(("column", "lowerBound", "upperBound", "numPartitions"), split, strict=True)) if split else {}
    df = spark.read.jdbc(url, table, properties=properties or {}, **parts)
    if not distinct_values:
        return df.where(F.lit(False))
    return df.where(col(column).isin(distinct_values))


def read_rows_where_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``values`` exactly.

    On a Parquet or JDBC scan the ``IN`` predicate is pushed into the source,
    so rows outside the list are never transferred.
    """
    distinct_values = list(dict.fromkeys(values))
    if not distinct_values:
        return df.where(F.lit(False))
    return df.where(col(column).isin(distinct_values))
