"""Loads a drop folder of grade sheets, in several file formats, into one table.

Each load reads the files that no finished load has read.  It writes their
rows, then a log of rows loaded and set aside per file.  The log completes the
load: without it, readers skip the load and the next one replaces it, so a
stop neither loses nor repeats rows.  One load runs at a time.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.sources.readers import read_csv, read_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import finished_folders

# File name endings, which are also the names of Spark's readers.
FORMATS = ["csv", "json", "xml", "parquet"]
SHEET = "Student_Name string, Grades string"
# ``broken`` holds the text of a record that its reader could not parse.
RECORD = f"{SHEET}, broken string"
WRITTEN = f"{RECORD}, format string, file string, quality string"
LOG = "file string, format string, loaded bigint, set_aside bigint"


def _format_of(path: str) -> str | None:
    ending = path.rpartition(".")[2].lower()
    return ending if ending in FORMATS else None


def _records(spark: SparkSession, paths: list[str], format: str, row_tag: str) -> DataFrame:
    """The records of files of one format, with their file; texts keep their white space."""
    # Spark reads these characters of a path as a pattern.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    if format == "csv":
        # Quoted fields may hold line breaks, so a task reads a whole sheet.
        rows = read_csv(spark, paths, schema=RECORD, multiLine=True, columnNameOfCorruptRecord="broken")
    elif format == "parquet":
        rows = read_table(spark, paths, format, schema=SHEET).withColumn("broken", F.lit(None).cast("string"))
    else:
        options = {"rowTag": row_tag, "ignoreSurroundingSpaces": False} if format == "xml" else {}
        rows = read_table(spark, paths, format, schema=RECORD, columnNameOfCorruptRecord="broken", **options)
    return rows.select("*", F.lit(format).alias("format"), F.col("_metadata.file_path").alias("file"))


def _finished_loads(spark: SparkSession, target: str, table: str) -> list[str]:
    """The folders of ``rows`` or ``log`` that finished loads wrote."""
    logs = finished_folders(spark, f"{target}/log/load=*")
    return [f"{target}/{table}/{log.rpartition('/')[2]}" for log in logs]


def load_log(spark: SparkSession, target: str) -> DataFrame:
    """Rows loaded and set aside per file; a file of an unknown format has neither, nor a format."""
    logs = _finished_loads(spark, target, "log")
    return spark.read.schema(LOG).parquet(*logs) if logs else spark.createDataFrame([], LOG)


def _written(spark: SparkSession, target: str) -> DataFrame:
    rows = _finished_loads(spark, target, "rows")
    reader = spark.read.schema(WRITTEN).option("basePath", f"{target}/rows")
    return reader.parquet(*rows) if rows else spark.createDataFrame([], WRITTEN)


def loaded_sheets(spark: SparkSession, target: str) -> DataFrame:
    """All good records loaded so far, with the format of their file."""
    return _written(spark, target).where("quality = 'good'").select("Student_Name", "Grades", "format")


def broken_records(spark: SparkSession, target: str) -> DataFrame:
    """The records set aside, as text, with their file."""
    return _written(spark, target).where("quality = 'bad'").select("file", "format", "broken")


def load_grade_folder(spark: SparkSession, folder: str, target: str, row_tag: str = "row") -> int:
    """Load the files of ``folder`` that ``target`` does not hold yet; returns their number.

    CSV files have a header and the name before the grades.  Good records go
    to ``quality=good`` in the load's folder of ``rows``, broken ones to
    ``quality=bad``.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    listed = listed.select(F.col("_metadata.file_path").alias("file"), "path")
    files = listed.join(load_log(spark, target), "file", "left_anti").collect()
    if not files:
        return 0
    load = f"load={len(_finished_loads(spark, target, 'log')) + 1:06d}"
    rows_folder, log_folder = f"{target}/rows/{load}", f"{target}/log/{load}"
    by_format = {f: [x["path"] for x in files if _format_of(x["path"]) == f] for f in FORMATS}
    parts = [_records(spark, paths, f, row_tag) for f, paths in by_format.items() if paths]
    rows = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], f"{RECORD}, format string, file string"))
    quality = F.when(F.col("broken").isNull(), "good").otherwise("bad")
    write_parquet(rows.withColumn("quality", quality), rows_folder, mode="overwrite", partition_by=["quality"])

    written = spark.read.schema(WRITTEN).parquet(rows_folder)
    counts = written.groupBy("file").agg(
        F.count_if(F.col("quality") == "good").alias("loaded"), F.count_if(F.col("quality") == "bad").alias("set_aside")
    )
    names = spark.createDataFrame([(x["file"], _format_of(x["path"])) for x in files], "file string, format string")
    log = names.join(counts, "file", "left").fillna(0, ["loaded", "set_aside"])
    write_parquet(log, log_folder, mode="overwrite")
    return len(files)
