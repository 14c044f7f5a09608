"""Streaming load of grade sheets into the grade table.

The target folder holds a snapshot of the stored table taken when the stream
starts (``batch_id=-1``) and one folder per micro-batch.  The stream inserts
each distinct recoded row once, when its name was not in the snapshot (NULL
names always count as new); a replayed batch replaces its own folder, so
restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tableprep.operators.joins import distinct_keys, number_rows
from tableprep.plans.students import KEY, ROW_COLUMNS, STORED_COLUMNS, recoded_grades
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import finished_folders, new_folder
from tableprep.streaming.common import BATCH_COLUMN, batch_path, file_stream, read_batches, run_to_end, table_files, write_batch

SHEET_SCHEMA = StructType([StructField("Student_Name", StringType()), StructField("Grades", StringType())])
SNAPSHOT_BATCH = -1


IDS = "_ids"


def _ids_path(target: str, batch_id: int | None = None) -> str:
    base = f"{target.rstrip('/')}/{IDS}"
    return base if batch_id is None else f"{base}/{BATCH_COLUMN}={batch_id}"


def _write_last_id(spark: SparkSession, target: str, batch_id: int, last_id: int) -> None:
    spark.createDataFrame([(last_id,)], "last_id bigint").coalesce(1).write.mode("overwrite").parquet(
        _ids_path(target, batch_id)
    )


def insert_batch(target: str):
    """foreachBatch function that appends a batch's new rows with fresh ids.

    The rows arrive already deduplicated across the stream and filtered
    against the snapshot's names.  The next id comes from a small side table
    (``_ids``) holding the last id each batch used, so a batch never scans
    the target table.
    """

    def process(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        marks = spark.read.parquet(_ids_path(target)).where(F.col(BATCH_COLUMN) < batch_id)
        start = int(marks.agg(F.max("last_id")).first()[0]) + 1
        rows = number_rows(df.select(*ROW_COLUMNS), "id", start).select(*STORED_COLUMNS)
        write_batch(rows, target, batch_id)
        top = spark.read.parquet(batch_path(target, batch_id)).agg(F.max("id")).first()[0]
        _write_last_id(spark, target, batch_id, start - 1 if top is None else int(top))

    return process


def ensure_snapshot(spark: SparkSession, stored: DataFrame, target: str) -> None:
    """Write the starting snapshot of the stored table, and its last id, once per target."""
    if not finished_folders(spark, _ids_path(target, SNAPSHOT_BATCH)):
        stored.select(*STORED_COLUMNS).write.mode("overwrite").parquet(batch_path(target, SNAPSHOT_BATCH))
        top = spark.read.parquet(batch_path(target, SNAPSHOT_BATCH)).agg(F.max("id")).first()[0]
        _write_last_id(spark, target, SNAPSHOT_BATCH, 0 if top is None else int(top))


def start_grade_stream_insert(
    spark: SparkSession,
    source: str,
    stored: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream grade sheets into the target folder, inserting rows new since the snapshot.

    Rows whose name the snapshot holds are removed by a join against its
    distinct names; the rest is deduplicated across the whole stream by the
    query's own state, so that state holds inserted rows only.  Each
    micro-batch then numbers and writes its rows.
    """
    ensure_snapshot(spark, stored, target)
    snapshot = spark.read.parquet(batch_path(target, SNAPSHOT_BATCH))
    sheets = file_stream(spark, source, SHEET_SCHEMA, file_pattern, max_files_per_trigger=max_files_per_trigger)
    rows = recoded_grades(sheets).join(distinct_keys(snapshot, KEY), KEY, "left_anti").dropDuplicates(ROW_COLUMNS)
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(insert_batch(target))
        .trigger(**trigger)
        .start()
    )


def read_grade_table(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, target).select(*STORED_COLUMNS)


def run_student_grade_stream_insert(spark: SparkSession, tables: str) -> DataFrame:
    target = new_folder(spark, "student_grade_stream")
    checkpoint = new_folder(spark, "student_grade_stream_checkpoint")
    stored = read_named_table(spark, tables, "student_grade")
    run_to_end(start_grade_stream_insert(spark, table_files(tables, "grade_sheets"), stored, target, checkpoint))
    return read_grade_table(spark, target)
