"""The nightly run: every ingestion command writes its table, and one report says what each read and wrote."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tableprep.plans import airline, books, cases, farm, foods, links, students, vehicles
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import finished_folders, new_folder

log = logging.getLogger(__name__)

Command = tuple[str, Callable[[SparkSession, str], DataFrame]]

#: Each command's raw table and job.
COMMANDS: dict[str, Command] = {
    "master-sale": ("book_catalog", books.run_books_master_clean),
    "books": ("book_catalog", books.run_books_with_keys),
    "subjects": ("book_catalog", books.run_book_subjects),
    "cars": ("car_specs", vehicles.run_car_records),
    "generic-foods": ("food_catalog", foods.run_herb_foods),
    "student-subjects": ("grade_sheets", students.run_student_grade_rows),
    "farm-data": ("farm_reports", farm.run_farm_sales_summary),
    "airline": ("flight_stats", airline.run_airport_month_totals),
    "covid-19": ("case_rates", cases.run_case_event_dates),
    "network-transit": ("link_pings", links.run_link_bands),
}


def command_table(spark: SparkSession, target: str, command: str) -> DataFrame | None:
    """The table that a command last wrote whole under ``target``, None if it never did."""
    versions = finished_folders(spark, f"{target}/{command}/version=*")
    return spark.read.parquet(versions[-1]) if versions else None


def run_commands(spark: SparkSession, tables: str, target: str, commands: Mapping[str, Command] = COMMANDS) -> DataFrame:
    """Runs each command and reports ``command``, ``rows_read``, ``rows_written`` and ``status``.

    A command writes a new version of its table, which readers see once it is
    whole.  If it fails, its table stays as it was, the cause is logged with its
    name, and the others still run.  A run that was stopped can be started again.
    """
    report = []
    for command, (source, job) in commands.items():
        read = read_named_table(spark, tables, source).count()
        version = len(finished_folders(spark, f"{target}/{command}/version=*"))
        path = f"{target}/{command}/version={version:06d}"
        try:
            write_parquet(job(spark, tables), path, mode="overwrite")
            report.append((command, read, spark.read.parquet(path).count(), "ok"))
        except Exception:
            log.exception("the command %s failed", command)
            report.append((command, read, None, "failed"))
    return spark.createDataFrame(report, "command string, rows_read bigint, rows_written bigint, status string")


def run_nightly_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return run_commands(spark, tables, new_folder(spark, "nightly"))
