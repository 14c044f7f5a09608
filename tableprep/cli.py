"""Command-line entry point: one command per ingestion job.

    python -m tableprep <command> --input PATH [--output DIR | --show N] [options]

Each command reads a raw export, runs its job and either writes the result
as Parquet under ``--output`` or prints the first ``--show`` rows.  CSV
exports are read with their header; dotted and spaced header names are
flattened (``Engine Information.Driveline`` -> ``engine_information_driveline``).
A path ending in ``.parquet`` (or ``--input-format parquet``) is read as a
Parquet table instead.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tableprep.plans import airline, books, cases, farm, foods, ingest, links, students, vehicles
from tableprep.sources.readers import plain_header_names, read_csv, read_csv_inferred
from tableprep.sources.sinks import write_parquet


def _read(spark: SparkSession, path: str, input_format: str | None, inferred: bool, multi_line: bool = False) -> DataFrame:
    kind = (input_format or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")).lower()
    if kind == "parquet":
        return spark.read.parquet(path)
    df = read_csv_inferred(spark, path) if inferred else read_csv(spark, path, blank_header_prefix="c", multiLine=multi_line)
    return plain_header_names(df)


def _master_sale(spark, raw, args):
    return {"books": books.catalog_clean(raw)}


def _books(spark, raw, args):
    return {"books": books.catalog_books(raw)}


def _subjects(spark, raw, args):
    return {"subjects": books.catalog_subjects(raw)}


def _cars(spark, raw, args):
    return {"cars": vehicles.car_records(raw)}


def _generic_foods(spark, raw, args):
    return {"foods": foods.food_subgroup(raw, args.sub_group)}


def _student_subjects(spark: SparkSession, raw: DataFrame, args) -> dict[str, DataFrame]:
    rows = students.student_grades(raw)
    if args.target:
        if args.stored:
            stored = _read(spark, args.stored, "parquet", False)
        else:
            stored = spark.createDataFrame([], students.STORED_SCHEMA)
        result = students.load_new_students(spark, stored, rows, args.target)
        print(f"matched stored rows: {result.matched}; new rows: {result.new_rows}")
        return {"student_grade": students.read_students(spark, args.target)}
    return {"student_grade_rows": rows}


def _farm_data(spark, raw, args):
    return {"summary": farm.farm_summary(raw), "partitions": farm.sales_partition_report(raw, args.partitions)}


def _airline(spark, raw, args):
    return {"month_totals": airline.month_totals(raw), "month_share": airline.airport_seasonality(raw, args.year)}


def _covid_19(spark, raw, args):
    return {"cases": cases.case_dates(raw)}


def _network_transit(spark: SparkSession, raw: DataFrame, args) -> dict[str, DataFrame]:
    makers = _read(spark, args.makers, None, False)
    return links.network_report(raw, makers)


# Command name -> (reads the export with inferred types, job returning named results).
COMMANDS: dict[str, tuple[bool, Callable]] = {
    "master-sale": (False, _master_sale),
    "books": (False, _books),
    "subjects": (False, _subjects),
    "cars": (False, _cars),
    "generic-foods": (False, _generic_foods),
    "student-subjects": (False, _student_subjects),
    "farm-data": (False, _farm_data),
    "airline": (True, _airline),
    "covid-19": (True, _covid_19),
    "network-transit": (True, _network_transit),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tableprep", description="Run one ingestion job on a raw export.")
    p.add_argument("command", choices=[*COMMANDS, "complex-file"])
    p.add_argument("--input", required=True, help="export file or folder")
    p.add_argument("--input-format", help="csv or parquet (default: by file name)")
    p.add_argument("--multi-line", action="store_true", help="quoted CSV fields hold line breaks; one task then reads each file")
    p.add_argument("--format", help="complex-file: csv, json, xml, txt or any Spark source name")
    p.add_argument("--output", help="folder for Parquet results (one sub-folder per result)")
    p.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    p.add_argument("--sub-group", default="Herbs", help="generic-foods: subgroup to keep")
    p.add_argument("--year", default="2005", help="airline: year text in the period label")
    p.add_argument("--partitions", type=int, default=4, help="farm-data: partitions of the partition report")
    p.add_argument("--makers", help="network-transit: transmitter prefix lookup (CSV or Parquet)")
    p.add_argument("--target", help="student-subjects: grade table folder to load into")
    p.add_argument("--stored", help="student-subjects: stored grade table to start the target from")
    return p


def run(spark: SparkSession, argv: Sequence[str]) -> dict[str, DataFrame]:
    """Run a command in an existing session; returns its named results."""
    args = parser().parse_args(list(argv))
    if args.command == "complex-file":
        if not args.format:
            raise SystemExit("complex-file needs --format")
        results = {"rows": ingest.complex_file(spark, args.input, args.format)}
    else:
        inferred, job = COMMANDS[args.command]
        results = job(spark, _read(spark, args.input, args.input_format, inferred, args.multi_line), args)
    for name, df in results.items():
        if args.output:
            write_parquet(df, f"{args.output.rstrip('/')}/{name}", mode="overwrite")
        else:
            print(f"== {name}")
            df.show(args.show, truncate=False)
    return results


def main(argv: Sequence[str] | None = None) -> None:
    spark = SparkSession.builder.appName("tableprep").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv)
