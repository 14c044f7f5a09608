"""Data-quality audit: rows and NULLs per column of every raw table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tableprep.operators.aggregates import null_audit
from tableprep.sources.readers import read_named_table

# The raw tables the ingestion jobs receive.
RAW_TABLES = [
    "book_catalog",
    "car_specs",
    "food_catalog",
    "grade_sheets",
    "student_grade",
    "farm_reports",
    "flight_stats",
    "case_rates",
    "link_pings",
    "transmitter_makers",
    "card_series",
    "widget_specs",
]


def table_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): rows, NULLs, and rows incomplete anywhere.

    Each table is scanned once; a struct column counts as NULL only when the
    whole struct is NULL.
    """
    return reduce(DataFrame.unionByName, [null_audit(name, df) for name, df in tables.items()])


def run_table_null_audit(spark: SparkSession, tables: str, names: Sequence[str] = RAW_TABLES) -> DataFrame:
    return table_null_audit({name: read_named_table(spark, tables, name) for name in names})


def null_audit_sql(columns_by_table: dict[str, list[str]]) -> str:
    """DuckDB SQL for the audit, given each table's top-level column names."""
    parts = []
    for table, columns in columns_by_table.items():
        incomplete = " OR ".join(f'"{c}" IS NULL' for c in columns)
        for c in columns:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
                f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls, "
                f"CAST(count(*) FILTER (WHERE {incomplete}) AS BIGINT) AS incomplete_rows FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


# Top-level columns of each raw table, in table order.
RAW_TABLE_COLUMNS = {
    "book_catalog": [
        "bibliography_congress_classifications",
        "bibliography_languages",
        "bibliography_subjects",
        "bibliography_title",
        "bibliography_type",
        "metadata_downloads",
        "metadata_id",
        "metadata_rank",
        "metadata_url",
        "bibliography_author_birth",
        "bibliography_author_death",
        "bibliography_author_name",
        "bibliography_publication_day",
        "bibliography_publication_full",
        "bibliography_publication_month",
        "bibliography_publication_month_name",
        "bibliography_publication_year",
        "metrics_difficulty_automated_readability_index",
        "c18",
        "c19",
    ],
    "car_specs": [
        "dimensions_height",
        "dimensions_length",
        "dimensions_width",
        "engine_information_driveline",
        "engine_information_engine_type",
        "engine_information_hybrid",
        "engine_information_number_of_forward_gears",
        "engine_information_transmission",
        "fuel_information_city_mpg",
        "fuel_information_fuel_type",
        "fuel_information_highway_mpg",
        "identification_classification",
        "identification_id",
        "identification_make",
        "identification_model_year",
        "identification_year",
        "engine_information_engine_statistics_horsepower",
        "engine_information_engine_statistics_torque",
    ],
    "food_catalog": [
        "food_name",
        "scientific_name",
        "group",
        "sub_group",
    ],
    "grade_sheets": [
        "Student_Name",
        "Grades",
    ],
    "student_grade": [
        "id",
        "name",
        "grade_1",
        "grade_2",
        "grade_3",
        "grade_4",
        "grade_5",
    ],
    "farm_reports": [
        "farm_stand",
        "month",
        "year",
        "days",
        "visitors",
        "total_sales",
        "total_snap_sales",
        "total_double_sales",
    ],
    "flight_stats": [
        "airport_code",
        "airport_name",
        "time_label",
        "time_month",
        "statistics_flights_total",
        "time_month_name",
        "time_year",
        "statistics_flights_cancelled",
        "statistics_flights_delayed",
        "statistics_flights_diverted",
        "statistics_flights_on_time",
        "statistics_minutes_delayed_total",
    ],
    "case_rates": [
        "OBJECTID",
        "LE_ID",
        "ENGLISH",
        "COUNTY",
        "GUID",
        "P14_100k",
        "EventDate",
    ],
    "link_pings": [
        "source",
        "destination",
        "ping",
        "errors",
        "probe_time",
    ],
    "transmitter_makers": [
        "Transmitter_id",
        "Manufacturer",
    ],
    "card_series": [
        "Series_reference",
        "Period",
        "Data_value",
        "Suppressed",
        "STATUS",
        "UNITS",
        "Magnitude",
        "Subject",
        "Group",
        "Series_title_1",
        "Series_title_2",
        "Series_title_3",
        "Series_title_4",
        "Series_title_5",
    ],
    "widget_specs": [
        "debug",
        "image",
        "text",
        "window",
    ],
}

TABLE_NULL_AUDIT_SQL = null_audit_sql(RAW_TABLE_COLUMNS)
