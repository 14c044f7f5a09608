"""Vehicle specification jobs: typed car records and fuel mix per make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tableprep.operators.aggregates import count_share_pivot
from tableprep.operators.shape import to_records
from tableprep.sources.readers import read_named_table

# The car record: five text fields, in this order.
CAR_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("make", StringType()),
        StructField("year", StringType()),
        StructField("transmission", StringType()),
        StructField("fuelType", StringType()),
    ]
)

# Record field -> export column.
CAR_FIELDS = {
    "id": "identification_id",
    "make": "identification_make",
    "year": "identification_year",
    "transmission": "engine_information_transmission",
    "fuelType": "fuel_information_fuel_type",
}

# Fuel labels reported per make, with their output column names.
FUEL_LABELS = [
    ("gasoline", "Gasoline"),
    ("diesel_fuel", "Diesel fuel"),
    ("e85", "E85"),
    ("compressed_natural_gas", "Compressed natural gas"),
    ("electricity", "Electricity"),
]


def car_records(specs: DataFrame) -> DataFrame:
    """Map the wide export onto the car record, one record per export row."""
    return to_records(specs, CAR_SCHEMA, CAR_FIELDS)


def fuel_share_by_make(specs: DataFrame) -> DataFrame:
    """Per make, the percentage of its rows with each fuel label (exact match)."""
    shares = count_share_pivot(
        specs, [F.col("identification_make").alias("make")], F.col("fuel_information_fuel_type"), FUEL_LABELS
    )
    return shares


def run_car_records(spark: SparkSession, tables: str) -> DataFrame:
    return car_records(read_named_table(spark, tables, "car_specs"))


def run_car_fuel_share_by_make(spark: SparkSession, tables: str) -> DataFrame:
    return fuel_share_by_make(read_named_table(spark, tables, "car_specs"))


CAR_RECORDS_SQL = """
SELECT identification_id AS id, identification_make AS make, identification_year AS year,
       engine_information_transmission AS transmission, fuel_information_fuel_type AS fuelType
FROM car_specs
"""

CAR_FUEL_SHARE_BY_MAKE_SQL = """
SELECT identification_make AS make,
       100.0::DOUBLE * count(*) FILTER (WHERE fuel_information_fuel_type = 'Gasoline') / count(*) AS gasoline,
       100.0::DOUBLE * count(*) FILTER (WHERE fuel_information_fuel_type = 'Diesel fuel') / count(*) AS diesel_fuel,
       100.0::DOUBLE * count(*) FILTER (WHERE fuel_information_fuel_type = 'E85') / count(*) AS e85,
       100.0::DOUBLE * count(*) FILTER (WHERE fuel_information_fuel_type = 'Compressed natural gas') / count(*)
           AS compressed_natural_gas,
       100.0::DOUBLE * count(*) FILTER (WHERE fuel_information_fuel_type = 'Electricity') / count(*) AS electricity
FROM car_specs GROUP BY identification_make
"""
