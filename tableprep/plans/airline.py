"""Airport flight statistics jobs: monthly totals, delay rates and month mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.operators.aggregates import percent, share_pivot
from tableprep.operators.shape import filter_contains
from tableprep.sources.readers import read_named_table

# Column labels of the month mix report, month 1 to 12.
MONTH_LABELS = ["Jan", "Feb", "March", "Apr", "May", "Jun", "July", "Aug", "Sept", "Oct", "Nov", "Dec"]


def month_totals(flights: DataFrame) -> DataFrame:
    """Total flights per airport and month number over all years."""
    return flights.groupBy(F.col("airport_code"), F.col("time_month").alias("month")).agg(
        F.sum("statistics_flights_total").cast("bigint").alias("total_flights")
    )


def delay_rate(flights: DataFrame) -> DataFrame:
    """Per airport and year: flights, delayed flights and the delayed percentage."""
    agg = flights.groupBy(F.col("airport_code"), F.col("time_year").alias("year")).agg(
        F.sum("statistics_flights_total").cast("bigint").alias("flights"),
        F.sum("statistics_flights_delayed").cast("bigint").alias("delayed"),
    )
    return agg.withColumn("delayed_pct", percent(F.col("delayed"), F.col("flights")))


def cancellation_rate(flights: DataFrame) -> DataFrame:
    """Per airport and year: flights, cancelled, diverted and on-time counts with their percentages.

    Percentages are of the flight total; NULL when the total is NULL or 0.
    """
    agg = flights.groupBy(F.col("airport_code"), F.col("time_year").alias("year")).agg(
        F.sum("statistics_flights_total").cast("bigint").alias("flights"),
        F.sum("statistics_flights_cancelled").cast("bigint").alias("cancelled"),
        F.sum("statistics_flights_diverted").cast("bigint").alias("diverted"),
        F.sum("statistics_flights_on_time").cast("bigint").alias("on_time"),
    )
    return agg.withColumns(
        {
            "cancelled_pct": percent(F.col("cancelled"), F.col("flights")),
            "diverted_pct": percent(F.col("diverted"), F.col("flights")),
            "on_time_pct": percent(F.col("on_time"), F.col("flights")),
        }
    )


def month_share(flights: DataFrame, year: str = "2005") -> DataFrame:
    """Per airport, each month's share of its flights in periods labelled with ``year``.

    Rows whose label contains the year text are kept.  A month outside 1-12
    or NULL counts toward the airport total only; a zero total gives NULL.
    """
    kept = filter_contains(flights, "time_label", year)
    buckets = [(label, i + 1) for i, label in enumerate(MONTH_LABELS)]
    return share_pivot(
        kept, ["airport_code"], F.col("time_month"), F.col("statistics_flights_total").cast("bigint"), buckets
    )


def airport_seasonality(flights: DataFrame, year: str = "2005") -> DataFrame:
    """The airline command's report: each airport's month mix for one year."""
    return month_share(flights, year)


def missing_reports(stats: DataFrame) -> DataFrame:
    """Gaps between an airport's first and last reported month: first and last missing month, and how many.

    The month is that of ``time_label`` (``YYYY/MM``); rows with another label
    are left out.  Reports are reduced to distinct months before any are put in
    order, so an airport with very many rows is one of few months.
    """
    label = F.col("time_label")
    number = F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1
    months = stats.where(label.rlike("^[0-9]{4}/(0[1-9]|1[0-2])\\z")).select("airport_code", number.alias("month")).distinct()
    before = F.lag("month").over(Window.partitionBy("airport_code").orderBy("month"))
    gaps = months.withColumn("before", before).where("month > before + 1")

    def first_day(month: Column) -> Column:
        return F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))

    return gaps.select(
        "airport_code", first_day(F.col("before") + 1).alias("missing_from"), first_day(F.col("month") - 1).alias("missing_to"),
        (F.col("month") - F.col("before") - 1).alias("months"),
    )


def run_airport_missing_reports(spark: SparkSession, tables: str) -> DataFrame:
    return missing_reports(read_named_table(spark, tables, "flight_stats"))


def run_airport_month_totals(spark: SparkSession, tables: str) -> DataFrame:
    return month_totals(read_named_table(spark, tables, "flight_stats"))


def run_airport_delay_rate(spark: SparkSession, tables: str) -> DataFrame:
    return delay_rate(read_named_table(spark, tables, "flight_stats"))


def run_airport_cancellation_rate(spark: SparkSession, tables: str) -> DataFrame:
    return cancellation_rate(read_named_table(spark, tables, "flight_stats"))


def run_airport_month_share(spark: SparkSession, tables: str) -> DataFrame:
    return month_share(read_named_table(spark, tables, "flight_stats"))


AIRPORT_MONTH_TOTALS_SQL = """
SELECT airport_code, time_month AS month, CAST(sum(statistics_flights_total) AS BIGINT) AS total_flights
FROM flight_stats GROUP BY 1, 2
"""

AIRPORT_DELAY_RATE_SQL = """
SELECT airport_code, time_year AS year, CAST(sum(statistics_flights_total) AS BIGINT) AS flights,
       CAST(sum(statistics_flights_delayed) AS BIGINT) AS delayed,
       CASE WHEN sum(statistics_flights_total) <> 0
            THEN 100.0::DOUBLE * CAST(sum(statistics_flights_delayed) AS DOUBLE)
                 / CAST(sum(statistics_flights_total) AS DOUBLE) END AS delayed_pct
FROM flight_stats GROUP BY 1, 2
"""

_SHARE_CELLS = ",\n       ".join(
    f"CASE WHEN sum(f) <> 0 THEN 100.0::DOUBLE * CAST(sum(CASE WHEN time_month = {i + 1} THEN f ELSE 0 END) AS DOUBLE)"
    f" / CAST(sum(f) AS DOUBLE) END AS {label}"
    for i, label in enumerate(MONTH_LABELS)
)

AIRPORT_MONTH_SHARE_SQL = f"""
WITH v AS (SELECT airport_code, time_month, CAST(statistics_flights_total AS BIGINT) AS f
           FROM flight_stats WHERE contains(time_label, '2005'))
SELECT airport_code,
       {_SHARE_CELLS}
FROM v GROUP BY airport_code
"""

_PCT = "CASE WHEN sum(statistics_flights_total) <> 0 THEN 100.0::DOUBLE * CAST(sum({c}) AS DOUBLE) / CAST(sum(statistics_flights_total) AS DOUBLE) END"

AIRPORT_CANCELLATION_RATE_SQL = f"""
SELECT airport_code, time_year AS year, CAST(sum(statistics_flights_total) AS BIGINT) AS flights,
       CAST(sum(statistics_flights_cancelled) AS BIGINT) AS cancelled,
       CAST(sum(statistics_flights_diverted) AS BIGINT) AS diverted,
       CAST(sum(statistics_flights_on_time) AS BIGINT) AS on_time,
       {_PCT.format(c="statistics_flights_cancelled")} AS cancelled_pct,
       {_PCT.format(c="statistics_flights_diverted")} AS diverted_pct,
       {_PCT.format(c="statistics_flights_on_time")} AS on_time_pct
FROM flight_stats GROUP BY 1, 2
"""

AIRPORT_MISSING_REPORTS_SQL = """
WITH m AS (
  SELECT DISTINCT airport_code, make_date(CAST(time_label[1:4] AS INTEGER), CAST(time_label[6:7] AS INTEGER), 1) AS month
  FROM flight_stats WHERE regexp_full_match(time_label, '[0-9]{4}/(0[1-9]|1[0-2])')
),
n AS (SELECT *, lead(month) OVER (PARTITION BY airport_code ORDER BY month) AS following FROM m)
SELECT airport_code, CAST(month + INTERVAL 1 MONTH AS DATE) AS missing_from, CAST(following - INTERVAL 1 MONTH AS DATE) AS missing_to,
       CAST(date_diff('month', month, following) - 1 AS INTEGER) AS months
FROM n WHERE following > month + INTERVAL 1 MONTH
"""
