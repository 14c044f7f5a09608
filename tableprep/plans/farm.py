"""Farm stand sales jobs: totals, ranges, month mix, sorted export and previews.

Amounts arrive as text.  A value counts only when it is a plain decimal
number (outer white space ignored); ``n/a``, ``-``, ``1,204.50`` and empty text
are missing.  Sums are exact decimal sums, reported as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import plain_decimal
from tableprep.operators.aggregates import as_double, share_pivot, stats_columns
from tableprep.operators.shape import partition_profile, rebalance, sort_rows, top_rows
from tableprep.plans.sql_fragments import decimal_sql
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import new_folder

AMOUNTS = ["total_sales", "total_snap_sales", "total_double_sales"]

# Month buckets: the twelve English month names, matched exactly.
MONTHS = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


SALES_ORDER = ["sales", "farm_stand", "month", "year"]


def sales() -> F.Column:
    return plain_decimal("total_sales")


def farm_summary(reports: DataFrame) -> DataFrame:
    """One row: total of each amount column, and max, min, mean of total sales, in one pass."""
    values = reports.select(*[plain_decimal(c).alias(c) for c in AMOUNTS])
    totals = [as_double(F.sum(c)).alias(c) for c in AMOUNTS]
    return values.agg(*totals, *stats_columns(F.col("total_sales"), "total_sales"))


def with_sales(reports: DataFrame) -> DataFrame:
    return reports.select("farm_stand", "month", "year", sales().cast("double").alias("sales"))


def sorted_by_sales(reports: DataFrame, files: int = 4) -> DataFrame:
    """Reports range-partitioned into ``files`` partitions by sales, NULL first.

    The other columns order equal sales, so that a common amount, or many
    reports without one, can span partitions.
    """
    return sort_rows(with_sales(reports), SALES_ORDER, partitions=files)


def stand_month_share(reports: DataFrame) -> DataFrame:
    """Per stand, each month's percentage of its total sales."""
    buckets = [(m, m) for m in MONTHS]
    return share_pivot(reports, ["farm_stand"], F.col("month"), sales(), buckets)


def top_sales(reports: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` reports with the highest sales, ranked, in a repeatable order."""
    order = [F.col("sales").desc(), F.col("farm_stand"), F.col("month"), F.col("year")]
    best = top_rows(with_sales(reports).where(F.col("sales").isNotNull()), n, order)
    return best.select(F.col("rank").cast("int"), "farm_stand", "month", "year", "sales")


def month_of_name(column: str) -> F.Column:
    """1 to 12 for an English month name, or its first three or more letters, in any case; else 0."""
    name = F.lower(F.trim(F.col(column)))
    number = F.lit(0)
    for i, month in enumerate(MONTHS, start=1):
        number = F.when((F.length(name) >= 3) & F.lit(month.lower()).startswith(name), i).otherwise(number)
    return number


def sales_report(reports: DataFrame) -> DataFrame:
    """Reports and sales per stand, year and month, with subtotals and a grand total.

    ``level`` tells the rows apart: ``month``, ``year``, ``stand`` and ``all``.
    The subtotals are built from the monthly sums, so the reports themselves
    are read and shuffled once.  A table without reports gives the grand total alone.
    """
    keys = ["farm_stand", "year", "month_no"]
    amounts = {"total_sales": "total_sales", "snap_sales": "total_snap_sales", "double_sales": "total_double_sales"}
    monthly = reports.groupBy("farm_stand", "year", month_of_name("month").alias("month_no")).agg(
        F.count(F.lit(1)).alias("reports"), *[F.sum(plain_decimal(c)).alias(name) for name, c in amounts.items()]
    )
    # Each bit of the grouping id marks a key that the level sums over.
    grouped = F.grouping_id()
    level = F.when(grouped == 0, "month").when(grouped == 1, "year").otherwise("stand")
    sums = [F.sum("reports").alias("reports"), *[as_double(F.sum(name)).alias(name) for name in amounts]]
    totals = monthly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(level.alias("level"), *sums)
    # A total without groups has its row for an empty table too.
    everything = monthly.agg(F.lit("all").alias("level"), *sums).withColumn("reports", F.coalesce("reports", F.lit(0)))
    return totals.unionByName(everything, allowMissingColumns=True).select("level", *keys, "reports", *amounts)


def sales_partition_report(reports: DataFrame, partitions: int = 4) -> DataFrame:
    """Rows per partition after spreading the reports evenly over ``partitions``."""
    return partition_profile(rebalance(with_sales(reports), partitions))


# -- jobs over a folder of tables -------------------------------------------------


def _reports(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "farm_reports")


def run_farm_sales_summary(spark: SparkSession, tables: str) -> DataFrame:
    return farm_summary(_reports(spark, tables))


def run_farm_sorted_export(spark: SparkSession, tables: str, files: int = 4, output: str | None = None) -> DataFrame:
    """Write the reports sorted by sales into at most ``files`` range-ordered files.

    File ``i`` in name order holds only sales no greater than file ``i + 1``.
    Returns the written rows in that order.
    """
    output = output or new_folder(spark, "farm_sorted")
    write_parquet(sorted_by_sales(_reports(spark, tables), files), output)
    return sort_rows(spark.read.parquet(output), SALES_ORDER)


def run_farm_stand_month_share(spark: SparkSession, tables: str) -> DataFrame:
    return stand_month_share(_reports(spark, tables))


def run_farm_top_sales_preview(spark: SparkSession, tables: str) -> DataFrame:
    return top_sales(_reports(spark, tables))


def run_farm_sales_report(spark: SparkSession, tables: str) -> DataFrame:
    return sales_report(_reports(spark, tables))


def run_farm_partition_profile(spark: SparkSession, tables: str) -> DataFrame:
    return sales_partition_report(_reports(spark, tables))


# -- reference SQL (DuckDB) over the raw tables, used to check the jobs ---------------

FARM_SALES_SUMMARY_SQL = f"""
WITH v AS (SELECT {decimal_sql('total_sales')} AS s, {decimal_sql('total_snap_sales')} AS snap,
                  {decimal_sql('total_double_sales')} AS dbl FROM farm_reports)
SELECT CAST(sum(s) AS DOUBLE) AS total_sales, CAST(sum(snap) AS DOUBLE) AS total_snap_sales,
       CAST(sum(dbl) AS DOUBLE) AS total_double_sales, CAST(max(s) AS DOUBLE) AS max_total_sales,
       CAST(min(s) AS DOUBLE) AS min_total_sales, CAST(sum(s) AS DOUBLE) / count(s) AS mean_total_sales
FROM v
"""

FARM_SORTED_EXPORT_SQL = f"""
SELECT farm_stand, month, year, CAST({decimal_sql('total_sales')} AS DOUBLE) AS sales FROM farm_reports
"""

_MONTH_CELLS = ",\n       ".join(
    f"CASE WHEN sum(s) <> 0 THEN 100.0::DOUBLE * CAST(sum(CASE WHEN month = '{m}' THEN s ELSE 0 END) AS DOUBLE)"
    f" / CAST(sum(s) AS DOUBLE) END AS {m}"
    for m in MONTHS
)

FARM_STAND_MONTH_SHARE_SQL = f"""
WITH v AS (SELECT farm_stand, month, {decimal_sql('total_sales')} AS s FROM farm_reports)
SELECT farm_stand,
       {_MONTH_CELLS}
FROM v GROUP BY farm_stand
"""

FARM_TOP_SALES_PREVIEW_SQL = f"""
WITH v AS (SELECT farm_stand, month, year, CAST({decimal_sql('total_sales')} AS DOUBLE) AS sales FROM farm_reports)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, farm_stand, month, year) AS INTEGER) AS rank,
       farm_stand, month, year, sales
FROM v WHERE sales IS NOT NULL
ORDER BY sales DESC, farm_stand, month, year LIMIT 20
"""

_MONTH_NUMBER_SQL = "CASE " + " ".join(
    f"WHEN length(trim(month)) >= 3 AND starts_with('{m.lower()}', lower(trim(month))) THEN {i}" for i, m in enumerate(MONTHS, start=1)
) + " ELSE 0 END"

FARM_SALES_REPORT_SQL = f"""
WITH v AS (SELECT farm_stand, year, {_MONTH_NUMBER_SQL} AS month_no, {decimal_sql('total_sales')} AS s,
                  {decimal_sql('total_snap_sales')} AS snap, {decimal_sql('total_double_sales')} AS dbl FROM farm_reports)
SELECT CASE grouping(farm_stand, year, month_no) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'stand' ELSE 'all' END
           AS level,
       farm_stand, year, month_no, CAST(count(*) AS BIGINT) AS reports, CAST(sum(s) AS DOUBLE) AS total_sales,
       CAST(sum(snap) AS DOUBLE) AS snap_sales, CAST(sum(dbl) AS DOUBLE) AS double_sales
FROM v GROUP BY ROLLUP (farm_stand, year, month_no)
"""
