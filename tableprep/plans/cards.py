"""Card spending statistics jobs: enriched values, totals, month mix, previews.

``Data_value`` and ``Magnitude`` arrive as text.  ``Magnitude`` is a plain
factor (``6`` multiplies by six), not a power of ten.  Periods are ``YYYY.MM``
with October written ``YYYY.1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import month_number, plain_decimal, plain_double
from tableprep.operators.aggregates import as_double, share_pivot
from tableprep.operators.shape import top_rows
from tableprep.plans.sql_fragments import decimal_sql, double_sql
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_csv, write_parquet
from tableprep.sources.storage import new_folder

# A four-digit year, a point and the month; October may lack its zero.
PERIOD_PATTERN = "^([0-9]{4})\\.(0[1-9]|1[0-2]?)\\z"


def card_values(series: DataFrame) -> DataFrame:
    """Every row plus ``total_units_value = Data_value * Magnitude`` (double, unrounded)."""
    return series.withColumn("total_units_value", plain_double("Data_value") * plain_double("Magnitude"))


def card_totals(series: DataFrame) -> DataFrame:
    """The card enrichment: every row with its unrounded ``total_units_value``."""
    return card_values(series)


def top_values(series: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the largest enriched value, ranked."""
    order = [F.col("total_units_value").desc(), F.col("Series_reference"), F.col("Period")]
    valued = card_values(series).where(F.col("total_units_value").isNotNull())
    best = top_rows(valued.select("Series_reference", "Period", "total_units_value"), n, order)
    return best.select(F.col("rank").cast("int"), "Series_reference", "Period", "total_units_value")


def group_period_totals(series: DataFrame) -> DataFrame:
    """Per (Group, Period): rows and the exact decimal total of values."""
    return series.groupBy("Group", "Period").agg(
        F.count(F.lit(1)).alias("rows"), as_double(F.sum(plain_decimal("Data_value"))).alias("total_value")
    )


def month_share(series: DataFrame) -> DataFrame:
    """Per series, each calendar month's percentage of the series value over all years."""
    buckets = [(f"m{m:02d}", m) for m in range(1, 13)]
    return share_pivot(series, ["Series_reference"], month_number("Period"), plain_decimal("Data_value"), buckets)


def year_on_year(series: DataFrame) -> DataFrame:
    """Per series and month: the value, that of the same month a year before, and their index.

    Rows equal in all columns count once, since exports repeat rows.  Rows
    without a value or with a malformed period are left out.  An ``index`` of
    100 means no change; it is NULL without a value, or with zero, a year
    before.
    """
    year = F.regexp_extract("Period", PERIOD_PATTERN, 1).try_cast("int")
    rows = series.where(F.col("Period").rlike(PERIOD_PATTERN) & plain_decimal("Data_value").isNotNull()).distinct()
    monthly = rows.groupBy("Series_reference", F.make_date(year, month_number("Period"), F.lit(1)).alias("month")).agg(
        as_double(F.sum(plain_decimal("Data_value"))).alias("value")
    )
    months = F.year("month") * 12 + F.month("month")
    a_year_before = Window.partitionBy("Series_reference").orderBy(months).rangeBetween(-12, -12)
    return monthly.withColumn("year_earlier", F.first("value").over(a_year_before)).withColumn(
        "index", F.when(F.col("year_earlier") != 0, F.lit(100.0) * F.col("value") / F.col("year_earlier"))
    )


def _series(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "card_series")


def run_card_value_totals(spark: SparkSession, tables: str, table_output: str | None = None, csv_output: str | None = None) -> DataFrame:
    """Replace a table folder and a headerless CSV folder with the enriched rows.

    Both targets are overwritten whole, so a rerun after a stop leaves the
    same outputs.  Returns the rows as written to the table.
    """
    table_output = table_output or new_folder(spark, "card_values")
    csv_output = csv_output or new_folder(spark, "card_values_csv")
    enriched = card_values(_series(spark, tables))
    write_parquet(enriched, table_output, mode="overwrite")
    written = spark.read.parquet(table_output)
    write_csv(written, csv_output, header=False)
    return written


def run_card_top_values_preview(spark: SparkSession, tables: str) -> DataFrame:
    return top_values(_series(spark, tables))


def run_card_group_period_totals(spark: SparkSession, tables: str) -> DataFrame:
    return group_period_totals(_series(spark, tables))


def run_card_month_share(spark: SparkSession, tables: str) -> DataFrame:
    return month_share(_series(spark, tables))


def run_card_year_on_year(spark: SparkSession, tables: str) -> DataFrame:
    return year_on_year(_series(spark, tables))


CARD_VALUE_TOTALS_SQL = f"""
SELECT *, {double_sql('Data_value')} * {double_sql('Magnitude')} AS total_units_value
FROM card_series
"""

CARD_TOP_VALUES_PREVIEW_SQL = f"""
WITH v AS (SELECT Series_reference, Period, {double_sql('Data_value')} * {double_sql('Magnitude')} AS total_units_value
           FROM card_series)
SELECT CAST(row_number() OVER (ORDER BY total_units_value DESC, Series_reference, Period) AS INTEGER) AS rank,
       Series_reference, Period, total_units_value
FROM v WHERE total_units_value IS NOT NULL
ORDER BY total_units_value DESC, Series_reference, Period LIMIT 20
"""

CARD_GROUP_PERIOD_TOTALS_SQL = f"""
SELECT "Group", Period, CAST(count(*) AS BIGINT) AS rows, CAST(sum({decimal_sql('Data_value')}) AS DOUBLE) AS total_value
FROM card_series GROUP BY 1, 2
"""

_MONTH_SQL = (
    "CASE WHEN instr(Period, '.') > 0 THEN CASE WHEN split_part(Period, '.', -1) = '1' THEN 10 "
    "WHEN regexp_full_match(split_part(Period, '.', -1), '[0-9]{1,2}') THEN CAST(split_part(Period, '.', -1) AS INTEGER) END END"
)

_CARD_CELLS = ",\n       ".join(
    f"CASE WHEN sum(v) <> 0 THEN 100.0::DOUBLE * CAST(sum(CASE WHEN m = {m} THEN v ELSE 0 END) AS DOUBLE)"
    f" / CAST(sum(v) AS DOUBLE) END AS m{m:02d}"
    for m in range(1, 13)
)

CARD_MONTH_SHARE_SQL = f"""
WITH r AS (SELECT Series_reference, {_MONTH_SQL} AS m, {decimal_sql('Data_value')} AS v FROM card_series)
SELECT Series_reference,
       {_CARD_CELLS}
FROM r GROUP BY Series_reference
"""

CARD_YEAR_ON_YEAR_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_series WHERE regexp_full_match(Period, '[0-9]{{4}}\\.(0[1-9]|1[0-2]?)')),
m AS (SELECT Series_reference, make_date(CAST(Period[1:4] AS INTEGER), CASE Period[6:] WHEN '1' THEN 10 ELSE CAST(Period[6:] AS INTEGER) END, 1)
                 AS month,
             CAST(sum({decimal_sql('Data_value')}) AS DOUBLE) AS value
      FROM d GROUP BY 1, 2 HAVING value IS NOT NULL)
SELECT m.Series_reference, m.month, m.value, e.value AS year_earlier,
       CASE WHEN e.value <> 0 THEN 100.0::DOUBLE * m.value / e.value END AS index
FROM m LEFT JOIN m e ON e.Series_reference = m.Series_reference AND e.month = m.month - INTERVAL 1 YEAR
"""
