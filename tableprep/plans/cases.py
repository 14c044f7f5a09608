"""Case rate jobs: parse event dates, quarantine bad dates, daily county peaks.

Event dates are text in ``yyyy/MM/dd HH:mm:ss``.  Text that does not fit the
pattern exactly or names an impossible date parses to NULL; the row is kept in
the parsed table and set aside by the quarantine job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import parse_date
from tableprep.plans.sql_fragments import COUNTY_SQL, EVENT_DATE_SQL
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import new_folder

EVENT_DATE_PATTERN = "yyyy/MM/dd HH:mm:ss"
_OUTER_SPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"


def county_key(column: str = "COUNTY") -> F.Column:
    """County with outer white space removed and upper-cased."""
    return F.upper(F.regexp_replace(F.col(column), _OUTER_SPACE, ""))


def event_dates(cases: DataFrame) -> DataFrame:
    """Replace ``EventDate`` text by the parsed ``EventDateParsed`` date."""
    return cases.withColumn("EventDateParsed", parse_date("EventDate", EVENT_DATE_PATTERN)).drop("EventDate")


def case_dates(cases: DataFrame) -> DataFrame:
    """The case command's report: rows with their parsed event date."""
    return event_dates(cases)


def county_daily_peak(cases: DataFrame) -> DataFrame:
    """Per county and event date: reports, highest and mean rate."""
    parsed = event_dates(cases).where(F.col("EventDateParsed").isNotNull())
    return parsed.groupBy(county_key().alias("county"), F.col("EventDateParsed").alias("event_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.max("P14_100k").alias("max_rate"),
        F.avg("P14_100k").alias("mean_rate"),
    )


def rate_quantiles(cases: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per county: exact report count and approximate quartiles of the rate.

    Quartiles come from a mergeable percentile sketch with rank error at
    most n / ``accuracy``; each is a rate that occurs in the data.
    """
    rates = cases.where(F.col("P14_100k").isNotNull())
    q = F.percentile_approx("P14_100k", [0.25, 0.5, 0.75], accuracy)
    return (
        rates.groupBy(county_key().alias("county"))
        .agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
        .select("county", "reports", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )


def county_variants(cases: DataFrame) -> DataFrame:
    """Counties written more than one way (case, outer white space), by the key of the daily peaks."""
    labels = cases.where(F.col("COUNTY").isNotNull()).groupBy(county_key().alias("county"))
    return labels.agg(F.count_distinct("COUNTY").alias("variants"), F.count(F.lit(1)).alias("rows")).where("variants > 1")


def area_trend(cases: DataFrame, days: int = 14) -> DataFrame:
    """Per local area and date: the mean rate, and its ratio to the latest rate at least ``days`` earlier.

    Each rate covers ``days`` days, so the two share none.  The window runs
    over one row per area and date, however many reports there are.
    """
    parsed = event_dates(cases).where(F.col("EventDateParsed").isNotNull() & F.col("P14_100k").isNotNull())
    daily = parsed.groupBy(F.col("LE_ID").alias("area_id"), F.col("EventDateParsed").alias("event_date")).agg(
        F.avg("P14_100k").alias("rate")
    )
    earlier = Window.partitionBy("area_id").orderBy(F.unix_date("event_date")).rangeBetween(Window.unboundedPreceding, -days)
    previous = daily.withColumn("previous", F.last(F.struct("event_date", "rate")).over(earlier))
    return previous.select(
        "area_id",
        "event_date",
        "rate",
        F.col("previous.event_date").alias("previous_date"),
        F.col("previous.rate").alias("previous_rate"),
        F.when(F.col("previous.rate") != 0, F.col("rate") / F.col("previous.rate")).alias("ratio"),
    )


def run_case_event_dates(spark: SparkSession, tables: str) -> DataFrame:
    return event_dates(read_named_table(spark, tables, "case_rates"))


def run_case_date_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write parsed rows and quarantined rows in one pass; return the quarantine.

    ``quality=good`` holds the parsed table, ``quality=bad`` whole rows whose
    date did not parse, with their original text.
    """
    output = output or new_folder(spark, "cases_checked")
    cases = read_named_table(spark, tables, "case_rates")
    parsed = cases.withColumn("EventDateParsed", parse_date("EventDate", EVENT_DATE_PATTERN))
    quality = F.when(F.col("EventDateParsed").isNull(), F.lit("bad")).otherwise(F.lit("good"))
    rows = parsed.withColumn("quality", quality)
    write_parquet(rows, output, partition_by=["quality"])
    written = spark.read.schema(rows.schema).parquet(output)
    return written.where(F.col("quality") == "bad").select("OBJECTID", "EventDate")


def run_case_county_daily_peak(spark: SparkSession, tables: str) -> DataFrame:
    return county_daily_peak(read_named_table(spark, tables, "case_rates"))


def run_case_county_variants(spark: SparkSession, tables: str) -> DataFrame:
    return county_variants(read_named_table(spark, tables, "case_rates"))


def run_case_area_trend(spark: SparkSession, tables: str) -> DataFrame:
    return area_trend(read_named_table(spark, tables, "case_rates"))


def run_case_rate_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return rate_quantiles(read_named_table(spark, tables, "case_rates"))


CASE_EVENT_DATES_SQL = f"""
SELECT OBJECTID, LE_ID, ENGLISH, COUNTY, GUID, P14_100k, {EVENT_DATE_SQL} AS EventDateParsed FROM case_rates
"""

CASE_DATE_QUARANTINE_SQL = f"""
SELECT OBJECTID, EventDate FROM case_rates WHERE ({EVENT_DATE_SQL}) IS NULL
"""

CASE_COUNTY_DAILY_PEAK_SQL = f"""
SELECT {COUNTY_SQL} AS county, {EVENT_DATE_SQL} AS event_date, CAST(count(*) AS BIGINT) AS reports,
       max(P14_100k) AS max_rate, avg(P14_100k) AS mean_rate
FROM case_rates WHERE ({EVENT_DATE_SQL}) IS NOT NULL GROUP BY 1, 2
"""

CASE_COUNTY_VARIANTS_SQL = f"""
SELECT {COUNTY_SQL} AS county, CAST(count(DISTINCT COUNTY) AS BIGINT) AS variants,
       CAST(count(*) AS BIGINT) AS rows
FROM case_rates WHERE COUNTY IS NOT NULL GROUP BY 1 HAVING count(DISTINCT COUNTY) > 1
"""

CASE_AREA_TREND_SQL = f"""
WITH r AS (SELECT LE_ID AS area_id, {EVENT_DATE_SQL} AS event_date, avg(P14_100k) AS rate
           FROM case_rates WHERE ({EVENT_DATE_SQL}) IS NOT NULL AND P14_100k IS NOT NULL GROUP BY 1, 2),
p AS (SELECT r.area_id, r.event_date, r.rate, max(q.event_date) AS previous_date
      FROM r LEFT JOIN r q ON q.area_id = r.area_id AND q.event_date <= r.event_date - 14 GROUP BY ALL)
SELECT p.area_id, p.event_date, p.rate, p.previous_date, q.rate AS previous_rate,
       CASE WHEN q.rate <> 0 THEN p.rate / q.rate END AS ratio
FROM p LEFT JOIN r q ON q.area_id = p.area_id AND q.event_date = p.previous_date
"""
