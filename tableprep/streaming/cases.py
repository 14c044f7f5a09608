"""Streaming daily county peaks: case reports arrive as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tableprep.functions.columns import parse_date
from tableprep.plans.cases import EVENT_DATE_PATTERN, county_key
from tableprep.plans.sql_fragments import COUNTY_SQL, EVENT_DATE_SQL
from tableprep.sources.storage import new_folder
from tableprep.streaming.common import batch_writer, file_stream, latest_per_key, read_changes, run_to_end, table_files

CASE_SCHEMA = StructType(
    [
        StructField("OBJECTID", LongType()),
        StructField("LE_ID", IntegerType()),
        StructField("ENGLISH", StringType()),
        StructField("COUNTY", StringType()),
        StructField("GUID", StringType()),
        StructField("P14_100k", DoubleType()),
        StructField("EventDate", StringType()),
    ]
)


DAILY_KEYS, DAILY_VALUES = ["county", "event_date"], ["reports", "max_rate"]


def start_county_daily(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per county and event date, the running report count and peak rate.

    Reports may name any date in any order, so no watermark applies: the
    state holds one row per (county, day) seen.  Each batch upserts its
    changed groups into the batch log at ``output``.
    """
    cases = file_stream(spark, source, CASE_SCHEMA, file_pattern, max_files_per_trigger=max_files_per_trigger)
    parsed = cases.withColumn("__date", parse_date("EventDate", EVENT_DATE_PATTERN)).where(F.col("__date").isNotNull())
    daily = parsed.groupBy(county_key().alias("county"), F.col("__date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("reports"), F.max("P14_100k").alias("max_rate")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": interval}
    return (
        daily.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(output, DAILY_KEYS, DAILY_VALUES))
        .trigger(**trigger)
        .start()
    )


def read_county_daily(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_changes(spark, output), DAILY_KEYS, DAILY_VALUES)


def run_case_county_daily_stream(spark: SparkSession, tables: str) -> DataFrame:
    output = new_folder(spark, "county_daily")
    checkpoint = new_folder(spark, "county_daily_checkpoint")
    run_to_end(start_county_daily(spark, table_files(tables, "case_rates"), output, checkpoint))
    return read_county_daily(spark, output)


CASE_COUNTY_DAILY_STREAM_SQL = f"""
SELECT {COUNTY_SQL} AS county,
       {EVENT_DATE_SQL} AS event_date, CAST(count(*) AS BIGINT) AS reports, max(P14_100k) AS max_rate
FROM case_rates WHERE ({EVENT_DATE_SQL}) IS NOT NULL GROUP BY 1, 2
"""
