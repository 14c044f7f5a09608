"""Streaming jobs on user events: sessions, and which clicks led to a purchase.

Events are ``event_id``, ``ts``, ``user_id`` and ``event_type``; rows without a
user or a time are left out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tableprep.sources.storage import new_folder
from tableprep.streaming.common import BATCH_COLUMN, batch_writer, event_time_utc, file_stream, latest_per_key, read_changes, run_to_end, table_files

EVENT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
    ]
)
EVENT_TABLE = "events"
SESSION_GAP = "6 hours"
SESSION_KEYS, SESSION_VALUES = ["user_id", "session_start"], ["session_end", "events"]
#: A click counts for the purchases of so long a time after it.
CLICK_REACH = "24 hours"
#: Events may be this late against the latest one.
LATENESS = "24 hours"


def _events(spark: SparkSession, source: str, file_pattern: str | None, max_files_per_trigger: int | None) -> DataFrame:
    events = file_stream(spark, source, EVENT_SCHEMA, file_pattern, max_files_per_trigger=max_files_per_trigger)
    return events.where("user_id IS NOT NULL AND ts IS NOT NULL")


def _trigger(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


# -- sessions ---------------------------------------------------------------------


def sessions(events: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Each user's sessions: events that follow each other less than ``gap`` apart."""
    grouped = events.groupBy("user_id", F.session_window("ts", gap))
    found = grouped.agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"))
    return found.select(*SESSION_KEYS, *SESSION_VALUES)


def merged_sessions(new: DataFrame, stored: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """What new sessions change in a table of stored ones: joined sessions, and with 0 events those that they replace.

    Only stored sessions of the new ones' users and times are looked at.  A
    window holds one user's sessions, not events.
    """
    reach = F.expr(f"INTERVAL {gap}")
    spans = new.groupBy("user_id").agg(F.min("session_start").alias("__from"), F.max("session_end").alias("__to"))
    near = stored.join(spans, "user_id").where((F.col("session_end") + reach > F.col("__from")) & (F.col("session_start") - reach < F.col("__to")))
    both = new.withColumn("stored", F.lit(False)).unionByName(near.select(*new.columns, F.lit(True).alias("stored")))
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    numbered = both.withColumn("first", F.coalesce(F.col("session_start") >= reached + reach, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("session", F.sum("first").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
        F.collect_set(F.when(F.col("stored"), F.col("session_start"))).alias("replaced"), F.bool_and("stored").alias("untouched"),
    ).where(~F.col("untouched"))
    gone = joined.select("user_id", "session_start", F.explode("replaced").alias("old")).where("old <> session_start")
    gone = gone.select("user_id", F.col("old").alias("session_start"), F.col("old").alias("session_end"), F.lit(0).cast("bigint").alias("events"))
    return joined.select(*new.columns).unionByName(gone)


def session_writer(output: str, gap: str = SESSION_GAP) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that logs what a batch of events changes in the table of sessions."""
    log = batch_writer(output, SESSION_KEYS, SESSION_VALUES)

    def write(events: DataFrame, batch_id: int) -> None:
        changes = sessions(events, gap)
        if batch_id:
            # A batch that runs again must not see what it wrote before.
            earlier = read_changes(events.sparkSession, output, before=batch_id).where(F.col(BATCH_COLUMN) < batch_id)
            changes = merged_sessions(changes, latest_per_key(earlier, SESSION_KEYS, SESSION_VALUES).where("events > 0"), gap)
        log(changes, batch_id)

    return write


def start_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    gap: str = SESSION_GAP,
    available_now: bool = True,
    interval: str = "1 minute",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of user sessions up to date, however late an event arrives.

    No event is too late, so nothing may be forgotten, and the result table
    itself is what is remembered: each batch forms its own sessions and joins
    them with the stored ones that they touch.
    """
    events = _events(spark, source, file_pattern, max_files_per_trigger)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(session_writer(output, gap))
    return writer.trigger(**_trigger(available_now, interval)).start()


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_changes(spark, output), SESSION_KEYS, SESSION_VALUES).where("events > 0")


# -- clicks and purchases ---------------------------------------------------------


def start_click_purchases(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each click with each purchase of its user in the next 24 hours, or with NULLs if there is none.

    Both sides are kept only as long as they can still match: the watermarks and
    the time limit of the join tell when a click stays without a purchase.
    """

    def side(kind: str, prefix: str, user: str) -> DataFrame:
        rows = _events(spark, source, file_pattern, max_files_per_trigger).where(F.col("event_type") == kind)
        event = event_time_utc("ts").alias(f"{prefix}_event")
        return rows.select(F.col("user_id").alias(user), F.col("event_id").alias(f"{prefix}_id"), F.col("ts").alias(f"{prefix}_time"), event).withWatermark(
            f"{prefix}_event", LATENESS
        )

    in_reach = F.expr(f"buyer = user_id AND purchase_event >= click_event AND purchase_event <= click_event + INTERVAL {CLICK_REACH}")
    pairs = side("click", "click", "user_id").join(side("purchase", "purchase", "buyer"), in_reach, "left_outer")
    return (
        pairs.select("user_id", "click_id", "click_time", "purchase_id", "purchase_time").writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint).trigger(**_trigger(available_now, interval)).start()
    )


def read_click_purchases(spark: SparkSession, output: str) -> DataFrame:
    schema = "user_id bigint, click_id bigint, click_time timestamp_ntz, purchase_id bigint, purchase_time timestamp_ntz"
    return spark.read.schema(schema).parquet(output)


# -- jobs over a folder of tables -------------------------------------------------


def run_user_sessions_stream(spark: SparkSession, tables: str) -> DataFrame:
    output = new_folder(spark, "sessions")
    run_to_end(start_sessions(spark, table_files(tables, EVENT_TABLE), output, new_folder(spark, "sessions_progress")))
    return read_sessions(spark, output)


def run_click_purchases_stream(spark: SparkSession, tables: str) -> DataFrame:
    output = new_folder(spark, "click_purchases")
    run_to_end(start_click_purchases(spark, table_files(tables, EVENT_TABLE), output, new_folder(spark, "click_progress")))
    return read_click_purchases(spark, output)


# -- reference SQL ----------------------------------------------------------------

USER_SESSIONS_STREAM_SQL = """
WITH e AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (
  SELECT user_id, ts, count(*) FILTER (WHERE before IS NULL OR ts >= before + INTERVAL 6 HOUR)
    OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM e
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events FROM n GROUP BY user_id, session
"""

#: Clicks of the last days can still get a purchase, so the stream reports those without one later.
CLICK_PURCHASES_SQL = """
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_time, p.event_id AS purchase_id, p.ts AS purchase_time
FROM (FROM events WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL) c
LEFT JOIN (FROM events WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
"""
