"""Alerts on the state of transmitters: overloaded, recovered or silent, each reported once.

Probes of one source can arrive in any order within the lateness bound, so they
wait in the source's state until the watermark has passed them.  A timer in
event time then judges them in order; it also fires for a source that sends
nothing more, which is how silence is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tableprep.functions.columns import wall_clock_micros
from tableprep.plans.links import BAND_BOUNDS, LINK_OVERLOAD_EPISODES_SQL, incomplete
from tableprep.plans.sql_fragments import INCOMPLETE_PROBE_SQL
from tableprep.sources.storage import new_folder
from tableprep.streaming.common import event_time_utc, file_stream, run_to_end, table_files
from tableprep.streaming.links import LATENESS, PROBE_SCHEMA, PROBE_TABLE

#: A source is silent when so many hours pass after a moment without another.
SILENT_HOURS = 24
_SILENT = SILENT_HOURS * 3600 * 1_000_000
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SourceAlerts(StatefulProcessor):
    """Keeps a source's waiting moments (time and highest ping) and what was last known of it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._state = handle.getValueState("source", "times array<bigint>, pings array<int>, last bigint, over boolean, silent boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        known = self._state.get()
        times, pings, *judged = known or ([], [], None, False, False)
        waiting = dict(zip(times, pings, strict=True))
        for row in rows:
            waiting[row["micros"]] = max(row["ping"], waiting.get(row["micros"], row["ping"]))
        # A timer for the earliest moment is there already if it waited before.
        if not times or min(waiting) < min(times):
            self._handle.registerTimer(min(waiting) // 1000 + 1)
        self._state.update((list(waiting), list(waiting.values()), *judged))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        times, pings, last, over, silent = self._state.get()
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = sorted(zip(times, pings, strict=True))
        alerts = []
        while waiting and waiting[0][0] <= passed:
            time, ping = waiting.pop(0)
            if last is not None and time > last + _SILENT and not silent:
                alerts.append(("silent", last + _SILENT))
            if (ping > BAND_BOUNDS[-1]) != over:
                over = not over
                alerts.append(("overloaded" if over else "recovered", time))
            last, silent = time, False
        if last is not None and not silent and last + _SILENT <= passed:
            alerts.append(("silent", last + _SILENT))
            silent = True
        following = [time for time, _ in waiting[:1]] + ([last + _SILENT] if last is not None and not silent else [])
        if following:
            self._handle.registerTimer(min(following) // 1000 + 1)
        self._state.update(([t for t, _ in waiting], [p for _, p in waiting], last, over, silent))
        return iter([Row(source=key[0], alert=alert, micros=time) for alert, time in alerts])

    def close(self) -> None:
        pass


def start_state_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = LATENESS,
    available_now: bool = True,
    interval: str = "1 minute",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert to ``output`` when a transmitter becomes overloaded, recovers or falls silent.

    ``alert_time`` is when that happened, not when it was noticed: an alert
    comes out once the watermark has passed its time.  The state of a source is
    its probes within the lateness bound and one row on its last moment.
    """
    probes = file_stream(spark, source, PROBE_SCHEMA, file_pattern, max_files_per_trigger=max_files_per_trigger)
    moments = probes.where(~incomplete()).select("source", "ping", wall_clock_micros("probe_time").alias("micros"), event_time_utc("probe_time").alias("event"))
    # Timers are kept in the RocksDB state store; the session's own choice is put back once the query has its copy.
    before = spark.conf.get(_PROVIDER, None)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        alerts = moments.withWatermark("event", lateness).groupBy("source").transformWithState(
            SourceAlerts(), "source string, alert string, micros bigint", "Append", "EventTime"
        )
        time = F.expr("timestamp_ntz'1970-01-01' + make_dt_interval(0, 0, 0, micros / 1000000BD)")
        return (
            alerts.select("source", "alert", time.alias("alert_time")).writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**({"availableNow": True} if available_now else {"processingTime": interval})).start()
        )
    finally:
        if before is None:
            spark.conf.unset(_PROVIDER)
        else:
            spark.conf.set(_PROVIDER, before)


def run_link_state_alerts_stream(spark: SparkSession, tables: str) -> DataFrame:
    output = new_folder(spark, "state_alerts")
    run_to_end(start_state_alerts(spark, table_files(tables, PROBE_TABLE), output, new_folder(spark, "state_alerts_progress")))
    return spark.read.schema("source string, alert string, alert_time timestamp_ntz").parquet(output)


# -- reference SQL ----------------------------------------------------------------

#: All alerts up to the latest probe; the stream reports those of the last day or two later.
STATE_ALERTS_SQL = f"""
WITH m AS (SELECT DISTINCT source, probe_time AS t FROM link_pings WHERE NOT {INCOMPLETE_PROBE_SQL}),
s AS (SELECT source, t + INTERVAL 24 HOUR AS t, lead(t) OVER (PARTITION BY source ORDER BY t) AS following FROM m),
e AS ({LINK_OVERLOAD_EPISODES_SQL})
SELECT source, 'overloaded' AS alert, started AS alert_time FROM e
UNION ALL SELECT source, 'recovered', recovered FROM e WHERE recovered IS NOT NULL
UNION ALL SELECT source, 'silent', t FROM s WHERE (following IS NULL OR following > t) AND t <= (SELECT max(probe_time) FROM link_pings)
"""
