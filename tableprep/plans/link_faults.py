"""How overloads spread over the network: shared outages, the load over time, and probes to overloaded receivers.

All three build on the overload episodes and on probes as ``links`` reads them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import band
from tableprep.operators.timelines import join_latest, join_overlapping, running_aggregates
from tableprep.plans.links import BAND_BOUNDS, BAND_LABELS, LINK_OVERLOAD_EPISODES_SQL, category, incomplete, overload_episodes
from tableprep.plans.sql_fragments import INCOMPLETE_PROBE_SQL, PROBE_CATEGORY_SQL
from tableprep.sources.readers import read_named_table
from tableprep.sources.storage import cut_lineage

#: Two blocks of names meet with the links of about this many probes.
PROBES_PER_GROUP = 1 << 21


def receiver_state(pings: DataFrame) -> DataFrame:
    """Each complete probe with the latest earlier moment of its destination, to tell a slow link from a busy receiver.

    ``receiver_time`` is when the receiving transmitter last sent probes before
    this one, ``receiver_category`` the band of its highest ping then; both are
    NULL for a receiver that hadn't sent any.
    """
    complete = pings.where(~incomplete())
    moments = complete.groupBy("source", "probe_time").agg(F.max("ping").alias("ping"))
    probes = complete.select("source", "destination", "probe_time", category().alias("Category"))
    found = join_latest(
        probes, moments, ("destination", "probe_time"), ("source", "probe_time"), {"receiver_time": "probe_time", "receiver_ping": "ping"}
    )
    state = band("receiver_ping", BAND_BOUNDS, BAND_LABELS)
    return found.select(*probes.columns, "receiver_time", F.when(F.col("receiver_ping").isNotNull(), state).alias("receiver_category"))


def shared_overloads(pings: DataFrame) -> DataFrame:
    """Pairs of linked transmitters that were overloaded at the same time: how often, since when and for how long.

    An episode without recovery lasts to the latest probe.  Two names are
    linked by any probe between them.

    Transmitters are matched in blocks of names, so the many partners of a busy
    transmitter don't each receive its episodes.
    """
    latest = pings.agg(F.max("probe_time").alias("latest"))
    episodes = overload_episodes(pings).join(F.broadcast(latest))
    episodes = cut_lineage(episodes.select("source", "started", F.coalesce("recovered", "latest").alias("ended")), "episodes")
    linked = pings.where(F.col("source") != F.col("destination"))
    names = F.least("source", "destination").alias("transmitter_a"), F.greatest("source", "destination").alias("transmitter_b")
    blocks = max(4, math.ceil(math.sqrt(pings.count() / PROBES_PER_GROUP)))
    span = "started", "ended"
    shared = join_overlapping(episodes, episodes, ["source"], span, span, linked=linked.select(*names).distinct(), blocks=blocks)
    return shared.select(
        "transmitter_a", "transmitter_b", "overlaps", F.col("shared_from").alias("first_shared"), (F.col("shared_micros") / 1_000_000).alias("shared_seconds")
    )


def overload_timeline(pings: DataFrame) -> DataFrame:
    """How many transmitters are overloaded from each change on, and the most so far."""
    changes = overload_episodes(pings).select(
        F.inline(F.array(F.struct(F.col("started").alias("change_time"), F.lit(1).alias("up")), F.struct(F.col("recovered").alias("change_time"), F.lit(0).alias("up"))))
    )
    moments = changes.where("change_time IS NOT NULL").groupBy("change_time").agg(
        F.sum("up").alias("started"), F.sum(1 - F.col("up")).alias("recovered")
    )
    moments = moments.withColumn("change", F.col("started") - F.col("recovered"))
    load = running_aggregates(moments, ["change_time"], {"overloaded": ("sum", "change")})
    peak = running_aggregates(load, ["change_time"], {"peak": ("max", "overloaded")})
    return peak.select("change_time", "started", "recovered", "overloaded", "peak")


# -- jobs over a folder of tables -------------------------------------------------


def run_link_receiver_state(spark: SparkSession, tables: str) -> DataFrame:
    return receiver_state(read_named_table(spark, tables, "link_pings"))


def run_link_shared_overloads(spark: SparkSession, tables: str) -> DataFrame:
    return shared_overloads(read_named_table(spark, tables, "link_pings"))


def run_link_overload_timeline(spark: SparkSession, tables: str) -> DataFrame:
    return overload_timeline(read_named_table(spark, tables, "link_pings"))


# -- reference SQL ----------------------------------------------------------------

LINK_RECEIVER_STATE_SQL = f"""
WITH c AS (SELECT * FROM link_pings WHERE NOT {INCOMPLETE_PROBE_SQL}),
     s AS (SELECT source AS name, probe_time AS receiver_time, max(ping) AS top FROM c GROUP BY ALL)
SELECT source, destination, probe_time, {PROBE_CATEGORY_SQL} AS Category, receiver_time,
       CASE WHEN top <= 50 THEN 'ACPT' WHEN top <= 100 THEN 'CGTD' WHEN top > 100 THEN 'OVLD' END AS receiver_category
FROM c ASOF LEFT JOIN s ON s.name = c.destination AND c.probe_time > s.receiver_time
"""

LINK_SHARED_OVERLOADS_SQL = f"""
WITH e AS (
  SELECT source, started, coalesce(recovered, (SELECT max(probe_time) FROM link_pings)) AS ended FROM ({LINK_OVERLOAD_EPISODES_SQL})
),
l AS (SELECT DISTINCT least(source, destination) AS a, greatest(source, destination) AS b FROM link_pings WHERE source <> destination),
o AS (
  SELECT l.a, l.b, greatest(x.started, y.started) AS t, least(x.ended, y.ended) AS u
  FROM l JOIN e x ON x.source = l.a JOIN e y ON y.source = l.b AND x.started < y.ended AND y.started < x.ended
)
SELECT a AS transmitter_a, b AS transmitter_b, CAST(count(*) AS BIGINT) AS overlaps, min(t) AS first_shared,
       sum(date_diff('microsecond', t, u)) / 1000000 AS shared_seconds
FROM o WHERE t < u GROUP BY a, b
"""

LINK_OVERLOAD_TIMELINE_SQL = f"""
WITH e AS ({LINK_OVERLOAD_EPISODES_SQL}),
c AS (
  SELECT t AS change_time, CAST(sum(s) AS BIGINT) AS started, CAST(sum(r) AS BIGINT) AS recovered
  FROM (SELECT started AS t, 1 AS s, 0 AS r FROM e UNION ALL SELECT recovered, 0, 1 FROM e WHERE recovered IS NOT NULL) GROUP BY t
),
o AS (SELECT *, CAST(sum(started - recovered) OVER (ORDER BY change_time) AS BIGINT) AS overloaded FROM c)
SELECT *, CAST(max(overloaded) OVER (ORDER BY change_time) AS BIGINT) AS peak FROM o
"""
