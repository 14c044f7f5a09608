"""Network probe jobs: banding, audits, vendor enrichment and link analytics.

Input is one row per probe (``source``, ``destination``, ``ping``,
``errors``, ``probe_time``) plus a small lookup of transmitter name prefixes
to manufacturers.  A probe is *complete* when none of the four measured
columns is NULL; incomplete probes are banded as errors rather than dropped.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import any_null, band, prefix
from tableprep.operators.aggregates import null_row_count
from tableprep.operators.graph import connected_components, hops_from
from tableprep.operators.joins import lookup
from tableprep.operators.shape import anomaly_rows, filter_equals
from tableprep.plans.sql_fragments import INCOMPLETE_PROBE_SQL, PROBE_PREFIX_SQL
from tableprep.sources.readers import read_named_table

# The measured columns; a NULL in any of them makes a probe incomplete.
MEASURED = ["source", "destination", "ping", "errors"]
# Ping bands: <= 50 ms accepted, <= 100 ms congested, above that overloaded.
BAND_BOUNDS = (50, 100)
BAND_LABELS = ("ACPT", "CGTD", "OVLD")
# Label for incomplete probes and for sources too short to carry a prefix.
INVALID = "ERR"
# A transmitter's manufacturer is keyed by the first three characters of its name.
PREFIX_LENGTH = 3


def incomplete() -> Column:
    return any_null(MEASURED)


def category() -> Column:
    """Ping band of a probe, ``ERR`` when the probe is incomplete."""
    return band("ping", BAND_BOUNDS, BAND_LABELS, invalid=incomplete(), invalid_label=INVALID)


def link_bands(pings: DataFrame) -> DataFrame:
    """``(Transmitter_id, Category)`` per probe; both ``ERR`` for an incomplete probe."""
    return pings.select(
        F.when(incomplete(), F.lit(INVALID)).otherwise(F.col("source")).alias("Transmitter_id"),
        category().alias("Category"),
    )


def link_null_row_count(pings: DataFrame) -> DataFrame:
    """One row: probes with a NULL in a measured column."""
    return null_row_count(pings, MEASURED)


def ping_anomalies(pings: DataFrame, condition: Column | None = None) -> DataFrame:
    """``(source, destination)`` of complete probes meeting ``condition`` (default ping <> 0)."""
    condition = F.col("ping") != 0 if condition is None else condition
    return anomaly_rows(pings, condition, ["source", "destination"], MEASURED)


def with_manufacturer(pings: DataFrame, makers: DataFrame) -> DataFrame:
    """Add ``Transmitter_id`` (source prefix) and ``Manufacturer`` from the lookup.

    A NULL or too-short source gives ``ERR`` in both; an unknown prefix a NULL
    manufacturer.  The lookup is small and shipped to every task.
    """
    key = prefix("source", PREFIX_LENGTH)
    enriched = lookup(pings.withColumn("__prefix", key), F.col("__prefix"), makers, "Transmitter_id", ["Manufacturer"])
    valid = F.col("__prefix").isNotNull()
    return enriched.withColumns(
        {
            "Transmitter_id": F.when(valid, F.col("__prefix")).otherwise(F.lit(INVALID)),
            "Manufacturer": F.when(valid, F.col("Manufacturer")).otherwise(F.lit(INVALID)),
        }
    ).drop("__prefix")


def transmitter_manufacturers(pings: DataFrame, makers: DataFrame) -> DataFrame:
    """``(Transmitter_id, Manufacturer)`` per probe; row count equals the probes'."""
    return with_manufacturer(pings.select("source"), makers).select("Transmitter_id", "Manufacturer")


def overloaded_links(pings: DataFrame) -> DataFrame:
    """Banded probes in the overloaded band."""
    return filter_equals(link_bands(pings), "Category", "OVLD")


def manufacturer_band_counts(pings: DataFrame, makers: DataFrame) -> DataFrame:
    """Per manufacturer (``ERR`` and NULL included), probes in each band and in total."""
    rows = with_manufacturer(pings.select(*MEASURED), makers).select("Manufacturer", category().alias("Category"))
    return rows.groupBy(F.col("Manufacturer").alias("manufacturer")).agg(
        *[F.count_if(F.col("Category") == F.lit(label)).alias(label.lower()) for label in (*BAND_LABELS, INVALID)],
        F.count(F.lit(1)).alias("total"),
    )


def error_rate_by_source(pings: DataFrame) -> DataFrame:
    """Per source over complete probes: probes, total errors, mean ping."""
    return (
        pings.where(~incomplete())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("probes"),
            F.sum("errors").cast("bigint").alias("errors_total"),
            F.avg("ping").alias("mean_ping"),
        )
    )


def ping_percentiles(pings: DataFrame, makers: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per manufacturer over complete probes: exact count, approximate p50 and p95.

    The percentile sketch is merged from per-task partial sketches; with the
    default accuracy the rank error is at most n / 1000, a tenth of the 1%
    a report needs, while each group's sketch stays small.
    """
    complete = with_manufacturer(pings.where(~incomplete()).select(*MEASURED), makers)
    return complete.groupBy(F.col("Manufacturer").alias("manufacturer")).agg(
        F.count(F.lit(1)).alias("probes"),
        F.percentile_approx("ping", 0.5, accuracy).alias("p50"),
        F.percentile_approx("ping", 0.95, accuracy).alias("p95"),
    )


def distinct_destinations(pings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per source: exact probes and an HyperLogLog++ estimate of distinct destinations.

    The sketch has a fixed size per group; a relative standard error of 2%
    keeps 95% of estimates within 4% while holding each buffer to a few KB.
    """
    return (
        pings.where(F.col("source").isNotNull() & F.col("destination").isNotNull())
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("probes"),
            F.approx_count_distinct("destination", rsd).alias("destinations"),
        )
    )


def heavy_hitter_sources(pings: DataFrame, fraction: str = "0.01") -> DataFrame:
    """Sources sending more than ``fraction`` of all probes, with their share.

    The threshold is compared exactly, as a decimal product of the total.
    """
    total = pings.count()
    threshold = F.lit(Decimal(fraction)) * F.lit(total)
    return (
        pings.where(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("probes"))
        .where(F.col("probes") > threshold)
        .select("source", "probes", (F.col("probes") / F.lit(float(total))).alias("share"))
    )


def network_report(pings: DataFrame, makers: DataFrame) -> dict[str, DataFrame]:
    """The network command's four outputs, each a DataFrame over the same probes.

    ``bands``: ``(Transmitter_id, Category)``; ``incomplete``: one-row count of
    incomplete probes; ``anomalies``: ``(source, destination)`` of complete
    probes with a non-zero ping; ``manufacturers``: ``(Transmitter_id,
    Manufacturer)``.
    """
    return {
        "bands": link_bands(pings),
        "incomplete": link_null_row_count(pings),
        "anomalies": ping_anomalies(pings),
        "manufacturers": transmitter_manufacturers(pings, makers),
    }


def report_summary(pings: DataFrame) -> DataFrame:
    """One monitoring row for a run of the network report, from a single scan.

    ``probes`` all rows; ``incomplete_rows`` rows missing a measured value;
    ``anomalies`` complete probes with a non-zero ping; ``overloaded`` complete
    probes above the congested bound; ``sources`` distinct non-NULL sources.
    """
    complete = ~incomplete()
    return pings.agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(incomplete()).alias("incomplete_rows"),
        F.count_if(complete & (F.col("ping") != 0)).alias("anomalies"),
        F.count_if(complete & (F.col("ping") > F.lit(BAND_BOUNDS[-1]))).alias("overloaded"),
        F.count_distinct("source").alias("sources"),
    )


def overload_episodes(pings: DataFrame) -> DataFrame:
    """When each source became overloaded, for how many moments, how badly, and when it recovered.

    All complete probes of a source at one time form a moment, judged by its
    highest ping.  An episode is an unbroken run of overloaded moments.

    Runs are found within each source's day first.  Only a day's first and
    last run can go on in another day, so those alone meet in one window a
    source, at most two rows a day, and a source with very many probes is
    shared out over its days.
    """
    complete = pings.where(~incomplete())
    moments = complete.groupBy("source", "probe_time").agg(F.max("ping").alias("ping")).select(
        "source", F.to_date("probe_time").alias("day"), "probe_time", "ping", (F.col("ping") > BAND_BOUNDS[-1]).alias("over")
    )
    by_time = Window.partitionBy("source", "day").orderBy("probe_time")
    turns = F.coalesce(F.col("over") != F.lag("over").over(by_time), F.lit(True))
    runs = (
        moments.withColumn("turn", turns.cast("int"))
        .withColumn("run", F.sum("turn").over(by_time))
        .groupBy("source", "day", "run", "over")
        .agg(
            F.min("probe_time").alias("started"),
            F.max("probe_time").alias("last_overloaded"),
            F.count(F.lit(1)).alias("moments"),
            F.max("ping").alias("peak_ping"),
        )
        .withColumn("recovered", F.lead("started").over(Window.partitionBy("source", "day").orderBy("run")))
    )
    episode = ["source", "started", "last_overloaded", "recovered", "moments", "peak_ping"]
    at_edge = (F.col("run") == 1) | F.col("recovered").isNull()
    by_start = Window.partitionBy("source").orderBy("started")
    # A day's later run never continues the one before it.
    begins = (F.col("run") > 1) | F.coalesce(F.col("over") != F.lag("over").over(by_start), F.lit(True))
    across_days = (
        runs.where(at_edge)
        .withColumns({"begin": begins.cast("int"), "recovered": F.coalesce("recovered", F.lead("started").over(by_start))})
        .withColumn("episode", F.sum("begin").over(by_start))
        .where("over")
        .groupBy("source", "episode")
        .agg(
            F.min("started").alias("started"),
            F.max("last_overloaded").alias("last_overloaded"),
            F.max_by("recovered", "started").alias("recovered"),
            F.sum("moments").alias("moments"),
            F.max("peak_ping").alias("peak_ping"),
        )
    )
    return runs.where(~at_edge & F.col("over")).select(*episode).unionByName(across_days.select(*episode))


def connected_groups(pings: DataFrame) -> DataFrame:
    """Each transmitter with the smallest name of its undirected connected network."""
    return connected_components(pings.select("source", "destination"), "source", "destination")


def hops_from_source(pings: DataFrame, start: str = "vxr1") -> DataFrame:
    """Fewest directed probe hops from ``start`` to each transmitter it reaches."""
    return hops_from(pings.select("source", "destination"), start, "source", "destination")


# -- jobs over a folder of tables -------------------------------------------------


def _pings(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "link_pings")


def _makers(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "transmitter_makers")


def run_link_bands(spark: SparkSession, tables: str) -> DataFrame:
    return link_bands(_pings(spark, tables))


def run_link_null_row_count(spark: SparkSession, tables: str) -> DataFrame:
    return link_null_row_count(_pings(spark, tables))


def run_link_ping_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    return ping_anomalies(_pings(spark, tables))


def run_transmitter_manufacturers(spark: SparkSession, tables: str) -> DataFrame:
    return transmitter_manufacturers(_pings(spark, tables), _makers(spark, tables))


def run_overloaded_links(spark: SparkSession, tables: str) -> DataFrame:
    return overloaded_links(_pings(spark, tables))


def run_manufacturer_band_counts(spark: SparkSession, tables: str) -> DataFrame:
    return manufacturer_band_counts(_pings(spark, tables), _makers(spark, tables))


def run_link_error_rate_by_source(spark: SparkSession, tables: str) -> DataFrame:
    return error_rate_by_source(_pings(spark, tables))


def run_link_ping_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return ping_percentiles(_pings(spark, tables), _makers(spark, tables))


def run_source_distinct_destinations(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_destinations(_pings(spark, tables))


def run_heavy_hitter_sources(spark: SparkSession, tables: str) -> DataFrame:
    return heavy_hitter_sources(_pings(spark, tables))


def run_link_report_summary(spark: SparkSession, tables: str) -> DataFrame:
    return report_summary(_pings(spark, tables))


def run_link_overload_episodes(spark: SparkSession, tables: str) -> DataFrame:
    return overload_episodes(_pings(spark, tables))


def run_link_connected_groups(spark: SparkSession, tables: str) -> DataFrame:
    return connected_groups(_pings(spark, tables))


def run_link_hops_from_source(spark: SparkSession, tables: str) -> DataFrame:
    return hops_from_source(_pings(spark, tables))


# -- reference SQL (DuckDB) over the raw tables, used to check the jobs ---------------

_INCOMPLETE_SQL = INCOMPLETE_PROBE_SQL

LINK_BANDS_SQL = f"""
SELECT CASE WHEN {_INCOMPLETE_SQL} THEN 'ERR' ELSE source END AS Transmitter_id,
       CASE WHEN {_INCOMPLETE_SQL} THEN 'ERR'
            WHEN ping <= 50 THEN 'ACPT' WHEN ping <= 100 THEN 'CGTD' ELSE 'OVLD' END AS Category
FROM link_pings
"""

LINK_NULL_ROW_COUNT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE {_INCOMPLETE_SQL}) AS BIGINT) AS incomplete_rows FROM link_pings
"""

LINK_PING_ANOMALIES_SQL = f"""
SELECT source, destination FROM link_pings WHERE NOT {_INCOMPLETE_SQL} AND ping <> 0
"""

_PREFIX_SQL = PROBE_PREFIX_SQL

TRANSMITTER_MANUFACTURERS_SQL = f"""
SELECT coalesce({_PREFIX_SQL}, 'ERR') AS Transmitter_id,
       CASE WHEN {_PREFIX_SQL} IS NULL THEN 'ERR' ELSE m.Manufacturer END AS Manufacturer
FROM link_pings p LEFT JOIN transmitter_makers m ON m.Transmitter_id = {_PREFIX_SQL}
"""

OVERLOADED_LINKS_SQL = f"""
SELECT source AS Transmitter_id, 'OVLD' AS Category
FROM link_pings WHERE NOT {_INCOMPLETE_SQL} AND ping > 100
"""

MANUFACTURER_BAND_COUNTS_SQL = f"""
WITH r AS (
  SELECT CASE WHEN {_PREFIX_SQL} IS NULL THEN 'ERR' ELSE m.Manufacturer END AS manufacturer,
         CASE WHEN p.source IS NULL OR p.destination IS NULL OR p.ping IS NULL OR p.errors IS NULL THEN 'ERR'
              WHEN p.ping <= 50 THEN 'ACPT' WHEN p.ping <= 100 THEN 'CGTD' ELSE 'OVLD' END AS category
  FROM link_pings p LEFT JOIN transmitter_makers m ON m.Transmitter_id = {_PREFIX_SQL}
)
SELECT manufacturer,
       CAST(count(*) FILTER (WHERE category = 'ACPT') AS BIGINT) AS acpt,
       CAST(count(*) FILTER (WHERE category = 'CGTD') AS BIGINT) AS cgtd,
       CAST(count(*) FILTER (WHERE category = 'OVLD') AS BIGINT) AS ovld,
       CAST(count(*) FILTER (WHERE category = 'ERR') AS BIGINT) AS err,
       CAST(count(*) AS BIGINT) AS total
FROM r GROUP BY manufacturer
"""

LINK_ERROR_RATE_BY_SOURCE_SQL = f"""
SELECT source, CAST(count(*) AS BIGINT) AS probes, CAST(sum(errors) AS BIGINT) AS errors_total,
       avg(ping) AS mean_ping
FROM link_pings WHERE NOT {_INCOMPLETE_SQL} GROUP BY source
"""

HEAVY_HITTER_SOURCES_SQL = """
WITH n AS (SELECT count(*) AS total FROM link_pings),
     s AS (SELECT source, count(*) AS probes FROM link_pings WHERE source IS NOT NULL GROUP BY source)
SELECT s.source, CAST(s.probes AS BIGINT) AS probes, CAST(s.probes AS DOUBLE) / CAST(n.total AS DOUBLE) AS share
FROM s, n WHERE s.probes * 100 > n.total
"""

LINK_REPORT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS probes,
       CAST(count(*) FILTER (WHERE {_INCOMPLETE_SQL}) AS BIGINT) AS incomplete_rows,
       CAST(count(*) FILTER (WHERE NOT {_INCOMPLETE_SQL} AND ping <> 0) AS BIGINT) AS anomalies,
       CAST(count(*) FILTER (WHERE NOT {_INCOMPLETE_SQL} AND ping > 100) AS BIGINT) AS overloaded,
       CAST(count(DISTINCT source) AS BIGINT) AS sources
FROM link_pings
"""

LINK_CONNECTED_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT source AS a, destination AS b FROM link_pings WHERE source IS NOT NULL AND destination IS NOT NULL
  UNION SELECT DISTINCT destination, source FROM link_pings WHERE source IS NOT NULL AND destination IS NOT NULL
),
lbl(name, g) USING KEY (name) AS (
  SELECT a, min(least(a, b)) FROM e GROUP BY a
  UNION
  SELECT e.a, min(l.g) FROM e JOIN lbl l ON l.name = e.b
  JOIN recurring.lbl cur ON cur.name = e.a
  GROUP BY e.a HAVING min(l.g) < min(cur.g)
)
SELECT name, g AS group_id FROM lbl
"""

LINK_HOPS_FROM_SOURCE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT source AS a, destination AS b FROM link_pings WHERE source IS NOT NULL AND destination IS NOT NULL
),
bfs(name, hops) USING KEY (name) AS (
  SELECT 'vxr1', 0
  UNION
  SELECT e.b, min(f.hops) + 1 FROM bfs f JOIN e ON e.a = f.name
  LEFT JOIN recurring.bfs seen ON seen.name = e.b
  WHERE seen.name IS NULL OR seen.hops > f.hops + 1
  GROUP BY e.b
)
SELECT name, CAST(hops AS INTEGER) AS hops FROM bfs
"""

LINK_OVERLOAD_EPISODES_SQL = f"""
WITH m AS (SELECT source, probe_time, max(ping) AS ping FROM link_pings WHERE NOT {_INCOMPLETE_SQL} GROUP BY ALL),
n AS (SELECT *, ping > 100 AS over, lead(probe_time) OVER s AS next_time,
             row_number() OVER s - row_number() OVER (PARTITION BY source, ping > 100 ORDER BY probe_time) AS run
      FROM m WINDOW s AS (PARTITION BY source ORDER BY probe_time))
SELECT source, min(probe_time) AS started, max(probe_time) AS last_overloaded, arg_max_null(next_time, probe_time) AS recovered,
       CAST(count(*) AS BIGINT) AS moments, max(ping) AS peak_ping
FROM n WHERE over GROUP BY source, run
"""
