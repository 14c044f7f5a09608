"""Active transmitters per day, week and month, from daily summaries that are stored once and combined later.

A summary holds a day's number of probes and a sketch of its sources: the
smallest hashes of their names, 64 kB at most, however many there are.  Sketches
unite without counting a source twice, so a month never reads the probes again,
and a day whose probes are added again keeps its estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import finished_folders, new_folder

#: Logarithm of the number of hashes that a sketch keeps: up to 8,192 sources are counted exactly, more with an error of about 1%.
HASHES = 13
PERIODS = {"day": "day", "week": "to_date(date_trunc('week', day))", "month": "to_date(date_trunc('month', day))"}


def day_summaries(pings: DataFrame) -> DataFrame:
    """One row per day of ``probe_time``: the day, its ``probes`` with a source, and the sketch ``sources``."""
    named = pings.where("source IS NOT NULL AND probe_time IS NOT NULL")
    return named.groupBy(F.to_date("probe_time").alias("day")).agg(F.count(F.lit(1)).alias("probes"), F.theta_sketch_agg("source", HASHES).alias("sources"))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest version of the stored summaries, None before the first."""
    versions = finished_folders(spark, f"{folder}/version=*")
    return spark.read.parquet(versions[-1]) if versions else None


def add_to_summaries(spark: SparkSession, pings: DataFrame, folder: str) -> None:
    """Adds probes, late ones too, to the summaries of their days.

    The table of summaries is written whole as a new version, so a stop leaves
    the version before it in place.
    """
    summaries, stored = day_summaries(pings), stored_summaries(spark, folder)
    if stored is not None:
        both = stored.unionByName(summaries)
        summaries = both.groupBy("day").agg(F.sum("probes").alias("probes"), F.theta_union_agg("sources", HASHES).alias("sources"))
    version = len(finished_folders(spark, f"{folder}/version=*"))
    write_parquet(summaries.coalesce(1), f"{folder}/version={version:06d}", mode="overwrite")


def active_sources(summaries: DataFrame) -> DataFrame:
    """``probes`` and estimated distinct ``sources`` of each day, week (from Monday) and month, from summaries alone."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.expr(start).alias("period_start")) for name, start in PERIODS.items()])
    rows = summaries.select("probes", "sources", F.inline(periods))
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sources", HASHES))
    return rows.groupBy("period", "period_start").agg(F.sum("probes").alias("probes"), estimate.alias("sources"))


def measured_errors(pings: DataFrame, report: DataFrame) -> DataFrame:
    """A report of ``active_sources`` with the exact ``counted`` sources of each period and the estimate's ``error`` as a share of them."""
    days = pings.where("source IS NOT NULL").select("source", F.to_date("probe_time").alias("day")).distinct()
    periods = F.array(*[F.struct(F.lit(name).alias("period"), F.expr(start).alias("period_start")) for name, start in PERIODS.items()])
    exact = days.select("source", F.inline(periods)).distinct().groupBy("period", "period_start").agg(F.count(F.lit(1)).alias("counted"))
    return report.join(exact, ["period", "period_start"]).withColumn("error", F.abs(F.col("sources") - F.col("counted")) / F.col("counted"))


def run_link_active_sources(spark: SparkSession, tables: str) -> DataFrame:
    folder = new_folder(spark, "active_sources")
    add_to_summaries(spark, read_named_table(spark, tables, "link_pings"), folder)
    return active_sources(stored_summaries(spark, folder))
