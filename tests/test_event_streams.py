"""Streams whose rows arrive day after day or in any order, stopped and restarted, against SQL over the whole table."""

import os
import random
import shutil

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tableprep.streaming import events
from tests.conftest import tables


def write_files(table, parts, folder):
    """One file for each part, with its rows in any order."""
    os.makedirs(folder)
    rng = random.Random(6)
    for i, rows in enumerate(parts):
        rng.shuffle(rows)
        pq.write_table(table.take(pa.array(rows, pa.int64())), f"{folder}/part-{i:03d}.parquet")


def first_days(name, time, days, folder):
    """The rows of a table's first days, as a table of its own and as one file a day."""
    table = pq.read_table(os.path.join(tables("odd"), f"{name}.parquet"))
    day = pc.floor_temporal(table[time], unit="day")
    order = sorted(set(d for d in day.to_pylist() if d))[:days]
    parts = [[i for i, d in enumerate(day.to_pylist()) if d == own] for own in order]
    write_files(table, parts, f"{folder}/all")
    pq.write_table(table.take(pa.array(sum(parts, []), pa.int64())), f"{folder}/{name}.parquet")


def rows_of(sql, name, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return db.sql(sql).fetchall(), db.sql


def test_a_batch_of_sessions_can_run_again(spark, scratch):
    write = events.session_writer(f"{scratch}/out", "6 hours")

    def hours(*some):
        rows = spark.createDataFrame([(1, h) for h in some], "user_id long, h int")
        return rows.selectExpr("user_id", "timestamp_ntz'2026-03-01' + make_interval(0, 0, 0, 0, h) AS ts")

    write(hours(0, 10), 0)
    for _ in range(2):
        write(hours(5), 1)
    rows = events.read_sessions(spark, f"{scratch}/out").selectExpr("hour(session_start)", "hour(session_end)", "events").collect()
    assert [tuple(r) for r in rows] == [(0, 10, 3)]
