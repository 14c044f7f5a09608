"""Comparison helpers: run a job and compare it with reference SQL in DuckDB."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = [
    "book_catalog", "car_specs", "food_catalog", "grade_sheets", "student_grade", "farm_reports",
    "flight_stats", "case_rates", "link_pings", "transmitter_makers", "card_series", "widget_specs",
    "events",
]


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    return value


def multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def run_sql(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    columns, want = run_sql(sql, tables_dir)
    assert df.columns == columns
    got = multiset(df.collect())
    want = multiset(want)
    if got != want:
        a, b = set(got), set(want)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only job {list(a - b)[:3]}; only sql {list(b - a)[:3]}")


def rows_from_sql(spark, sql: str, tables_dir: str):
    return run_sql(sql, tables_dir)[1]
