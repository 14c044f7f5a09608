"""Table-level transforms and the network report on small tables built here."""

import datetime as dt

from pyspark.sql import functions as F

from tableprep.operators import (
    array_to_columns,
    band,
    derive_key,
    first_rows,
    load_counts_by_key,
    multiply_columns,
    parse_dates,
    prefix_key,
    recode_below,
    replace_text,
    split_column,
)
from tableprep.plans import links
from tableprep.sources import merge_sql
from tests.helpers import multiset


def test_grade_chain(spark):
    df = spark.createDataFrame([("Ann", "7 8 5 8 10 6"), ("Bo", "2 4"), ("Cy", None)], "name string, grades string")
    out = (
        df.transform(split_column, "grades", " ", "tokens")
        .transform(recode_below, "tokens", 6, "R")
        .transform(array_to_columns, "tokens", [f"g{i}" for i in range(1, 6)])
        .select("name", "g1", "g2", "g3", "g4", "g5")
    )
    assert multiset(out.collect()) == multiset(
        [("Ann", "7", "8", "R", "8", "10"), ("Bo", "R", "R", None, None, None), ("Cy", None, None, None, None, None)]
    )


def test_keys_text_and_prefix(spark):
    df = spark.createDataFrame([("Dune", "Herbert, F", "sci fi"), (None, "x", "a  b")], "t string, a string, g string")
    out = (
        df.transform(derive_key, "BookID", ["t", "a"])
        .transform(derive_key, "SubjectID", ["g"], suffix="_S")
        .transform(replace_text, "g", " ", "_")
        .transform(prefix_key, "a", 3, "p")
        .collect()
    )
    assert [(r["BookID"], r["SubjectID"], r["g"], r["p"]) for r in out] == [
        ("Dune_Herbert, F", "sci fi_S", "sci_fi", "Her"),
        (None, "a  b_S", "a__b", None),
    ]


def test_band_multiply_and_dates(spark):
    df = spark.createDataFrame(
        [("a", 50, "2462.5", "6", "2020/11/23 00:00:00"), (None, 101, "..", "3", "2021/1/5 00:00:00")],
        "s string, p int, v string, m string, d string",
    )
    out = (
        df.transform(band, "p", (50, 100), ("ACPT", "CGTD", "OVLD"), "Category", complete=["s", "p"])
        .transform(multiply_columns, "v", "m", "total")
        .transform(parse_dates, "d", "yyyy/MM/dd HH:mm:ss", "day")
        .collect()
    )
    assert [(r["Category"], r["total"], r["day"]) for r in out] == [
        ("ACPT", 14775.0, dt.date(2020, 11, 23)),
        ("ERR", None, None),
    ]


def test_first_rows_and_load_counts(spark):
    df = spark.range(10).toDF("x")
    assert [r["x"] for r in first_rows(df, 3, [F.col("x").desc()]).collect()] == [9, 8, 7]
    assert first_rows(df, 4).count() == 4
    stored = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "name string")
    incoming = spark.createDataFrame([("a",), ("c",), (None,)], "name string")
    row = load_counts_by_key(incoming, stored, ["name"]).collect()[0]
    assert (row["matched"], row["new_rows"]) == (2, 2)


def test_network_report_outputs(spark):
    # Probe rows made up for the test: a complete probe, an incomplete one and a short name.
    pings = spark.createDataFrame(
        [("ans1", "xty2", 200, 0), (None, None, None, None), (" ", "b", 75, 0), ("xty3", "a", 0, 1)],
        "source string, destination string, ping int, errors int",
    )
    makers = spark.createDataFrame([("ans", "Ans Co"), ("xty", "Xty Co")], "Transmitter_id string, Manufacturer string")
    report = links.network_report(pings, makers)
    assert multiset(report["bands"].collect()) == multiset([("ans1", "OVLD"), ("ERR", "ERR"), (" ", "CGTD"), ("xty3", "ACPT")])
    assert report["incomplete"].collect()[0][0] == 1
    assert multiset(report["anomalies"].collect()) == multiset([("ans1", "xty2"), (" ", "b")])
    assert multiset(report["manufacturers"].collect()) == multiset(
        [("ans", "Ans Co"), ("ERR", "ERR"), ("ERR", "ERR"), ("xty", "Xty Co")]
    )


def test_merge_statement_quotes_names():
    sql = merge_sql("student_grade", "student_grade_staging", ["name"], ["name", "grade_1"])
    assert sql.startswith("MERGE INTO student_grade t USING student_grade_staging s ON t.\"name\" = s.\"name\"")
    assert "WHEN MATCHED THEN UPDATE SET \"grade_1\" = s.\"grade_1\"" in sql
    assert sql.endswith("WHEN NOT MATCHED THEN INSERT (\"name\", \"grade_1\") VALUES (s.\"name\", s.\"grade_1\")")
