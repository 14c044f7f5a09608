"""Column expressions on small hand-built rows, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tableprep.functions.columns import (
    any_null,
    band,
    concat_key,
    month_number,
    parse_date,
    plain_decimal,
    plain_double,
    prefix,
    recode_below,
    split_tokens,
)


def values(df, expr):
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_plain_decimal_reads_only_plain_numbers(spark):
    texts = [" 312.4", "1,204.50", "n/a", "-", "", None, "+5", "-0.50", "12.", ".5", "1e3", "\t7\n", "0012.300"]
    df = spark.createDataFrame([(t,) for t in texts], "a string")
    got = values(df, plain_decimal("a"))
    want = [Decimal("312.4"), None, None, None, None, None, Decimal("5"), Decimal("-0.5"), None, None, None,
            Decimal("7"), Decimal("12.3")]
    assert got == want


def test_amounts_are_exact_or_refused(spark):
    exact = ["12345678901234567890123456.123456789012", "-0000000000000000000000000000007.5", "1.50000000000000000000"]
    df = spark.createDataFrame([(t,) for t in exact], "a string")
    assert values(df, plain_decimal("a")) == [Decimal(t) for t in exact]
    for text in ("1234567890123456789012345678", "0.1234567890123"):
        long = spark.createDataFrame([(text,)], "a string")
        with pytest.raises(Exception, match=text):
            long.select(plain_decimal("a").alias("v")).collect()


def test_plain_double_keeps_unrounded_products(spark):
    df = spark.createDataFrame([("9043.7", "3"), ("181.25", "4"), ("..", "6"), ("C", None)], "v string, m string")
    got = values(df, plain_double("v") * plain_double("m"))
    assert got[0] == 9043.7 * 3 and got[1] == 725.0 and got[2] is None and got[3] is None


def test_concat_key_never_partial(spark):
    df = spark.createDataFrame([("Title, with comma", "Last, First"), (None, "x"), ("t", None)], "t string, a string")
    assert values(df, concat_key(F.col("t"), "_", F.col("a"))) == ["Title, with comma_Last, First", None, None]


def test_prefix_needs_full_length(spark):
    df = spark.createDataFrame([("ans1",), ("aa",), (" ",), (None,), ("xty",), ("Ünï9",)], "s string")
    assert values(df, prefix("s", 3)) == ["ans", None, None, None, "xty", "Ünï"]


def test_band_edges_and_invalid(spark):
    df = spark.createDataFrame([(50, 1), (51, 1), (100, 1), (101, 1), (0, 1), (None, 1), (10, None)], "p int, e int")
    got = values(df, band("p", (50, 100), ("ACPT", "CGTD", "OVLD"), invalid=any_null(["p", "e"])))
    assert got == ["ACPT", "CGTD", "CGTD", "OVLD", "ACPT", "ERR", "ERR"]


def test_split_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("3 5 9 8 6 4 ",), ("2  4",), (None,), ("",)], "g string")
    assert values(df, split_tokens("g")) == [["3", "5", "9", "8", "6", "4", ""], ["2", "", "4"], None, [""]]


def test_recode_below_pass_mark(spark):
    df = spark.createDataFrame(
        [("7 8 5 8 10 6",), ("+05 -0 06 7.5 A  -99999999999999999999999999999999999999999",)], "g string"
    )
    got = values(df, recode_below(split_tokens("g"), 6, "R"))
    assert got[0] == ["7", "8", "R", "8", "10", "6"]
    assert got[1] == ["R", "R", "06", "7.5", "A", "", "R"]


def test_parse_date_is_strict(spark):
    texts = ["2020/11/23 00:00:00", "2021/02/30 00:00:00", "2021/13/01 00:00:00", "2021/1/5 00:00:00",
             "2021/01/05", "", None, "2020/02/29 10:11:12", " 2021/01/05 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = values(df, parse_date("d"))
    assert got == [dt.date(2020, 11, 23), None, None, None, None, None, None, dt.date(2020, 2, 29), None]


def test_month_number_of_periods(spark):
    df = spark.createDataFrame([(p,) for p in ["2020.03", "2020.1", "2020.10", "2020.12", "2020", "2020.13", None]], "p string")
    assert values(df, month_number("p")) == [3, 10, 10, 12, None, None, None]
