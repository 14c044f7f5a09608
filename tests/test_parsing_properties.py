"""The text parsers against a Python reading of random strings."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.functions.columns import is_whole_number_below, parse_date, plain_decimal

PLAIN = re.compile(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+(\.[0-9]+)?)[ \t\n\x0b\f\r]*")
DATE = re.compile(r"([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def python_decimal(text):
    if text is None:
        return None
    m = PLAIN.fullmatch(text)
    return Decimal(m.group(1)) if m else None


def python_date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    y, mo, d, h, mi, s = (int(x) for x in DATE.fullmatch(text).groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s).date() if y >= 1 else None
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+- \t,aE", max_size=8),
    st.from_regex(r"\A[ ]?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?[ ]?\Z"),
)
date_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\Z"),
    st.from_regex(r"\A20[0-9]{2}/(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\Z"),
    st.text(alphabet="0123456789/: ", max_size=20),
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_plain_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(plain_decimal("t")).collect()]
    assert got == [python_decimal(t) for t in texts]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(date_text, min_size=1, max_size=40))
def test_parse_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [python_date(t) for t in texts]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.one_of(st.from_regex(r"\A[+-]?[0-9]{1,45}\Z"), st.text(alphabet="0123456789+-. A", max_size=6)), min_size=1, max_size=40))
def test_whole_number_below_matches_python(spark, tokens):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r[0] for r in df.select(is_whole_number_below(F.col("t"), 6)).collect()]
    want = [bool(re.fullmatch(r"[+-]?[0-9]+", t)) and int(t) < 6 for t in tokens]
    assert got == want
