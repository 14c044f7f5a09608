"""Streaming jobs over a table stored as a folder of files, as large tables are."""

import datetime as dt

from tableprep.streaming import cases
from tests.helpers import multiset


def test_county_peaks_of_a_table_in_several_files(spark, scratch):
    rows = [(i, 1, "Area", " cork " if i % 2 else "Cork", f"g{i}", float(i), "2021/01/02 00:00:00") for i in range(6)]
    spark.createDataFrame(rows, cases.CASE_SCHEMA).repartition(3).write.parquet(f"{scratch}/case_rates.parquet")
    got = cases.run_case_county_daily_stream(spark, scratch).collect()
    assert multiset(got) == [("CORK", dt.date(2021, 1, 2), 6, 5.0)]
