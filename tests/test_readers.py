"""Readers and writers through real files in a new folder."""

import os

import pytest
from tableprep.sources import ensure_not_input, read_by_format, read_csv, write_csv, write_parquet
from tests.helpers import multiset


def test_write_csv_is_headerless_with_empty_nulls(spark, scratch):
    df = spark.createDataFrame([("a", None, 1.5), ("b,c", "", None)], "x string, y string, z double").coalesce(1)
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines() == ["a,,1.5", '"b,c","",']


def test_sinks_refuse_to_overwrite_their_input(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        ensure_not_input(df, path)
    with pytest.raises(ValueError):
        write_parquet(df, path, mode="overwrite")


def test_overwrite_guard_sees_through_spellings_of_a_path(spark, scratch):
    path = os.path.join(scratch, "a table")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    for spelling in (os.path.relpath(path), f"file:{path}", f"{scratch}/./a table/", scratch):
        for write in (write_parquet, write_csv):
            with pytest.raises(ValueError):
                write(df, spelling, mode="overwrite")
    assert spark.read.parquet(path).count() == 3


def test_csv_keeps_outer_white_space(spark, scratch):
    path = os.path.join(scratch, "spaced")
    rows = [(" 412.3", "x "), ("\t", None), ("", "\ue000")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), path, header=True)
    assert multiset(read_csv(spark, path).collect()) == multiset(rows)


def test_database_scan_can_be_split():
    from tableprep.sources.readers import read_jdbc_where_in

    class Recorder:
        """Stands in for a session; no database is used."""

        read = property(lambda self: self)

        def jdbc(self, url, table, **options):
            self.options = options
            return self

        def where(self, condition):
            return self

    session = Recorder()
    read_jdbc_where_in(session, "jdbc:none", "t", "name", [], split=("id", 1, 900, 6))
    assert session.options == {"properties": {}, "column": "id", "lowerBound": 1, "upperBound": 900, "numPartitions": 6}


def test_read_csv_all_text(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    with open(path, "w") as f:
        f.write("a,b\n1,2.5\n,x\n")
    df = read_csv(spark, path)
    assert df.dtypes == [("a", "string"), ("b", "string")]
    assert multiset(df.collect()) == multiset([("1", "2.5"), (None, "x")])


def test_multi_line_json_through_dispatch(spark, scratch):
    path = os.path.join(scratch, "doc.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('[\n {"name": "a",\n  "wins": [["x"]]},\n {"name": "b", "wins": []}\n]\n')
    df = read_by_format(spark, path, "Json", multi_line=True)
    assert multiset(df.collect()) == multiset([("a", [["x"]]), ("b", [])])
