"""Operators on small tables built by the tests, with repeated and NULL keys."""

from pyspark.sql import functions as F

from tableprep.operators import (
    anomaly_rows,
    column_totals,
    count_share_pivot,
    drop_columns,
    fits_broadcast,
    load_counts,
    lookup,
    matched_rows,
    new_rows,
    null_row_count,
    partition_profile,
    rebalance,
    rename_columns,
    select_as,
    share_pivot,
    sort_rows,
    to_records,
    top_rows,
    upsert,
)
from tests.helpers import multiset

STORED = [(1, "Ann", "7"), (2, "Bob", "8"), (3, "Bob", "9"), (4, None, "5"), (5, "O'Hara", "6")]
INCOMING = [("Bob", "10"), ("Cy", "4"), ("Cy", "5"), (None, "1"), ("Dee", None), ("O'Hara", "9")]


def stored(spark):
    return spark.createDataFrame(STORED, "id bigint, name string, g string")


def incoming(spark):
    return spark.createDataFrame(INCOMING, "name string, g string")


def test_dotted_names_are_literal(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, `c d` int, e int")
    assert select_as(df, {"a.b": "x", "c d": "y"}).columns == ["x", "y"]
    assert drop_columns(df, ["a.b", "a.b", "missing"]).columns == ["c d", "e"]
    assert rename_columns(df, {"c d": "cd", "zz": "q"}).columns == ["a.b", "cd", "e"]


def test_to_records_follows_schema_order(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField("b", StringType()), StructField("a", StringType())])
    df = spark.createDataFrame([("1", "2")], "x string, y string")
    assert to_records(df, schema, {"a": "x", "b": "y"}).collect()[0].asDict() == {"b": "2", "a": "1"}


def test_new_and_matched_rows(spark):
    s, i = stored(spark), incoming(spark)
    new = multiset(new_rows(i, s, ["name"]).collect())
    assert new == multiset([("Cy", "4"), ("Cy", "5"), (None, "1"), ("Dee", None)])
    matched = multiset(matched_rows(s, i, ["name"]).collect())
    assert matched == multiset([(2, "Bob", "8"), (3, "Bob", "9"), (5, "O'Hara", "6")])
    counts = load_counts(matched_rows(s, i, ["name"]), new_rows(i, s, ["name"])).collect()[0]
    assert (counts["matched"], counts["new_rows"]) == (3, 4)


def test_load_counts_of_empty_sets(spark):
    empty = spark.createDataFrame([], "x int")
    row = load_counts(empty, empty).collect()[0]
    assert (row["matched"], row["new_rows"]) == (0, 0)


def test_upsert_updates_inserts_and_rejects(spark):
    merged, rejected = upsert(stored(spark), incoming(spark), ["name"], id_column="id", next_id=100)
    rows = {(r["name"], r["g"]): r["id"] for r in merged.collect()}
    assert rows[("Bob", "10")] in (2, 3) and len([k for k in rows if k[0] == "Bob"]) == 1
    bobs = [r for r in merged.collect() if r["name"] == "Bob"]
    assert sorted(r["id"] for r in bobs) == [2, 3] and all(r["g"] == "10" for r in bobs)
    assert rows[("O'Hara", "9")] == 5
    assert rows[("Dee", None)] >= 100
    assert ("Cy", "4") not in rows and ("Cy", "5") not in rows
    assert rows[("Ann", "7")] == 1 and rows[(None, "5")] == 4
    assert multiset(rejected.collect()) == multiset([("Cy", "4"), ("Cy", "5"), (None, "1")])
    ids = [r["id"] for r in merged.collect()]
    assert len(ids) == len(set(ids)) == 6


def test_upsert_twice_equals_once(spark):
    once, _ = upsert(stored(spark), incoming(spark), ["name"], id_column="id", next_id=100)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice, _ = upsert(once, incoming(spark), ["name"], id_column="id", next_id=1000)
    assert multiset(once.collect()) == multiset(twice.collect())


def test_lookup_falls_back_to_a_shuffle_join(spark):
    df = spark.createDataFrame([("ans1",), ("zzz9",)], "s string")
    dim = spark.createDataFrame([("ans", "A")], "k string, v string")
    out = lookup(df, F.substring("s", 1, 3), dim, "k", ["v"], max_broadcast_rows=0)
    assert multiset(out.collect()) == multiset([("ans1", "A"), ("zzz9", None)])


def test_lookup_keeps_row_count_and_broadcasts(spark):
    df = spark.createDataFrame([("ans1",), ("xx",), (None,), ("zzz9",), ("ans2",)], "s string")
    dim = spark.createDataFrame([("ans", "A"), ("ans", "A again"), ("xty", "X")], "k string, v string")
    out = lookup(df, F.substring("s", 1, 3), dim, "k", ["v"])
    assert out.count() == df.count()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert fits_broadcast(dim, 3) and not fits_broadcast(dim, 2)
    assert not fits_broadcast(dim, 3, max_bytes=20)


def test_share_pivot_cells(spark):
    df = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 10), ("a", 3, 80), ("a", 13, 100), ("b", 1, 0), ("c", 2, None)],
        "k string, m int, v int",
    )
    out = {r["k"]: r for r in share_pivot(df, ["k"], F.col("m"), F.col("v"), [("m1", 1), ("m2", 2), ("m3", 3)]).collect()}
    assert (out["a"]["m1"], out["a"]["m2"], out["a"]["m3"]) == (10.0, 0.0, 40.0)
    assert out["b"]["m1"] is None and out["c"]["m2"] is None


def test_count_share_pivot(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", None), ("a", "x")], "k string, f string")
    row = count_share_pivot(df, ["k"], F.col("f"), [("x", "x"), ("z", "z")]).collect()[0]
    assert (row["x"], row["z"]) == (50.0, 0.0)


def test_totals_and_null_counts(spark):
    df = spark.createDataFrame([(1, None), (2, 3), (None, None)], "a int, b int")
    assert column_totals(df, ["a", "b"]).collect()[0].asDict() == {"a": 3, "b": 3}
    assert null_row_count(df).collect()[0][0] == 2
    assert column_totals(df.where(F.lit(False)), ["a"]).collect()[0][0] is None


def test_anomaly_rows_keep_repeats(spark):
    df = spark.createDataFrame([("a", "b", 1), ("a", "b", 1), ("a", None, 5), ("c", "d", 0)], "s string, d string, p int")
    assert anomaly_rows(df, F.col("p") != 0, ["s", "d"]).count() == 2


def test_sort_rows_range_partitions(spark):
    df = spark.createDataFrame([(float(v) if v is not None else None,) for v in [5, 3, None, 9, 1, 7, 3, 8]], "x double")
    parts = sort_rows(df, [F.col("x").asc_nulls_first()], partitions=3)
    chunks = parts.rdd.glom().collect()
    flat = [r[0] for chunk in chunks for r in chunk]
    assert flat[0] is None and flat[1:] == sorted(v for v in flat[1:])
    assert sort_rows(df, ["x"]).collect()[0][0] is None


def test_top_rows_ranks(spark):
    df = spark.createDataFrame([(v,) for v in [5, 9, 9, 1, None]], "x int")
    out = top_rows(df.where(F.col("x").isNotNull()), 3, [F.col("x").desc()]).collect()
    assert [(r["rank"], r["x"]) for r in out] == [(1, 9), (2, 9), (3, 5)]


def test_rebalance_keeps_rows(spark):
    df = spark.range(0, 1000).toDF("x")
    again = rebalance(df, 7)
    assert multiset(again.collect()) == multiset(df.collect())
    profile = partition_profile(again).collect()
    assert sum(r["rows"] for r in profile) == 1000 and len(profile) == 7


def test_spelling_variants(spark):
    from tableprep.operators import spelling_variants

    df = spark.createDataFrame(
        [("Herbs",), (" Herbs",), ("HERBS",), ("herbs\t",), ("Herbs",), ("Fruit  Trees",), ("fruit trees",), ("Nuts",), (None,)],
        "g string",
    )
    out = {r["normalised"]: (r["variants"], r["rows"]) for r in spelling_variants(df, "g").collect()}
    assert out == {"herbs": (4, 5), "fruit trees": (2, 2)}


def test_numbered_rows_have_no_gaps_however_their_files_are_split(spark):
    from tableprep.operators import number_rows

    numbered = number_rows(spark.range(0, 1000, numPartitions=7).toDF("x"), "id", 501)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "100", "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            again = numbered.select("id", "x")
            assert sorted(r["id"] for r in again.collect()) == list(range(501, 1501))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert number_rows(spark.range(0).toDF("x"), "id").count() == 0


def test_rows_are_numbered_in_the_given_order(spark):
    from pyspark.sql import functions as F

    from tableprep.operators import number_rows

    names = spark.createDataFrame([("b",), (None,), ("a",), ("B",), ("ä",)], "name string").repartition(3)
    rows = number_rows(names, "n", 0, [F.col("name").asc_nulls_last()]).collect()
    assert [r["name"] for r in sorted(rows, key=lambda r: r["n"])] == ["B", "a", "b", "ä", None]
