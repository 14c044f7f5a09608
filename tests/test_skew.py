"""Jobs stay exact when one key holds a third of the rows, and aggregate before shuffling."""

from collections import Counter

from pyspark.sql import functions as F

from tableprep.operators import connected_components, lookup, share_pivot, upsert
from tableprep.plans import farm, links
from tests.helpers import multiset

N = 3000


def partial_aggregation(df) -> bool:
    text = df._jdf.queryExecution().executedPlan().toString()
    return "partial_" in text


def test_share_pivot_with_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", ["January", "March", "Sept"][i % 3], str(i % 7)) for i in range(N)]
    df = spark.createDataFrame(rows, "farm_stand string, month string, total_sales string")
    out = {r["farm_stand"]: r for r in farm.stand_month_share(df).collect()}
    hot = [r for r in rows if r[0] == "hot"]
    total = sum(int(r[2]) for r in hot)
    jan = sum(int(r[2]) for r in hot if r[1] == "January")
    assert round(out["hot"]["January"], 9) == round(100.0 * jan / total, 9)
    assert out["hot"]["September"] == 0.0
    assert partial_aggregation(share_pivot(df, ["farm_stand"], F.col("month"), F.col("total_sales").cast("int"), [("j", "January")]))


def test_upsert_with_hot_stored_name(spark):
    stored = spark.createDataFrame(
        [(i, "hot" if i % 3 == 0 else f"n{i}", str(i % 10)) for i in range(N)], "id bigint, name string, g string"
    )
    incoming = spark.createDataFrame([("hot", "new"), ("n1", "x"), ("fresh", "y")], "name string, g string")
    merged, rejected = upsert(stored, incoming, ["name"], id_column="id", next_id=N)
    grades = Counter((r["name"], r["g"]) for r in merged.collect())
    assert grades[("hot", "new")] == N // 3
    assert grades[("n1", "x")] == 1 and grades[("fresh", "y")] == 1
    assert merged.count() == N + 1 and rejected.count() == 0


def test_lookup_with_hot_prefix(spark):
    pings = spark.createDataFrame(
        [("vxr1" if i % 3 == 0 else f"ab{i % 9}x", "d", i % 150, 0) for i in range(N)],
        "source string, destination string, ping int, errors int",
    )
    makers = spark.createDataFrame([("vxr", "Hot Maker"), ("ab1", "Other")], "Transmitter_id string, Manufacturer string")
    counts = {r["manufacturer"]: r["total"] for r in links.manufacturer_band_counts(pings, makers).collect()}
    assert counts["Hot Maker"] == N // 3
    assert sum(counts.values()) == N
    assert lookup(pings, F.substring("source", 1, 3), makers, "Transmitter_id", ["Manufacturer"]).count() == N


def test_components_with_hub(spark):
    edges = [("hub", f"leaf{i:04d}") for i in range(N // 3)] + [(f"p{i}", f"p{i + 1}") for i in range(50)]
    df = spark.createDataFrame(edges, "src string, dst string")
    groups = {r["name"]: r["group_id"] for r in connected_components(df).collect()}
    assert set(groups[f"leaf{i:04d}"] for i in range(N // 3)) == {"hub"}
    assert groups["p50"] == "p0"
    assert multiset([(k,) for k in groups]) == multiset([(n,) for n in {x for e in edges for x in e}])
