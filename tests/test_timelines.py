"""Running totals, latest states and overlapping intervals, against loops over all rows or pairs."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tableprep.operators import timelines
from tableprep.operators.timelines import join_latest, join_overlapping, ordered_ranges, running_aggregates

START = datetime(2026, 3, 28, 22)


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_running_aggregates_over_several_ranges(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([None, rng.randrange(-9, 9)])) for i in rng.sample(range(5000), 2000)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    got = running_aggregates(df, ["k"], {"total": ("sum", "v"), "least": ("min", "v"), "v most": ("max", "v")})
    total, seen = None, []
    want = []
    for k, v in sorted(rows):
        seen += [v] if v is not None else []
        want.append((k, v, sum(seen) if seen else None, min(seen, default=None), max(seen, default=None)))
    assert sorted(map(tuple, got.collect())) == want
    assert running_aggregates(df.where("false"), ["k"], {"total": ("sum", "v")}).count() == 0


def test_latest_state_of_a_hot_key(spark):
    rng = random.Random(2)

    def name():
        return rng.choice(["hot", "hot", "hot", "a", "b", None])

    rows = [(name(), at(rng.randrange(900)), i) for i in range(1500)] + [("a", None, -1), ("only here", at(5), -2)]
    states = [(name(), at(rng.randrange(900)), rng.choice([None, "x", "y"])) for _ in range(700)] + [("a", None, "z")]
    left = spark.createDataFrame(rows, "name string, t timestamp_ntz, id int")
    right = spark.createDataFrame(states, "name string, t timestamp_ntz, state string")
    for within, limit in ((None, 10**6), ("20 minutes", 20)):
        got = join_latest(left, right, ("name", "t"), ("name", "t"), {"since": "t", "state": "state"}, within)
        assert got.columns == ["name", "t", "id", "since", "state"]
        want = []
        for key, t, i in rows:
            known = [(s, state or "") for k, s, state in states if k == key and k and s and t and t - timedelta(minutes=limit) <= s < t]
            want.append((i, *(max(known) if known else (None, ""))))
        assert sorted((r["id"], r["since"], r["state"] or "") for r in got.collect()) == sorted(want)


def test_hot_key_is_shared_out(spark):
    left = spark.range(40_000).select(F.lit("hot").alias("name"), F.expr("timestamp_ntz'2026-03-01' + make_interval(0,0,0,0,0,0,id)").alias("t"))
    got = join_latest(left, left, ("name", "t"), ("name", "t"), {"before": "t"})
    assert got.where("before = t - INTERVAL 1 SECOND").count() == 39_999
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would fit one task
    try:
        sizes = [r["count"] for r in ordered_ranges(left, ["name", "t"]).groupBy("__range").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) == 8 and max(sizes) < 10_000


def test_overlapping_intervals_match_all_pairs(spark):
    rng = random.Random(3)

    def spans(n):
        out = []
        for i in range(n):
            a = rng.randrange(600)
            out.append((rng.choice(["x", "x", "y", None]), i, at(a), rng.choice([None, at(a), at(a + rng.choice([1, 30, 60, 4000]))])))
        return out

    left, right = spans(150), spans(150)
    a = spark.createDataFrame(left, "k string, a int, s timestamp_ntz, e timestamp_ntz")
    b = spark.createDataFrame(right, "k string, b int, s2 timestamp_ntz, e2 timestamp_ntz")
    got = join_overlapping(a, b, ["k"], ("s", "e"), ("s2", "e2")).select("a", "b", "shared_from", "shared_to")
    want = [
        (i, j, max(s, s2), min(e, e2)) for k, i, s, e in left for k2, j, s2, e2 in right if k and k == k2 and e and e2 and max(s, s2) < min(e, e2)
    ]
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 100


@pytest.mark.parametrize("most", [1 << 20, 20])
def test_linked_keys_share_what_all_pairs_of_their_intervals_do(spark, monkeypatch, most):
    monkeypatch.setattr(timelines, "MOST_INTERVALS", most)
    rng = random.Random(4)
    spans = []
    for key, n in [("hub", 60), (None, 5), *[(f"k{i}", rng.randrange(1, 8)) for i in range(30)]]:
        bounds = sorted(rng.sample(range(900), 2 * n))
        spans += [(key, at(s), at(e)) for s, e in zip(bounds[::2], bounds[1::2], strict=True)]
    spans += [("k1", at(2000), at(2000)), ("k2", at(1990), None)]
    links = [("hub", f"k{i}") for i in range(30)] + [(f"k{i}", f"k{i + 1}") for i in range(29)] + [("k1", "unknown"), (None, "k1"), (None, None)]
    df = spark.createDataFrame(spans, "k string, s timestamp_ntz, e timestamp_ntz")
    linked = spark.createDataFrame(links, "a string, b string")
    got = join_overlapping(df, df, ["k"], ("s", "e"), ("s", "e"), linked=linked, blocks=3)
    want = []
    for a, b in links:
        shared = [(max(s, s2), min(e, e2)) for k, s, e in spans if k and k == a and e for k2, s2, e2 in spans if k2 and k2 == b and e2]
        shared = [(s, e) for s, e in shared if s < e]
        if shared:
            want.append((a, b, len(shared), min(shared)[0], sum((e - s) // timedelta(microseconds=1) for s, e in shared)))
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 30
