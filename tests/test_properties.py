"""Properties of the load and pivot operators on random small tables, NULLs and repeats included."""

from collections import Counter, defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableprep.functions.columns import plain_decimal
from tableprep.operators import new_rows, share_pivot, upsert
from tests.helpers import multiset

NAMES = st.sampled_from(["ann", "bo", "Bo", "cy", "d'x", None])
GRADES = st.sampled_from(["7", "R", "", None])


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    stored=st.lists(st.tuples(NAMES, GRADES), max_size=12),
    incoming=st.lists(st.tuples(NAMES, GRADES), max_size=8),
)
def test_upsert_laws(spark, stored, incoming):
    stored_df = spark.createDataFrame([(i + 1, n, g) for i, (n, g) in enumerate(stored)], "id bigint, name string, g string")
    incoming_df = spark.createDataFrame(incoming, "name string, g string")
    merged, rejected = upsert(stored_df, incoming_df, ["name"], id_column="id", next_id=len(stored) + 1)
    merged_rows = merged.collect()
    ids = [r["id"] for r in merged_rows]
    assert len(ids) == len(set(ids))
    counts = Counter(n for n, _ in incoming)
    accepted = {n: g for n, g in incoming if n is not None and counts[n] == 1}
    assert multiset(rejected.collect()) == multiset([(n, g) for n, g in incoming if n not in accepted])
    want = [(i + 1, n, accepted.get(n, g) if n in accepted else g) for i, (n, g) in enumerate(stored)]
    stored_names = {n for n, _ in stored if n is not None}
    inserted = [(n, g) for n, g in accepted.items() if n not in stored_names]
    assert multiset(r for r in merged_rows if r["id"] <= len(stored)) == multiset(want)
    assert multiset((r["name"], r["g"]) for r in merged_rows if r["id"] > len(stored)) == multiset(inserted)
    once = spark.createDataFrame(merged_rows, merged.schema)
    twice, _ = upsert(once, incoming_df, ["name"], id_column="id", next_id=10_000)
    assert multiset(twice.collect()) == multiset(merged_rows)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    stored=st.lists(NAMES, max_size=10),
    incoming=st.lists(st.tuples(NAMES, GRADES), max_size=10),
)
def test_new_rows_are_exactly_the_unmatched(spark, stored, incoming):
    stored_df = spark.createDataFrame([(n,) for n in stored], "name string")
    incoming_df = spark.createDataFrame(incoming, "name string, g string")
    names = {n for n in stored if n is not None}
    want = [(n, g) for n, g in incoming if n is None or n not in names]
    assert multiset(new_rows(incoming_df, stored_df, ["name"]).collect()) == multiset(want)


AMOUNTS = st.sampled_from(["10", "2.5", " 7 ", "-3", "n/a", "", None, "0"])


@settings(max_examples=8, deadline=None, derandomize=True)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, 3, None]), AMOUNTS), min_size=1, max_size=15))
def test_share_pivot_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, m int, v string")
    out = {r["k"]: r for r in share_pivot(df, ["k"], F.col("m"), plain_decimal("v"), [("m1", 1), ("m2", 2)]).collect()}
    totals, parts = defaultdict(lambda: None), defaultdict(Decimal)
    for k, m, v in rows:
        text = None if v is None else v.strip()
        value = Decimal(text) if text and text.lstrip("-").replace(".", "", 1).isdigit() else None
        if value is not None:
            totals[k] = (totals[k] or Decimal(0)) + value
            parts[(k, m)] += value
        else:
            totals.setdefault(k, None)
    assert set(out) == {k for k, _, _ in rows}
    for k, r in out.items():
        total = totals[k]
        for label, m in [("m1", 1), ("m2", 2)]:
            if total is None or total == 0:
                assert r[label] is None
            else:
                assert abs(r[label] - 100.0 * float(parts[(k, m)]) / float(total)) < 1e-9
