"""Graph jobs against a brute-force search on small graphs the tests build."""

from collections import deque

from hypothesis import given, settings
from hypothesis import strategies as st

from tableprep.operators import graph
from tableprep.operators.graph import component_roots, connected_components, hops_from

NAMES = ["a", "b", "c", "d", "e", "f", "g", "Z", "ä"]


def brute_components(edges):
    adj = {}
    for s, d in edges:
        if s is None or d is None:
            continue
        adj.setdefault(s, set()).add(d)
        adj.setdefault(d, set()).add(s)
    out = {}
    for n in adj:
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        out[n] = min(seen, key=lambda x: x.encode())
    return out


def brute_hops(edges, start):
    adj = {}
    for s, d in edges:
        if s is not None and d is not None:
            adj.setdefault(s, set()).add(d)
    dist, todo = {start: 0}, deque([start])
    while todo:
        n = todo.popleft()
        for m in adj.get(n, ()):
            if m not in dist:
                dist[m] = dist[n] + 1
                todo.append(m)
    return dist


edge_lists = st.lists(st.tuples(st.sampled_from(NAMES + [None]), st.sampled_from(NAMES + [None])), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(edge_lists)
def test_components_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["name"]: r["group_id"] for r in connected_components(df).collect()}
    assert got == brute_components(edges)


@settings(max_examples=6, deadline=None, derandomize=True)
@given(edge_lists)
def test_hops_match_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["name"]: r["hops"] for r in hops_from(df, "a").collect()}
    assert got == brute_hops(edges, "a")


def test_long_chain_and_self_links(spark):
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("n005", "n005"), ("x", "x")]
    df = spark.createDataFrame(edges, "src string, dst string")
    comp = {r["name"]: r["group_id"] for r in connected_components(df).collect()}
    assert set(comp.values()) == {"n000", "x"} and len(comp) == 42
    hops = {r["name"]: r["hops"] for r in hops_from(df, "n010").collect()}
    assert hops["n040"] == 30 and "n009" not in hops


def test_deep_search_reads_few_tables(spark, monkeypatch):
    monkeypatch.setattr(graph, "MERGED_LEVELS", 3)
    chain = spark.createDataFrame([(f"n{k:02d}", f"n{k + 1:02d}") for k in range(12)], "src string, dst string")
    reached = hops_from(chain, "n00")
    assert reached._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 5
    assert {r["name"]: r["hops"] for r in reached.collect()} == {f"n{k:02d}": k for k in range(13)}


def test_hub_is_deduplicated_before_its_links_meet(spark):
    links = spark.range(500).selectExpr("0L as src", "id % 100 as dst")
    assert {tuple(r) for r in component_roots(links).collect()} == {(k, 0) for k in range(1, 100)}
    plan = graph._large_star(links.selectExpr("dst as hi", "src as lo"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION" not in plan
