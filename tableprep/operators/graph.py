"""Graph jobs over edge tables, as iterated joins and aggregations.

Both algorithms keep the graph as DataFrames and run one round per
iteration: a ``groupBy`` with partial aggregation and a join against unique
keys, so a hub node with millions of edges is combined inside each task and
split by adaptive execution rather than landing in one task.  Every round cuts
the lineage by checkpointing to the shared checkpoint folder, so plans stay
short and a lost executor repeats at most one round.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tableprep.sources.storage import RoundTables, cut_lineage


#: Levels of a search that are merged into one table.
MERGED_LEVELS = 8


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct undirected edges as (hi, lo) with hi > lo; self links dropped."""
    a, b = F.col(src), F.col(dst)
    return (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour.

    A hub's links are deduplicated inside each task before the exchange, so
    they never meet in one task.
    """
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(m, "u")
        .select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(m, "hi")
    to_min = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    self_to_min = m.select(F.col("hi"), F.col("m").alias("lo"))
    return to_min.unionByName(self_to_min).where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every edge joins a node to a root that has no smaller neighbour.

    Rounds preserve the components of the input graph, so once each
    component is a star around a node that is never the larger end of an
    edge, that node is the component's smallest and the labels are final.
    One aggregation over every node's roles decides it: a node may be the
    larger end of at most one edge, and never while also being a smaller end.
    """
    roles = e.select(F.col("hi").alias("node"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).unionByName(
        e.select(F.col("lo").alias("node"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo"))
    )
    per_node = roles.groupBy("node").agg(F.sum("as_hi").alias("h"), F.max("as_lo").alias("l"))
    return per_node.where((F.col("h") > 1) | ((F.col("h") >= 1) & (F.col("l") == 1))).isEmpty()


def _ordered_ids(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(name, id)`` for every node, with ids in the names' binary order.

    Names are range-partitioned and sorted, so a partition's ids (partition
    number in the high bits, position in the low bits) are all below the
    next partition's.  The mapping is written once, since the ids of a
    recomputation could differ.
    """
    names = (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.explode(F.array(F.col(src), F.col(dst))).alias("name"))
        .distinct()
        .orderBy("name")
        .withColumn("id", F.monotonically_increasing_id())
    )
    return cut_lineage(names, "node_ids")


def component_roots(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, root)``: the smallest node of its component for every node that isn't it.

    Edges are undirected, self links and edges with a NULL end are ignored.
    Uses the alternating large-star / small-star rounds of Kiveris et al.
    (2014), which converge in O(log^2 n) rounds to a star per component
    around its smallest node.
    """
    rounds = RoundTables(edges.sparkSession, "components")
    e = rounds.cut(_undirected(edges, src, dst))
    while not _is_star_forest(e):
        e = rounds.cut(_small_star(_large_star(e)))
    # In the final stars every non-root node has exactly one edge, to its root.
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Edges are undirected; NULL ends are ignored.  The rounds of
    ``component_roots`` run on order-preserving integer ids, so the minimum of each group
    is a hash aggregation rather than a sort of strings.  Returns
    ``(name, group_id)``, one row per node.
    """
    ids = _ordered_ids(edges, src, dst)
    by_src = ids.select(F.col("name").alias(src), F.col("id").alias("__a"))
    by_dst = ids.select(F.col("name").alias(dst), F.col("id").alias("__b"))
    numbered = edges.select(src, dst).join(by_src, src).join(by_dst, dst)
    roots = component_roots(numbered, "__a", "__b")
    labelled = ids.join(roots, ids["id"] == roots["node"], "left").select(
        "name", F.coalesce(F.col("root"), F.col("id")).alias("root")
    )
    root_names = ids.select(F.col("id").alias("root"), F.col("name").alias("group_id"))
    return labelled.join(root_names, "root").select("name", "group_id")


def hops_from(edges: DataFrame, start: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Breadth-first search: fewest directed hops from ``start`` to each reachable node.

    Each round joins the current frontier to the distinct edge table and keeps
    targets not reached in earlier rounds; each frontier is written once, its
    size observed during that write.  The reached set is the union of these
    tables, ``MERGED_LEVELS`` of which are merged into one again and again, so
    a deep search reads few tables and rewrites a row seldom.  The search runs
    until a round reaches nothing new, however deep the graph.  Returns
    ``(name, hops)``; ``start`` has 0.
    """
    spark = edges.sparkSession
    adjacency = cut_lineage(
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .distinct(),
        "adjacency",
    )
    frontier = spark.createDataFrame([(start, 0)], "name string, hops int")
    levels = [(0, frontier)]  # how often each table was merged, and the table
    depth = 0
    while True:
        depth += 1
        reached = reduce(DataFrame.unionByName, [table for _, table in levels])
        nxt = (
            frontier.select(F.col("name").alias("u"))
            .join(adjacency, "u")
            .select(F.col("v").alias("name"))
            .distinct()
            .join(reached.select("name"), "name", "left_anti")
            .select("name", F.lit(depth).alias("hops"))
        )
        found = Observation(f"frontier_{depth}_{uuid.uuid4().hex}")
        nxt = cut_lineage(nxt.observe(found, F.count(F.lit(1)).alias("rows")), "frontier")
        if found.get["rows"] == 0:
            break
        levels.append((0, nxt))
        frontier = nxt
        while [merges for merges, _ in levels[-MERGED_LEVELS:]] == [levels[-1][0]] * MERGED_LEVELS:
            merged = reduce(DataFrame.unionByName, [table for _, table in levels[-MERGED_LEVELS:]])
            levels[-MERGED_LEVELS:] = [(levels[-1][0] + 1, cut_lineage(merged, "reached"))]
    return reduce(DataFrame.unionByName, [table for _, table in levels])
