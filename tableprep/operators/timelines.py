"""Operators over rows in order of time: running totals, latest known states and overlapping intervals.

None of them gives a key to one task.  Rows are cut into ranges of their order
by their number, so that a name with a third of all rows fills many ranges, and
what one range hands on to the next is a single value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableprep.functions.columns import col, wall_clock_micros
from tableprep.sources.storage import cut_lineage

#: How the value of earlier ranges and that of a row's own range are put together.
_COMBINED: dict[str, tuple[Callable, Callable]] = {
    "sum": (F.sum, lambda before, own: F.coalesce(before + own, own, before)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}

#: A key with more intervals than this is dealt over all blocks when linked keys are matched.
MOST_INTERVALS = 1 << 20
#: Intervals that are looked up at a time; so few stay in a processor's cache.
_LOOKED_UP = 1 << 14


def ordered_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The rows in ranges of about equal size, whose numbers in ``__range`` go up with the order; written once."""
    return cut_lineage(df.repartitionByRange(*[col(c) for c in order_by]).withColumn("__range", F.spark_partition_id()), "ranges")


def running_aggregates(df: DataFrame, order_by: Sequence[str], values: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Adds running aggregates over the whole table in the given order.

    ``values`` names each new column and says what it holds: ``("sum",
    "amount")``, ``("max", "amount")`` or ``("min", "amount")`` of this row and
    all rows before it.  NULLs are left out; before the first value it is NULL.
    Rows that are equal in ``order_by`` come in any order.

    The rows are written once in ranges.  Each range is summed up by itself, and
    one small row per range carries the result of all earlier ones.
    """
    ranges = ordered_ranges(df, order_by)
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("__range").agg(*[_COMBINED[how][0](col(c)).alias(f"__{name}") for name, (how, c) in values.items()])
    before = totals.select("__range", *[_COMBINED[how][0](f"__{name}").over(earlier).alias(f"__{name}") for name, (how, _) in values.items()])
    own = Window.partitionBy("__range").orderBy(*[col(c) for c in order_by]).rowsBetween(Window.unboundedPreceding, 0)
    added = {name: _COMBINED[how][1](col(f"__{name}"), _COMBINED[how][0](col(c)).over(own)) for name, (how, c) in values.items()}
    kept = [c for c in df.columns if c not in values]
    return ranges.join(F.broadcast(before), "__range").select(*[col(c) for c in kept], *[value.alias(name) for name, value in added.items()])


def join_latest(
    rows: DataFrame, states: DataFrame, rows_by: tuple[str, str], states_by: tuple[str, str], values: Mapping[str, str], within: str | None = None
) -> DataFrame:
    """Adds to each row the latest state of its key from before the row's time.

    ``rows_by`` and ``states_by`` name the key and the time on each side.
    ``values`` maps new columns to columns of ``states``.  A state of the same
    time isn't earlier; of several states of one time the greatest counts.
    ``within``, such as ``"1 hour"``, leaves out states older than that.  Every
    row comes back once, with NULLs if there is no such state.

    Rows and states are merged in one order, and the latest state is carried
    forward; pairs of rows and states are never formed.
    """
    (key, time), (state_key, state_time) = rows_by, states_by
    state = F.struct(col(state_key).alias("key"), col(state_time).alias("time"), *[col(c).alias(f"v{i}") for i, c in enumerate(values.values())])
    known = states.where(col(state_key).isNotNull() & col(state_time).isNotNull())
    known = known.select(F.col(f"`{state_key}`").alias("key"), col(state_time).alias("time"), F.lit(1).alias("turn"), state.alias("state"))
    asked = rows.select(col(key).alias("key"), col(time).alias("time"), F.lit(0).alias("turn"), F.struct(*[col(c) for c in rows.columns]).alias("row"))
    merged = asked.unionByName(known, allowMissingColumns=True)
    # The order of states is that of their keys and times, so the greatest one so far is the latest.
    latest = running_aggregates(merged, ["key", "time", "turn"], {"latest": ("max", "state")}).where("turn = 0")
    fits = F.col("latest.key") == F.col("key")
    if within is not None:
        fits = fits & (F.col("latest.time") >= F.col("time") - F.expr(f"INTERVAL {within}"))
    return latest.select("row.*", *[F.when(fits, F.col(f"latest.v{i}")).alias(name) for i, name in enumerate(values)])


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bucket_seconds: int = 86_400,
    linked: DataFrame | None = None,
    blocks: int = 4,
) -> DataFrame:
    """Pairs of intervals with equal keys that share more than an instant, each once.

    Adds ``shared_from`` and ``shared_to``.  Intervals are cut at whole buckets
    of time and meet in each bucket that both touch; only the bucket in which
    the shared time begins reports the pair.  Intervals with a NULL key or end
    match nothing.  Columns other than the keys need different names.

    ``linked`` holds distinct pairs of keys, a left one and a right one.  With
    it, the intervals of linked keys meet instead, and each pair of keys that
    shares time comes back once, with its number of ``overlaps``, the first
    ``shared_from`` and the total ``shared_micros``.  Intervals of one key must
    not overlap each other.  See ``_linked_overlaps`` for ``blocks``.
    """
    if linked is not None:
        return _linked_overlaps(left, right, on[0], left_span, right_span, linked, blocks)

    def cut(df: DataFrame, span: tuple[str, str]) -> DataFrame:
        first, last = [F.floor(wall_clock_micros(col(c)) / (bucket_seconds * 1_000_000)) for c in span]
        return df.where(col(span[0]) < col(span[1])).withColumn("__bucket", F.explode(F.sequence(first, last)))

    met = cut(left, left_span).join(cut(right, right_span), [*on, "__bucket"])
    shared_from = F.greatest(col(left_span[0]), col(right_span[0]))
    shared_to = F.least(col(left_span[1]), col(right_span[1]))
    begins = F.floor(wall_clock_micros(shared_from) / (bucket_seconds * 1_000_000))
    pairs = met.where((shared_from < shared_to) & (F.col("__bucket") == begins))
    return pairs.withColumns({"shared_from": shared_from, "shared_to": shared_to}).drop("__bucket")


def _linked_overlaps(
    left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str], right_span: tuple[str, str], linked: DataFrame, blocks: int
) -> DataFrame:
    """What linked keys share, without a row for each link and interval.

    The keys of each side are dealt into ``blocks``.  Every left block meets every
    right block in a group of its own, which gets the links between the two.  So
    an interval is copied once per block, however many links its key has.
    """
    sides, pairs, dealt = [], linked, False
    for number, (df, span, name) in enumerate(zip((left, right), (left_span, right_span), linked.columns, strict=True)):
        df = df.where(col(span[0]) < col(span[1])).select(col(key).alias("key"), col(span[0]).alias("from"), col(span[1]).alias("to"))
        busy = [row["key"] for row in df.groupBy("key").count().where(F.col("count") > MOST_INTERVALS).collect()]
        dealt = dealt or bool(busy)
        block = F.pmod(F.when(F.col("key").isin(busy), F.xxhash64("from")).otherwise(F.xxhash64("key")), F.lit(blocks))
        lists = df.groupBy("key", block.alias("block")).agg(F.collect_list(F.struct("from", "to")).alias("spans"))
        every = F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")
        met = F.col("block") * blocks + F.col("met") if number == 0 else F.col("met") * blocks + F.col("block")
        lists = lists.withColumn("met", F.explode(every))
        sides.append(lists.select(met.alias("group"), F.lit(number).alias("side"), "key", F.col("spans.from").alias("from"), F.col("spans.to").alias("to")))
        own = F.array(F.pmod(F.xxhash64(col(name)), F.lit(blocks)))
        pairs = pairs.withColumn(f"__block{number}", F.explode(F.when(col(name).isin(busy), every).otherwise(own)))
    pairs = pairs.select((F.col("__block0") * blocks + F.col("__block1")).alias("group"), *[col(c) for c in linked.columns])
    moment = left.select(col(left_span[0]).alias("shared_from")).schema[0]
    schema = StructType([*linked.schema, *StructType.fromDDL("overlaps bigint"), StructField("shared_from", moment.dataType), *StructType.fromDDL("shared_micros bigint")])
    shared = pairs.groupBy("group").cogroup(sides[0].unionByName(sides[1]).groupBy("group")).applyInArrow(_match_group, schema)
    if not dealt:
        return shared
    totals = [F.sum("overlaps").alias("overlaps"), F.min("shared_from").alias("shared_from"), F.sum("shared_micros").alias("shared_micros")]
    return shared.groupBy(*[col(c) for c in linked.columns]).agg(*totals)


def _match_group(pairs: pa.Table, spans: pa.Table) -> pa.Table:
    """What each pair of keys shares, for the links between two blocks of keys."""
    spans = spans.sort_by("side").combine_chunks()
    lefts = pc.sum(pc.equal(spans["side"], 0)).as_py() or 0
    names = pairs.column_names[1:]
    ends = [pc.index_in(pairs[name], value_set=keys, skip_nulls=True) for name, keys in zip(names, (spans["key"][:lefts], spans["key"][lefts:]), strict=True)]
    known = pc.and_(ends[0].is_valid(), ends[1].is_valid())
    pairs = pairs.select(names).filter(known)
    a, b = [end.filter(known).to_numpy().astype(np.int64) + shift for end, shift in zip(ends, (0, lefts), strict=True)]

    sizes = pc.list_value_length(spans["from"]).to_numpy().astype(np.int64)
    moments = pc.list_flatten(spans["from"])
    starts, stops = [pc.list_flatten(spans[c]).cast(pa.int64()).to_numpy() for c in ("from", "to")]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((starts, owners))
    starts, stops = starts[order], stops[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    # Numbers that go up with the key, then the time, so that one search finds a time among a key's intervals.
    times = np.sort(np.concatenate([starts, stops]))
    start_ranks, stop_ranks = np.searchsorted(times, starts), np.searchsorted(times, stops)
    by_start, by_stop = owners * len(times) + start_ranks, owners * len(times) + stop_ranks
    lasted = np.concatenate([[0], np.cumsum(stops - starts)])

    # The end with fewer intervals is looked up in the other.
    fewer, other = np.where(sizes[a] <= sizes[b], (a, b), (b, a))
    overlaps, shared_from, micros = np.zeros((3, len(a)), np.int64)
    turn = np.argsort(other, kind="stable")
    before = np.cumsum(sizes[fewer[turn]]) - sizes[fewer[turn]]
    for some in np.split(turn, np.flatnonzero(np.diff(before // _LOOKED_UP)) + 1) if len(turn) else []:
        counts = sizes[fewer[some]]
        begins = np.cumsum(counts) - counts
        asked = np.arange(counts.sum()) + np.repeat(first[fewer[some]] - begins, counts)
        base = np.repeat(other[some] * len(times), counts)
        near = slice(first[other[some[0]]], first[other[some[-1]] + 1])
        low = near.start + np.searchsorted(by_stop[near], base + start_ranks[asked], "right")
        high = near.start + np.searchsorted(by_start[near], base + stop_ranks[asked], "left")
        hit = np.flatnonzero(high > low)
        low, high, start, stop = low[hit], high[hit], starts[asked[hit]], stops[asked[hit]]
        found, shared, earliest = np.zeros((3, len(asked)), np.int64)
        found[hit] = high - low
        shared[hit] = lasted[high] - lasted[low] - np.maximum(start - starts[low], 0) - np.maximum(stops[high - 1] - stop, 0)
        earliest[:] = np.iinfo(np.int64).max
        earliest[hit] = np.maximum(start, starts[low])
        overlaps[some], micros[some] = np.add.reduceat(found, begins), np.add.reduceat(shared, begins)
        shared_from[some] = np.minimum.reduceat(earliest, begins)
    met = pa.array(overlaps > 0)
    columns = {"overlaps": pa.array(overlaps), "shared_from": pa.array(shared_from).cast(moments.type), "shared_micros": pa.array(micros)}
    return pa.table({**{name: pairs[name] for name in names}, **columns}).filter(met)
