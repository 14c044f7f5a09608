"""Joins: new and matched rows of a load, lookups and upserts.

Key sides are reduced to distinct keys before they are shuffled, so a key
repeated on many rows costs one row in the exchange.  A key that is hot on the
probe side is left to adaptive execution, which splits skewed partitions of
inner, left outer, semi and anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprep.functions.columns import any_null, col
from tableprep.sources.storage import cut_lineage

# Largest lookup table shipped whole to every task: rows and bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples; duplicates collapse before the exchange."""
    return df.select(*[col(k) for k in keys]).where(~any_null(keys)).distinct()


def new_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored; a NULL key is always new."""
    joined = incoming.join(distinct_keys(existing, keys), list(keys), "left_anti")
    return joined.select(*[col(c) for c in incoming.columns])


def matched_rows(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows, each once, whose key occurs in the incoming batch."""
    joined = existing.join(distinct_keys(incoming, keys), list(keys), "left_semi")
    return joined.select(*[col(c) for c in existing.columns])


def load_counts_by_key(incoming: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: stored rows the batch matches (``matched``) and incoming rows that are new (``new_rows``).

    Each side is scanned once and reduced to a row count per key; the two
    count tables, one row per key each, are joined in full, so no key can be
    hot and no pairs are formed.  A NULL key never matches: stored rows with
    one are never matched, incoming rows with one are always new.
    """
    stored = existing.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__stored"))
    batch = incoming.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias("__batch"))
    both = stored.join(batch, list(keys), "full_outer")
    matched = F.when(F.col("__stored").isNotNull() & F.col("__batch").isNotNull(), F.col("__stored"))
    new = F.when(F.col("__stored").isNull(), F.col("__batch"))
    return both.agg(
        F.coalesce(F.sum(matched), F.lit(0)).cast("bigint").alias("matched"),
        F.coalesce(F.sum(new), F.lit(0)).cast("bigint").alias("new_rows"),
    )


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a table is small enough to ship to every task.

    Reads at most ``max_rows + 1`` rows and measures them as JSON text, a
    generous bound on their in-memory size; the table fits when it has at
    most ``max_rows`` rows and ``max_bytes`` bytes.
    """
    sample = df.limit(max_rows + 1)
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[col(c) for c in df.columns])))), F.lit(0))
    rows, nbytes = sample.agg(F.count(F.lit(1)), size).first()
    return rows <= max_rows and nbytes <= max_bytes


def lookup(
    df: DataFrame,
    key: Column,
    dimension: DataFrame,
    dimension_key: str,
    values: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left lookup of ``values`` for the key expression ``key``.

    The dimension is reduced to one row per key, so the row count of ``df``
    never changes; a miss or a NULL key gives NULL values.  A reduced
    dimension within ``max_broadcast_rows`` rows and ``max_broadcast_bytes``
    bytes is shipped to every task and ``df`` is not shuffled; a larger one is
    joined by a shuffle, where adaptive execution splits hot keys.
    """
    key_name = "__lookup_key"
    dim = (
        dimension.select(col(dimension_key).alias(key_name), *[col(v) for v in values])
        .where(F.col(key_name).isNotNull())
        .dropDuplicates([key_name])
    )
    if fits_broadcast(dim, max_broadcast_rows, max_broadcast_bytes):
        dim = F.broadcast(dim)
    keyed = df.withColumn(key_name, key)
    return keyed.join(dim, key_name, "left").drop(key_name)


def split_upsert_batch(incoming: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected incoming rows of an upsert.

    A row is rejected when a key column is NULL or its key occurs on more
    than one incoming row, since it could not name one target row.
    """
    counts = incoming.where(~any_null(keys)).groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("__key_rows")
    )
    tagged = incoming.join(counts, list(keys), "left")
    accepted = tagged.where(F.col("__key_rows") == 1).drop("__key_rows")
    rejected = tagged.where(F.col("__key_rows").isNull() | (F.col("__key_rows") > 1)).drop("__key_rows")
    return accepted.select(*incoming.columns), rejected.select(*incoming.columns)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    id_column: str | None = None,
    next_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch into a table by key; returns ``(merged, rejected)``.

    Every stored row whose key matches an accepted incoming row takes that
    row's values, NULLs included, and keeps its stored-only columns (such as
    ``id_column``).  Accepted rows with an unknown key are inserted; with an
    ``id_column`` they get new unique ids starting at ``next_id``.  Other stored
    rows are unchanged.  Applying the same batch twice equals applying it
    once.

    The update side is a left join of the stored table to the unique batch
    keys and the insert side an anti join, so no full outer join is needed
    and a key that is hot in the stored table can be split by adaptive
    execution.
    """
    accepted, rejected = split_upsert_batch(incoming, keys)
    values = [c for c in incoming.columns if c not in keys]
    marker = "__matched"
    renamed = accepted.select(
        *[col(k) for k in keys],
        *[col(v).alias(f"__new_{v}") for v in values],
        F.lit(True).alias(marker),
    )
    joined = existing.join(renamed, list(keys), "left")
    updated = joined.select(
        *[
            F.when(F.col(marker), F.col(f"__new_{c}")).otherwise(col(c)).alias(c) if c in values else col(c)
            for c in existing.columns
        ]
    )
    inserted = new_rows(accepted, existing, keys)
    if id_column is not None:
        inserted = number_rows(inserted, id_column, 0 if next_id is None else next_id)
    merged = updated.unionByName(inserted.select(*existing.columns))
    return merged, rejected


def next_id_after(df: DataFrame, id_column: str) -> int:
    """One more than the largest id of a table (1 for an empty table)."""
    top = df.agg(F.max(col(id_column))).first()[0]
    return 1 if top is None else int(top) + 1


def number_rows(df: DataFrame, id_column: str, start: int = 1, order_by: Sequence[Column] = ()) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... across tasks, in the given order if there is one.

    The rows are written once, each with its partition's number and its
    position there, so later reads may split the files as they like.  An id
    is the rows of earlier partitions plus that position; the offsets, one per
    written partition, are joined to the rows.
    """
    within = (1 << 33) - 1  # monotonically_increasing_id keeps the partition number above these bits
    place = F.monotonically_increasing_id()
    placed = (df.orderBy(*order_by) if order_by else df).withColumn("__place", place)
    part, position = F.shiftright("__place", 33), F.col("__place").bitwiseAND(F.lit(within))
    placed = cut_lineage(placed.select(*[col(c) for c in df.columns], part.alias("__part"), position.alias("__position")), "numbered")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = offsets.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    numbered = placed.join(F.broadcast(offsets), "__part")
    identifier = (F.lit(start) + F.col("__offset") + F.col("__position")).cast("bigint")
    return numbered.select(*[col(c) for c in df.columns if c != id_column], identifier.alias(id_column))
