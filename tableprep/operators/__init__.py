"""Table-level building blocks the jobs are composed from."""

from tableprep.operators.aggregates import (
    column_stats,
    column_totals,
    count_share_pivot,
    distinct_rows,
    group_sum,
    load_counts,
    null_audit,
    null_row_count,
    percent,
    normalised_text,
    share_pivot,
    spelling_variants,
    stats_columns,
)
from tableprep.operators.graph import connected_components, hops_from
from tableprep.operators.joins import (
    distinct_keys,
    fits_broadcast,
    load_counts_by_key,
    lookup,
    matched_rows,
    new_rows,
    next_id_after,
    split_upsert_batch,
    upsert,
    number_rows,
)
from tableprep.operators.shape import (
    anomaly_rows,
    first_rows,
    cast_columns,
    drop_columns,
    drop_null_rows,
    filter_contains,
    filter_equals,
    lower_case_columns,
    partition_profile,
    rebalance,
    rename_columns,
    select_as,
    sort_rows,
    tag_problems,
    to_records,
    top_rows,
)
from tableprep.operators.timelines import join_latest, join_overlapping, running_aggregates
from tableprep.operators.transforms import (
    array_to_columns,
    band,
    derive_key,
    multiply_columns,
    parse_dates,
    prefix_key,
    recode_below,
    replace_text,
    split_column,
)

__all__ = [
    "join_latest",
    "join_overlapping",
    "running_aggregates",
    "array_to_columns",
    "band",
    "derive_key",
    "distinct_keys",
    "first_rows",
    "load_counts_by_key",
    "multiply_columns",
    "parse_dates",
    "prefix_key",
    "recode_below",
    "replace_text",
    "split_column",
    "anomaly_rows",
    "cast_columns",
    "column_stats",
    "column_totals",
    "connected_components",
    "count_share_pivot",
    "distinct_rows",
    "drop_columns",
    "drop_null_rows",
    "filter_contains",
    "filter_equals",
    "fits_broadcast",
    "group_sum",
    "hops_from",
    "load_counts",
    "lookup",
    "lower_case_columns",
    "matched_rows",
    "new_rows",
    "next_id_after",
    "null_audit",
    "null_row_count",
    "partition_profile",
    "percent",
    "rebalance",
    "rename_columns",
    "select_as",
    "normalised_text",
    "share_pivot",
    "spelling_variants",
    "stats_columns",
    "sort_rows",
    "split_upsert_batch",
    "tag_problems",
    "to_records",
    "top_rows",
    "upsert",
    "number_rows",
]
