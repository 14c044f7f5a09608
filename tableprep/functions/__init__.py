"""Column expressions shared by the jobs."""

from tableprep.functions.columns import (
    AMOUNT_TYPE,
    any_null,
    band,
    col,
    concat_key,
    month_number,
    parse_date,
    plain_decimal,
    plain_double,
    prefix,
    quote,
    recode_below,
    split_tokens,
    is_whole_number_below,
    wall_clock_micros,
)

__all__ = [
    "AMOUNT_TYPE",
    "any_null",
    "band",
    "col",
    "concat_key",
    "month_number",
    "parse_date",
    "plain_decimal",
    "plain_double",
    "prefix",
    "quote",
    "recode_below",
    "split_tokens",
    "is_whole_number_below",
    "wall_clock_micros",
]
