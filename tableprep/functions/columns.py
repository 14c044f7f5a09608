"""Column expressions used across the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation and work
with ANSI mode on: parsing never raises on bad text, it yields NULL instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Amounts are summed as exact decimals.  38 digits with 12 after the point
# hold any plain decimal text of up to 12 fraction digits exactly and leave 26
# integer digits of headroom for totals.
AMOUNT_TYPE = DecimalType(38, 12)

# Java regex white space, the set removed around numbers before parsing.
_WS = "[ \\t\\n\\x0B\\f\\r]*"
# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL_PATTERN = "^" + _WS + "([+-]?[0-9]+(?:\\.[0-9]+)?)" + _WS + "\\z"
# One that AMOUNT_TYPE holds exactly: zeros at either end may go on.
_AMOUNT_PATTERN = "^" + _WS + "([+-]?0*[0-9]{1,26}(?:\\.[0-9]{1,12}0*)?)" + _WS + "\\z"
WHOLE_NUMBER_PATTERN = "^[+-]?[0-9]+\\z"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str | Column) -> Column:
    """Column by literal name (dots are not struct access)."""
    if isinstance(name, Column):
        return name
    return F.col(quote(name))


def any_null(columns: Iterable[str | Column]) -> Column:
    """True when any of the columns is NULL; False for an empty list."""
    checks = [col(c).isNull() for c in columns]
    if not checks:
        return F.lit(False)
    return reduce(lambda a, b: a | b, checks)


def plain_decimal(column: str | Column) -> Column:
    """Read text as an exact decimal when it is a plain decimal number.

    Outer white space is ignored.  Anything else -- ``n/a``, ``1,204.50``,
    ``-``, the empty string, NULL -- gives NULL rather than an error.  A number
    with more than 26 whole or 12 fraction digits can't be summed exactly, so
    it stops the job with an error that names it.
    """
    c = col(column)
    number = F.regexp_extract(c, _AMOUNT_PATTERN, 1).try_cast(AMOUNT_TYPE)
    too_long = F.raise_error(F.concat(F.lit("amount has too many digits: "), c)).cast(AMOUNT_TYPE)
    return F.when(c.rlike(_AMOUNT_PATTERN), number).when(c.rlike(PLAIN_DECIMAL_PATTERN), too_long)


def plain_double(column: str | Column) -> Column:
    """Read plain decimal text as the nearest double; anything else gives NULL."""
    c = col(column)
    number = F.regexp_extract(c, PLAIN_DECIMAL_PATTERN, 1)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), number.try_cast("double"))


def concat_key(*parts: str | Column) -> Column:
    """Natural key by concatenation; NULL when any part is NULL.

    Plain strings are literals, Columns are used as they are.  Unlike
    ``concat_ws`` this never yields a partial key.
    """
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def prefix(column: str | Column, length: int) -> Column:
    """First ``length`` characters; NULL when the text is NULL or shorter."""
    c = col(column)
    return F.when(F.length(c) >= length, F.substring(c, 1, length))


def band(
    value: str | Column,
    bounds: Sequence[float],
    labels: Sequence[str],
    invalid: Column | None = None,
    invalid_label: str = "ERR",
) -> Column:
    """Label a number by inclusive upper bounds.

    ``labels`` has one more entry than ``bounds``: value <= bounds[0] gets
    labels[0], ..., above the last bound gets labels[-1].  Where ``invalid``
    is true the label is ``invalid_label``.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs exactly one label more than bounds")
    v = col(value)
    expr = F.when(invalid, F.lit(invalid_label)) if invalid is not None else None
    for bound, label in zip(bounds, labels[:-1]):
        cond = v <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(labels[-1])
    return expr.otherwise(F.lit(labels[-1]))


def split_tokens(column: str | Column, separator: str = " ") -> Column:
    """Split text on every occurrence of a literal separator.

    Doubled or trailing separators leave empty tokens; NULL stays NULL.
    """
    return F.split(col(column), re.escape(separator), -1)


def is_whole_number_below(token: Column, threshold: int) -> Column:
    """True when the text is a whole number (sign, ASCII digits) below threshold.

    Numbers too long for a decimal are still judged by their sign, so the
    answer is exact for any length.
    """
    number = token.try_cast(DecimalType(38, 0))
    whole = token.rlike(WHOLE_NUMBER_PATTERN)
    too_long_negative = number.isNull() & token.startswith("-")
    return whole & ((number < F.lit(threshold)) | too_long_negative)


def recode_below(array: str | Column, threshold: int, label: str) -> Column:
    """Replace array tokens that are whole numbers below ``threshold`` by ``label``.

    Other tokens (``7.5``, ``A``, the empty string) keep their text.
    """
    return F.transform(
        col(array),
        lambda t: F.when(is_whole_number_below(t, threshold), F.lit(label)).otherwise(t),
    )


def _pattern_regex(pattern: str) -> str:
    """Regex that accepts exactly the shape of a fixed-width datetime pattern."""
    out = []
    for ch in pattern:
        if ch.isalpha():
            out.append("[0-9]")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "\\z"


def parse_date(column: str | Column, pattern: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Calendar date of text in a fixed-width numeric datetime pattern.

    The text must fit the pattern exactly (padded fields, time present) and
    name a real date and time; otherwise the result is NULL.
    """
    c = col(column)
    parsed = F.to_date(F.try_to_timestamp(c, F.lit(pattern)))
    return F.when(c.rlike(_pattern_regex(pattern)), parsed)


def month_number(period: str | Column) -> Column:
    """Month of a ``YYYY.MM`` period whose October lost its trailing zero.

    ``2020.03`` is 3 and ``2020.1`` is 10.  NULL when the month part is not a
    number from 1 to 12.
    """
    part = F.substring_index(col(period), ".", -1)
    has_point = F.instr(col(period), ".") > 0
    month = F.when(part == F.lit("1"), F.lit(10)).otherwise(
        F.when(part.rlike("^[0-9]{1,2}\\z"), part.try_cast("int"))
    )
    return F.when(has_point & month.between(1, 12), month)


def wall_clock_micros(time: str | Column) -> Column:
    """Microseconds from 1970 to a timestamp as a clock shows it, whatever the session's time zone is."""
    t = col(time)
    parts = [F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t)]
    return F.unix_micros(F.make_timestamp(*parts, F.lit("UTC")))
