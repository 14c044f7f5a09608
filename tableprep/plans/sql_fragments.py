"""DuckDB SQL fragments shared by the reference SQL of several jobs.

Each fragment states, in SQL, the same rule as a column expression of
``tableprep.functions``: the tests run the SQL next to the job and compare.
"""

from __future__ import annotations

# White space removed around numbers and county names.
WHITE_SPACE = "[ \\t\\n\\v\\f\\r]"
_PLAIN_NUMBER = "[+-]?[0-9]+(\\.[0-9]+)?"


def plain_number_sql(column: str, sql_type: str) -> str:
    """A plain decimal text (outer white space allowed) cast to ``sql_type``; NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({column}, '{WHITE_SPACE}*{_PLAIN_NUMBER}{WHITE_SPACE}*') "
        f"THEN CAST(regexp_extract({column}, '{_PLAIN_NUMBER}', 0) AS {sql_type}) END"
    )


def decimal_sql(column: str) -> str:
    """Exact decimal reading of an amount, as summed by the jobs."""
    return plain_number_sql(column, "DECIMAL(38,12)")


def double_sql(column: str) -> str:
    """Nearest-double reading of a plain number."""
    return plain_number_sql(column, "DOUBLE")


# Event date text parsed strictly as yyyy/MM/dd HH:mm:ss, keeping the date.
EVENT_DATE_SQL = (
    "CASE WHEN regexp_full_match(EventDate, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN CAST(try_strptime(EventDate, '%Y/%m/%d %H:%M:%S') AS DATE) END"
)

# County with outer white space removed, upper-cased.
COUNTY_SQL = f"upper(regexp_replace(COUNTY, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"

# A probe missing any measured value.
INCOMPLETE_PROBE_SQL = "(source IS NULL OR destination IS NULL OR ping IS NULL OR errors IS NULL)"

# Ping band of a probe, ERR when incomplete.
PROBE_CATEGORY_SQL = (
    f"CASE WHEN {INCOMPLETE_PROBE_SQL} THEN 'ERR' WHEN ping <= 50 THEN 'ACPT' "
    "WHEN ping <= 100 THEN 'CGTD' ELSE 'OVLD' END"
)

# Three-character transmitter prefix of a probe aliased p; NULL when too short.
PROBE_PREFIX_SQL = "CASE WHEN length(p.source) >= 3 THEN substr(p.source, 1, 3) END"


def normalised_sql(column: str) -> str:
    """Text trimmed of outer white space, inner white space runs made one space, lower-cased."""
    trimmed = f"regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{WHITE_SPACE}+', ' ', 'g'))"
