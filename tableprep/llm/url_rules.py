"""Judges URLs by allow and block rules on host suffixes and path prefixes.

Each URL is expanded into the expressions that a rule for it could have: every
suffix of its host at a dot, with every prefix of its path that is as long as
some rule's path.  Expressions meet rules in an equi-join on the first bytes of
their digests; whole digests then confirm the match, and the most specific
rule decides.  Everything is built from Spark's own functions.

Only distinct pairs of host and path are expanded, so a page that is listed
millions of times is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.operators.joins import fits_broadcast
from tableprep.sources.readers import read_named_table

#: Hexadecimal digits of a digest that the join compares.
PREFIX_DIGITS = 8
ALLOW, BLOCK = "allow", "block"

#: Action, host and path of each rule of the page filter.
PAGE_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


#: DuckDB SQL that tries every rule on every page.
PAGE_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, PAGE_RULES))}),
parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', ['host', 'path'], 's') AS p FROM pages),
split AS (SELECT page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, p.path AS path FROM parts)
SELECT s.page_id, s.host, s.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
       coalesce(arg_max(r.verdict, length(r.host || r.path)), '{ALLOW}') AS verdict
FROM split s LEFT JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
GROUP BY s.page_id, s.host, s.path
"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A table of rules with the columns ``verdict``, ``host`` and ``path``."""
    rows = [F.struct(*[F.lit(v).alias(n) for v, n in zip(r, ("verdict", "host", "path"), strict=True)]) for r in rules]
    empty = F.array().cast("array<struct<verdict:string,host:string,path:string>>")
    return spark.range(1).select(F.inline(F.array(*rows) if rows else empty))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's path.  The longest fitting rule wins; of two as long, the one with
    the longer host, then a block.  ``rule`` is the rule's host and path, null
    where none fits; the verdict is then ``default``.  A null URL, or one
    without ``://``, has an empty host and path, which no rule fits.  Every
    page row comes back once; columns that have one of the four names are
    replaced.  A rule without a verdict or host fits nothing; a null path counts as empty.
    """
    kept = [pages[c] for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host_of(pages[url_column]).alias("host"), path_of(pages[url_column]).alias("path"))

    rules = rules.select("verdict", "host", F.coalesce("path", F.lit("")).alias("path"))
    rules = rules.where("verdict is not null and host != ''").distinct()
    text = F.concat("host", "path")
    rules = rules.select("verdict", text.alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"))
    digest = F.sha2(F.concat(F.col("host_length").cast("string"), F.lit(":"), "rule"), 256)
    rules = rules.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    # As many numbers as rules have different path lengths, which no path's length exceeds.
    lengths = sorted(r[0] for r in rules.select("path_length").distinct().collect())

    labels = F.split("host", r"\.")
    suffix = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    expanded = (
        judged.where("host != ''").select("host", "path").distinct()
        .withColumn("suffix", F.explode(F.array_distinct(suffix)))
        .where("suffix != ''")
        .withColumn("length", F.explode(prefixes))
        .withColumn("expression", F.concat("suffix", F.expr("substring(path, 1, length)")))
        .withColumn("own", F.sha2(F.concat(F.length("suffix").cast("string"), F.lit(":"), "expression"), 256))
        .withColumn("prefix", F.substring("own", 1, PREFIX_DIGITS))
        .select("host", "path", "own", "prefix")
    )
    rules = rules.drop("path_length")
    best = F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "host_length", F.col("verdict") == BLOCK))
    decided = (
        expanded.join(F.broadcast(rules) if fits_broadcast(rules) else rules, "prefix")
        .where("own = digest")
        .groupBy("host", "path").agg(best.alias("best"))
    )
    out = judged.join(decided, ["host", "path"], "left")
    names = [c for c in judged.columns if c not in ("host", "path")]
    verdict = F.coalesce("best.verdict", F.lit(default))
    return out.select(*[out[n] for n in names], "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))


def run_judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Judges the address of every page by the page filter's rules."""
    pages = read_named_table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
