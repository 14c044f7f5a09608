"""Publishes the raw book catalogue as a consistent pair of tables: books and their subjects.

Each run writes a new release folder, and its report last.  Readers take the
latest release that has a report, so a stopped run leaves the tables published
before in use, and the next run replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import concat_key
from tableprep.plans.books import SUBJECT_KEY_SUFFIX, tag_catalog_rows
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import finished_folders, new_folder


def book_records(rows: DataFrame) -> DataFrame:
    """One record per ``metadata_id`` of well-formed rows; subjects differing in case or outer spaces are one."""
    subject = F.lower(F.trim("bibliography_subjects"))
    return rows.dropDuplicates(["metadata_id"]).select(
        F.col("metadata_id").alias("book_id"),
        F.col("bibliography_title").alias("title"),
        F.col("bibliography_author_name").alias("author_name"),
        F.col("bibliography_publication_year").try_cast("int").alias("publication_year"),
        subject.alias("subject"),
        concat_key(subject, SUBJECT_KEY_SUFFIX).alias("subject_id"),
    )


def _releases(spark: SparkSession, target: str) -> list[str]:
    return [report.rpartition("/")[0] for report in finished_folders(spark, f"{target}/release=*/report")]


def publish_catalog(spark: SparkSession, raw: DataFrame, target: str) -> str:
    """Write the next release of ``target``; returns its folder.

    It holds ``books``, ``subjects``, ``quarantine`` (malformed rows, whole,
    with their reason) and ``report``: the rows read, malformed, without a
    subject, left out as copies, and published.  If these don't add up, the
    release is not published and an error is raised.
    """
    release = f"{target}/release={len(_releases(spark, target)) + 1:06d}"
    tagged = tag_catalog_rows(raw)
    with_subject = tagged.where("reason is null and bibliography_subjects is not null")
    write_parquet(tagged.where("reason is not null"), f"{release}/quarantine", mode="overwrite")
    write_parquet(book_records(with_subject), f"{release}/books", mode="overwrite")
    books = spark.read.parquet(f"{release}/books")
    write_parquet(books.select("subject_id", "subject").distinct(), f"{release}/subjects", mode="overwrite")

    no_subject = F.count_if(F.expr("reason is null and bibliography_subjects is null"))
    report = tagged.agg(F.count(F.lit(1)).alias("rows_read"), no_subject.alias("without_subject")).first().asDict()
    copies = with_subject.groupBy("metadata_id").count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)))
    report |= {
        "malformed": spark.read.parquet(f"{release}/quarantine").count(),
        "copies": copies.first()[0],
        "published": books.count(),
    }
    if report["rows_read"] != sum(n for name, n in report.items() if name != "rows_read"):
        raise RuntimeError(f"the catalogue's row counts don't add up: {report}")
    write_parquet(spark.createDataFrame([report]), f"{release}/report", mode="overwrite")
    return release


def published(spark: SparkSession, target: str, table: str) -> DataFrame:
    """``books``, ``subjects``, ``quarantine`` or ``report`` of the latest complete release."""
    return spark.read.parquet(f"{_releases(spark, target)[-1]}/{table}")


def run_book_catalog_publish(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    target = target or new_folder(spark, "book_catalog")
    publish_catalog(spark, read_named_table(spark, tables, "book_catalog"), target)
    return published(spark, target, "books")


BOOK_CATALOG_PUBLISH_SQL = """
SELECT DISTINCT ON (metadata_id) metadata_id AS book_id, bibliography_title AS title, bibliography_author_name AS author_name,
       TRY_CAST(bibliography_publication_year AS INTEGER) AS publication_year, lower(trim(bibliography_subjects)) AS subject,
       lower(trim(bibliography_subjects)) || '_S' AS subject_id
FROM book_catalog
WHERE c18 IS NULL AND c19 IS NULL AND bibliography_subjects IS NOT NULL
  AND (bibliography_publication_year IS NULL OR regexp_full_match(bibliography_publication_year, '[0-9]{4}'))
"""
