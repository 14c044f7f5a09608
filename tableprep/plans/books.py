"""Book catalogue jobs: clean the raw export, derive keys, profile and validate.

The raw catalogue arrives with every column as text and flattened export
headers.  Cleaning drops the columns the catalogue does not use, gives the rest
short names and keeps only rows with a subject.  Keys are built by exact
concatenation, so a missing part never produces a partial key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.functions.columns import concat_key
from tableprep.operators.aggregates import distinct_rows
from tableprep.operators.shape import drop_columns, drop_null_rows, rename_columns, tag_problems
from tableprep.sources.readers import read_named_table
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import new_folder

# Export columns the catalogue does not keep.
DROPPED = [
    "metadata_downloads",
    "metadata_id",
    "metadata_rank",
    "metadata_url",
    "metrics_difficulty_automated_readability_index",
    "c18",
    "c19",
]

# Export header -> catalogue column.
RENAMES = {
    "bibliography_congress_classifications": "classifications",
    "bibliography_languages": "languages",
    "bibliography_subjects": "subjects",
    "bibliography_title": "title",
    "bibliography_type": "type",
    "bibliography_author_birth": "author_birth",
    "bibliography_author_death": "author_death",
    "bibliography_author_name": "author_name",
    "bibliography_publication_day": "publication_day",
    "bibliography_publication_full": "publication_full",
    "bibliography_publication_month": "publication_month",
    "bibliography_publication_month_name": "publication_month_name",
    "bibliography_publication_year": "publication_year",
}

# Suffix that turns a subject text into its key.
SUBJECT_KEY_SUFFIX = "_S"


def catalog_clean(raw: DataFrame) -> DataFrame:
    """Drop unused columns, rename the rest, keep rows with a subject."""
    return raw.transform(drop_columns, DROPPED).transform(rename_columns, RENAMES).transform(drop_null_rows, ["subjects"])


def subject_key() -> F.Column:
    return concat_key(F.col("subjects"), SUBJECT_KEY_SUFFIX)


def catalog_books(raw: DataFrame) -> DataFrame:
    """Cleaned rows with ``BookID = title_author`` and ``SubjectID = subject_S``."""
    return (
        catalog_clean(raw)
        .withColumns({"BookID": concat_key(F.col("title"), "_", F.col("author_name")), "SubjectID": subject_key()})
        .drop("subjects")
    )


def catalog_subjects(raw: DataFrame) -> DataFrame:
    """The subject dimension: one row per distinct subject text, with its key."""
    return distinct_rows(catalog_clean(raw).select("subjects", subject_key().alias("SubjectID")))


def books_dedup_by_book_id(raw: DataFrame) -> DataFrame:
    """One actual catalogue row per non-NULL ``BookID``.

    Deduplication is an aggregation keyed by ``BookID`` that keeps the first
    row it meets, combined inside each task before the shuffle, so a key
    repeated on many rows ships one row per task.
    """
    columns = ["BookID", "SubjectID", "title", "author_name", "languages", "publication_year"]
    return catalog_books(raw).where(F.col("BookID").isNotNull()).select(*columns).dropDuplicates(["BookID"])


def books_per_author(raw: DataFrame) -> DataFrame:
    """Per author (NULL its own group): book rows and distinct non-NULL titles."""
    return (
        catalog_clean(raw)
        .groupBy("author_name")
        .agg(F.count(F.lit(1)).alias("book_rows"), F.count_distinct("title").alias("distinct_titles"))
    )


def shifted_row_checks() -> list[tuple[F.Column, str]]:
    """Checks in priority order: filled overflow columns, then a malformed year."""
    extra = F.col("c18").isNotNull() | F.col("c19").isNotNull()
    year = F.col("bibliography_publication_year")
    bad_year = year.isNotNull() & ~year.rlike("^[0-9]{4}\\z")
    return [(extra, "extra_fields"), (bad_year, "bad_year")]


def tag_catalog_rows(raw: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for a well-formed row) to every raw catalogue row."""
    return tag_problems(raw, shifted_row_checks())


def authors_per_language(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per language text: exact rows with an author and estimated distinct authors."""
    return (
        raw.where(F.col("bibliography_author_name").isNotNull())
        .groupBy(F.col("bibliography_languages").alias("language"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("bibliography_author_name", rsd).alias("authors"),
        )
    )


# -- jobs over a folder of tables -------------------------------------------------


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "book_catalog")


def run_books_master_clean(spark: SparkSession, tables: str) -> DataFrame:
    return catalog_clean(_raw(spark, tables))


def run_books_with_keys(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the keyed book rows as a Parquet table and return the written table."""
    output = output or new_folder(spark, "books")
    write_parquet(catalog_books(_raw(spark, tables)), output)
    return spark.read.parquet(output)


def run_book_subjects(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the subject dimension as a Parquet table and return the written table."""
    output = output or new_folder(spark, "subjects")
    write_parquet(catalog_subjects(_raw(spark, tables)), output)
    return spark.read.parquet(output)


def run_books_dedup_by_book_id(spark: SparkSession, tables: str) -> DataFrame:
    return books_dedup_by_book_id(_raw(spark, tables))


def run_books_per_author(spark: SparkSession, tables: str) -> DataFrame:
    return books_per_author(_raw(spark, tables))


def run_book_shifted_rows_quarantine(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Split the catalogue in one pass: good rows and quarantined bad rows.

    Rows are written once, partitioned by ``quality``: ``quality=good`` is the
    clean catalogue, ``quality=bad`` the quarantine, whole rows plus their
    reason.  Returns ``(metadata_id, reason)`` of the quarantined rows.
    """
    output = output or new_folder(spark, "catalog_checked")
    tagged = tag_catalog_rows(_raw(spark, tables))
    quality = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad"))
    rows = tagged.withColumn("quality", quality)
    write_parquet(rows, output, partition_by=["quality"])
    written = spark.read.schema(rows.schema).parquet(output)
    return written.where(F.col("quality") == "bad").select("metadata_id", "reason")


def run_book_authors_per_language_approx(spark: SparkSession, tables: str) -> DataFrame:
    return authors_per_language(_raw(spark, tables))


# -- reference SQL (DuckDB) over the raw tables, used to check the jobs ---------------

BOOKS_MASTER_CLEAN_SQL = """
SELECT bibliography_congress_classifications AS classifications, bibliography_languages AS languages,
       bibliography_subjects AS subjects, bibliography_title AS title, bibliography_type AS type,
       bibliography_author_birth AS author_birth, bibliography_author_death AS author_death,
       bibliography_author_name AS author_name, bibliography_publication_day AS publication_day,
       bibliography_publication_full AS publication_full, bibliography_publication_month AS publication_month,
       bibliography_publication_month_name AS publication_month_name,
       bibliography_publication_year AS publication_year
FROM book_catalog WHERE bibliography_subjects IS NOT NULL
"""

BOOKS_WITH_KEYS_SQL = f"""
SELECT classifications, languages, title, type, author_birth, author_death, author_name, publication_day,
       publication_full, publication_month, publication_month_name, publication_year,
       title || '_' || author_name AS BookID, subjects || '_S' AS SubjectID
FROM ({BOOKS_MASTER_CLEAN_SQL})
"""

BOOK_SUBJECTS_SQL = f"""
SELECT DISTINCT subjects, subjects || '_S' AS SubjectID FROM ({BOOKS_MASTER_CLEAN_SQL})
"""

BOOKS_PER_AUTHOR_SQL = f"""
SELECT author_name, CAST(count(*) AS BIGINT) AS book_rows, CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles
FROM ({BOOKS_MASTER_CLEAN_SQL}) GROUP BY author_name
"""

BOOK_SHIFTED_ROWS_QUARANTINE_SQL = """
SELECT metadata_id,
       CASE WHEN c18 IS NOT NULL OR c19 IS NOT NULL THEN 'extra_fields' ELSE 'bad_year' END AS reason
FROM book_catalog
WHERE c18 IS NOT NULL OR c19 IS NOT NULL
   OR (bibliography_publication_year IS NOT NULL
       AND NOT regexp_full_match(bibliography_publication_year, '[0-9]{4}'))
"""
