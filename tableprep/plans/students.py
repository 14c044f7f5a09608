"""Student grade jobs: recode grade sheets and load them into the grade table.

A grade sheet row is a name and a text of grade tokens split by single
spaces.  The first five tokens become ``grade_1`` .. ``grade_5``; a token that
is a whole number below the pass mark becomes ``R``.  The stored grade table
adds a unique ``id`` per row and is keyed for loads by ``name`` (exact text).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tableprep.functions.columns import recode_below, split_tokens
from tableprep.operators.aggregates import distinct_rows
from tableprep.operators.joins import (
    load_counts_by_key,
    matched_rows,
    new_rows,
    next_id_after,
    upsert,
    number_rows,
)
from tableprep.sources.readers import read_named_table, read_rows_where_in
from tableprep.sources.sinks import write_parquet
from tableprep.sources.storage import cut_lineage, finished_folders, new_folder

KEY = ["name"]
WIDTH = 5
PASS_MARK = 6
FAIL_LABEL = "R"
GRADE_COLUMNS = [f"grade_{i}" for i in range(1, WIDTH + 1)]
ROW_COLUMNS = ["name", *GRADE_COLUMNS]
STORED_COLUMNS = ["id", *ROW_COLUMNS]
STORED_SCHEMA = StructType(
    [StructField("id", LongType()), *[StructField(c, StringType()) for c in ROW_COLUMNS]]
)


def recoded_grades(
    sheets: DataFrame, width: int = WIDTH, pass_mark: int = PASS_MARK, label: str = FAIL_LABEL
) -> DataFrame:
    """``name`` and ``grade_1`` .. ``grade_<width>`` per sheet row, not deduplicated.

    Extra tokens are ignored; missing tokens and NULL grades give NULL.
    """
    tokens = recode_below(split_tokens("Grades", " "), pass_mark, label)
    return sheets.select(
        F.col("Student_Name").alias("name"),
        *[F.get(tokens, i).alias(f"grade_{i + 1}") for i in range(width)],
    )


def student_grade_rows(sheets: DataFrame, width: int = WIDTH, pass_mark: int = PASS_MARK, label: str = FAIL_LABEL) -> DataFrame:
    """Distinct recoded rows; NULLs equal each other."""
    return distinct_rows(recoded_grades(sheets, width, pass_mark, label))


def student_grades(sheets: DataFrame, width: int = WIDTH, pass_mark: int = PASS_MARK) -> DataFrame:
    """The student command's report: recoded grade rows, deduplicated, ready to load by name."""
    return student_grade_rows(sheets, width, pass_mark)


def insert_new(stored: DataFrame, incoming: DataFrame, next_id: int) -> DataFrame:
    """Incoming rows whose name is not stored, with new ids from ``next_id`` on.

    A NULL name is always new.  Two incoming rows with one new name and
    different grades are both inserted.
    """
    return number_rows(new_rows(incoming, stored, KEY), "id", next_id).select(*STORED_COLUMNS)


def stored_in_batch(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows, each once, whose name occurs in the batch."""
    return matched_rows(stored, incoming, KEY)


def student_load_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row: stored rows the batch matches and incoming rows that are new, from one scan of each."""
    return load_counts_by_key(incoming, stored, KEY)


def fail_share_by_position(rows: DataFrame) -> DataFrame:
    """Per grade position: graded rows, failed rows and the failing percentage.

    One aggregation computes all positions; its single row is then turned
    into one row per position.
    """
    aggs = []
    for i, c in enumerate(GRADE_COLUMNS, start=1):
        aggs += [F.count(c).alias(f"g{i}"), F.count_if(F.col(c) == F.lit(FAIL_LABEL)).alias(f"f{i}")]
    wide = rows.agg(*aggs)
    per_position = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("position"), F.col(f"g{i}").alias("graded"), F.col(f"f{i}").alias("failed"))
                for i in range(1, len(GRADE_COLUMNS) + 1)
            ]
        )
    )
    out = wide.select(per_position.alias("p")).select("p.position", "p.graded", "p.failed")
    return out.withColumn(
        "fail_pct", F.when(F.col("graded") > 0, F.lit(100.0) * F.col("failed") / F.col("graded"))
    )


def records_union(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct rows of the stored table (without ids) and the batch, by column name."""
    return distinct_rows(stored.select(*ROW_COLUMNS).unionByName(incoming.select(*ROW_COLUMNS)))


# The table's folders, one for each load.
LOAD = "load"


@dataclass
class LoadResult:
    """Outcome of a load: counts taken before writing, and where the table is."""

    matched: int
    new_rows: int
    table: str


def read_students(spark: SparkSession, target: str) -> DataFrame:
    """The grade table that loads have built in ``target``; unfinished loads don't count."""
    loads = finished_folders(spark, f"{target}/{LOAD}=*")
    return spark.read.schema(STORED_SCHEMA).parquet(*loads) if loads else spark.createDataFrame([], STORED_SCHEMA)


def load_new_students(spark: SparkSession, stored: DataFrame, incoming: DataFrame, target: str) -> LoadResult:
    """Insert-if-absent load of a batch into the grade table folder ``target``.

    The table starts as a copy of ``stored``, and each load adds one folder,
    named by a checksum of its rows.  A load that was stopped left an
    unfinished folder, which no reader counts; running it again replaces that
    folder.  Running a finished load again changes nothing.  New rows are
    numbered from the largest id on.
    """
    start = f"{target}/{LOAD}=stored"
    if not finished_folders(spark, start):
        write_parquet(stored.select(*STORED_COLUMNS), start, mode="overwrite")
    incoming = cut_lineage(incoming, "student_grade_incoming")
    rows, checksum = incoming.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*ROW_COLUMNS))).first()
    own = f"{target}/{LOAD}={rows}_{(checksum or 0) % 2**64:016x}"
    others = [f for f in finished_folders(spark, f"{target}/{LOAD}=*") if f.rpartition("/")[2] != own.rpartition("/")[2]]
    current = spark.read.schema(STORED_SCHEMA).parquet(*others)
    counts = student_load_counts(current, incoming).first()
    if not finished_folders(spark, own):
        write_parquet(insert_new(current, incoming, next_id_after(current, "id")), own, mode="overwrite")
    return LoadResult(int(counts["matched"]), int(counts["new_rows"]), target)


def merge_students(
    spark: SparkSession, stored: DataFrame, incoming: DataFrame, target: str, quarantine: str
) -> tuple[str, str]:
    """Upsert a batch into a new table folder; rejected batch rows go to a quarantine folder.

    The batch is written once to the shared folder so that the quarantine and
    the merge read it instead of recomputing it.  The merged table is written
    by one job to a folder of its own; publishing it is a single switch of
    what readers point at (for example a catalog table's location).  Both
    folders are replaced, so a merge that was stopped can run again on the
    same paths; a folder that holds the stored input is refused.
    """
    incoming = cut_lineage(incoming, "student_grade_incoming")
    merged, rejected = upsert(stored, incoming, KEY, id_column="id", next_id=next_id_after(stored, "id"))
    write_parquet(rejected, quarantine, mode="overwrite")
    write_parquet(merged.select(*STORED_COLUMNS), target, mode="overwrite")
    return target, quarantine


# -- jobs over a folder of tables -------------------------------------------------


def _sheets(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "grade_sheets")


def _stored(spark: SparkSession, tables: str) -> DataFrame:
    return read_named_table(spark, tables, "student_grade")


def _incoming(spark: SparkSession, tables: str) -> DataFrame:
    return student_grade_rows(_sheets(spark, tables))


def run_student_grade_rows(spark: SparkSession, tables: str) -> DataFrame:
    return _incoming(spark, tables)


def run_student_grade_insert_new(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    target = target or new_folder(spark, "student_grade")
    load_new_students(spark, _stored(spark, tables), _incoming(spark, tables), target)
    return read_students(spark, target)


def run_student_grade_upsert(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    target = target or new_folder(spark, "student_grade_merged")
    quarantine = new_folder(spark, "student_grade_rejected")
    merge_students(spark, _stored(spark, tables), _incoming(spark, tables), target, quarantine)
    return spark.read.parquet(target)


def run_student_load_counts(spark: SparkSession, tables: str) -> DataFrame:
    return student_load_counts(_stored(spark, tables), _incoming(spark, tables))


def run_stored_students_in_batch(spark: SparkSession, tables: str) -> DataFrame:
    return stored_in_batch(_stored(spark, tables), _incoming(spark, tables))


def fetch_by_names(spark: SparkSession, tables: str, names: Sequence[str]) -> DataFrame:
    """Stored rows whose name is in ``names``; the filter is pushed into the scan."""
    return read_rows_where_in(_stored(spark, tables), "name", names)


def run_student_fail_share_by_position(spark: SparkSession, tables: str) -> DataFrame:
    return fail_share_by_position(_incoming(spark, tables))


def run_student_records_union(spark: SparkSession, tables: str) -> DataFrame:
    # The union is deduplicated as a whole, so the batch need not be deduplicated first.
    return records_union(_stored(spark, tables), recoded_grades(_sheets(spark, tables)))


# -- reference SQL (DuckDB) over the raw tables, used to check the jobs ---------------

_BELOW_PASS = "regexp_full_match(t, '-[0-9]+|\\+?0*[0-5]')"

STUDENT_GRADE_ROWS_SQL = f"""
WITH s AS (SELECT Student_Name AS name,
                  list_transform(string_split(Grades, ' '), lambda t: CASE WHEN {_BELOW_PASS} THEN 'R' ELSE t END) AS g
           FROM grade_sheets)
SELECT DISTINCT name, g[1] AS grade_1, g[2] AS grade_2, g[3] AS grade_3, g[4] AS grade_4, g[5] AS grade_5 FROM s
"""

STORED_STUDENTS_IN_BATCH_SQL = f"""
SELECT * FROM student_grade WHERE name IN (SELECT name FROM ({STUDENT_GRADE_ROWS_SQL}) WHERE name IS NOT NULL)
"""

STUDENT_LOAD_COUNTS_SQL = f"""
WITH inc AS ({STUDENT_GRADE_ROWS_SQL})
SELECT (SELECT CAST(count(*) AS BIGINT) FROM student_grade WHERE name IN (SELECT name FROM inc WHERE name IS NOT NULL))
           AS matched,
       (SELECT CAST(count(*) AS BIGINT) FROM inc
        WHERE name IS NULL OR name NOT IN (SELECT name FROM student_grade WHERE name IS NOT NULL)) AS new_rows
"""

STUDENT_FAIL_SHARE_BY_POSITION_SQL = f"""
WITH r AS ({STUDENT_GRADE_ROWS_SQL}),
p AS (SELECT unnest([1, 2, 3, 4, 5]) AS position),
u AS (SELECT 1 AS position, grade_1 AS g FROM r UNION ALL SELECT 2, grade_2 FROM r UNION ALL
      SELECT 3, grade_3 FROM r UNION ALL SELECT 4, grade_4 FROM r UNION ALL SELECT 5, grade_5 FROM r)
SELECT p.position, CAST(count(u.g) AS BIGINT) AS graded,
       CAST(count(*) FILTER (WHERE u.g = 'R') AS BIGINT) AS failed,
       CASE WHEN count(u.g) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE u.g = 'R') / count(u.g) END AS fail_pct
FROM p LEFT JOIN u ON u.position = p.position GROUP BY p.position
"""

STUDENT_RECORDS_UNION_SQL = f"""
SELECT name, grade_1, grade_2, grade_3, grade_4, grade_5 FROM student_grade
UNION
SELECT name, grade_1, grade_2, grade_3, grade_4, grade_5 FROM ({STUDENT_GRADE_ROWS_SQL})
"""
