"""Laws of the jobs on the generated and odd tables, and brute-force checks of estimates."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tableprep.plans import books, cases, farm, links, students
from tableprep.sources.readers import read_named_table
from tests.conftest import tables
from tests.helpers import multiset, run_sql

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_every_subject_key_is_in_the_dimension(spark, scale):
    raw = read_named_table(spark, tables(scale), "book_catalog")
    keys = books.catalog_books(raw).select("SubjectID").distinct()
    assert keys.join(books.catalog_subjects(raw), "SubjectID", "left_anti").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_by_book_id_keeps_actual_rows(spark, scale):
    raw = read_named_table(spark, tables(scale), "book_catalog")
    out = books.books_dedup_by_book_id(raw)
    source = books.catalog_books(raw).where(F.col("BookID").isNotNull()).select(*out.columns)
    assert out.count() == out.select("BookID").distinct().count() == source.select("BookID").distinct().count()
    assert out.join(source, [out[c].eqNullSafe(source[c]) for c in out.columns], "left_anti").count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_splits_all_rows(spark, scale):
    folder = tables(scale)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"quarantine-{scale}")
    bad = books.run_book_shifted_rows_quarantine(spark, folder, output=out)
    good = spark.read.parquet(f"{out}/quality=good")
    raw = read_named_table(spark, folder, "book_catalog")
    assert bad.count() + good.count() == raw.count()
    assert good.where(F.col("reason").isNotNull()).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_export_files_are_ranges(spark, scale):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"sorted-{scale}")
    back = farm.run_farm_sorted_export(spark, tables(scale), files=4, output=out)
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert 1 <= len(files) <= 4
    previous_max = None
    for f in files:
        values = [r["sales"] for r in spark.read.parquet(os.path.join(out, f)).collect()]
        present = [v for v in values if v is not None]
        if previous_max is not None:
            assert all(v is not None for v in values)
            assert not present or min(present) >= previous_max
        if present:
            previous_max = max(present)
    assert back.count() == read_named_table(spark, tables(scale), "farm_reports").count()


@pytest.mark.parametrize("scale", SCALES)
def test_month_shares_sum_to_100(spark, scale):
    out = farm.run_farm_stand_month_share(spark, tables(scale))
    months = [c for c in out.columns if c != "farm_stand"]
    for r in out.collect():
        cells = [r[m] for m in months]
        assert all(c is None for c in cells) or sum(cells) <= 100.0 + 1e-6


@pytest.mark.parametrize("scale", SCALES)
def test_insert_new_law(spark, scale):
    folder = tables(scale)
    stored = read_named_table(spark, folder, "student_grade")
    target = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"grades-{scale}")
    after = students.run_student_grade_insert_new(spark, folder, target=target)
    ids = [r["id"] for r in after.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert after.join(stored, [after[c].eqNullSafe(stored[c]) for c in stored.columns], "left_semi").count() == stored.count()
    incoming = students.student_grade_rows(read_named_table(spark, folder, "grade_sheets"))
    new = students.new_rows(incoming, stored, ["name"])
    assert after.count() == stored.count() + new.count()
    again = students.load_new_students(spark, stored, incoming, target)
    assert multiset(students.read_students(spark, target).collect()) == multiset(after.collect())
    assert again.new_rows == new.count()


def test_stopped_insert_runs_again_to_the_same_table(spark, scratch):
    folder = tables("sf0.001")
    clean = students.run_student_grade_insert_new(spark, folder, target=os.path.join(scratch, "clean")).collect()
    for name, step in (("first", "stored"), ("second", "*_*")):
        target = os.path.join(scratch, name)
        students.run_student_grade_insert_new(spark, folder, target=target)
        # What a stop leaves: some of the write's files, and no marker that it finished.
        for left in glob.glob(os.path.join(target, f"load={step}")):
            os.remove(os.path.join(left, "_SUCCESS"))
            os.remove(sorted(glob.glob(os.path.join(left, "part-*")))[0])
        again = students.run_student_grade_insert_new(spark, folder, target=target).collect()
        assert multiset(r[1:] for r in again) == multiset(r[1:] for r in clean)
        assert sorted(r["id"] for r in again) == sorted(r["id"] for r in clean)


def test_stopped_merge_runs_again_on_the_same_paths(spark, scratch):
    folder = tables("sf0.001")
    stored = read_named_table(spark, folder, "student_grade")
    incoming = students.student_grade_rows(read_named_table(spark, folder, "grade_sheets"))
    target, quarantine = os.path.join(scratch, "merged"), os.path.join(scratch, "rejected")
    students.merge_students(spark, stored, incoming, target, quarantine)
    once = spark.read.parquet(target).collect(), spark.read.parquet(quarantine).collect()
    students.merge_students(spark, stored, incoming, target, quarantine)
    again = spark.read.parquet(target).collect(), spark.read.parquet(quarantine).collect()
    assert [multiset(r[1:] for r in once[0]), multiset(once[1])] == [multiset(r[1:] for r in again[0]), multiset(again[1])]
    ids = [r["id"] for r in again[0]]
    assert None not in ids and len(set(ids)) == len(ids)


def test_sorted_export_comes_back_in_order(spark, scratch):
    rows = farm.run_farm_sorted_export(spark, tables("sf0.001"), output=os.path.join(scratch, "sorted")).collect()
    sales = [r["sales"] for r in rows]
    assert sales == sorted(sales, key=lambda s: (s is not None, s or 0.0))


@pytest.mark.parametrize("scale", SCALES)
def test_upsert_law_and_idempotence(spark, scale):
    folder = tables(scale)
    stored = read_named_table(spark, folder, "student_grade")
    incoming = students.student_grade_rows(read_named_table(spark, folder, "grade_sheets"))
    root = spark.conf.get("spark.checkpoint.dir")
    t1, q1 = os.path.join(root, f"m1-{scale}"), os.path.join(root, f"r1-{scale}")
    students.merge_students(spark, stored, incoming, t1, q1)
    once = spark.read.parquet(t1)
    t2, q2 = os.path.join(root, f"m2-{scale}"), os.path.join(root, f"r2-{scale}")
    students.merge_students(spark, once, incoming, t2, q2)
    assert multiset(spark.read.parquet(t2).collect()) == multiset(once.collect())
    accepted = incoming.groupBy("name").count().where("count = 1 AND name IS NOT NULL").select("name")
    rows = incoming.join(accepted, "name")
    merged = once.join(rows.select("name"), "name")
    changed = merged.join(rows, [merged[c].eqNullSafe(rows[c]) for c in students.ROW_COLUMNS], "left_anti")
    assert changed.count() == 0
    rejected = spark.read.parquet(q1)
    assert rejected.count() + rows.count() == incoming.count()
    untouched = stored.join(accepted, "name", "left_anti")
    assert untouched.join(once, [untouched[c].eqNullSafe(once[c]) for c in stored.columns], "left_anti").count() == 0


def _rank_ok(values, q, value, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < value)
    hi = sum(1 for v in values if v <= value)
    target = q * n
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("scale", SCALES)
def test_ping_percentiles_within_rank_bound(spark, scale):
    folder = tables(scale)
    out = {r["manufacturer"]: r for r in links.run_link_ping_percentiles(spark, folder).collect()}
    pings = read_named_table(spark, folder, "link_pings")
    full = links.with_manufacturer(pings.where(~links.incomplete()), read_named_table(spark, folder, "transmitter_makers"))
    groups = {}
    for r in full.select("Manufacturer", "ping").collect():
        groups.setdefault(r["Manufacturer"], []).append(r["ping"])
    assert set(groups) == set(out)
    for m, vals in groups.items():
        slack = 0.01 * len(vals) + 1
        assert out[m]["probes"] == len(vals)
        assert _rank_ok(vals, 0.5, out[m]["p50"], slack) and _rank_ok(vals, 0.95, out[m]["p95"], slack)


@pytest.mark.parametrize("scale", SCALES)
def test_rate_quantiles_within_rank_bound(spark, scale):
    folder = tables(scale)
    out = {r["county"]: r for r in cases.run_case_rate_quantiles(spark, folder).collect()}
    cases_df = read_named_table(spark, folder, "case_rates").where(F.col("P14_100k").isNotNull())
    groups = {}
    for r in cases_df.select(cases.county_key().alias("c"), "P14_100k").collect():
        groups.setdefault(r["c"], []).append(r["P14_100k"])
    assert set(groups) == set(out)
    for c, vals in groups.items():
        slack = 0.01 * len(vals) + 1
        assert out[c]["reports"] == len(vals)
        for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            assert out[c][name] in vals and _rank_ok(vals, q, out[c][name], slack)


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_destination_estimates(spark, scale):
    folder = tables(scale)
    got = {r["source"]: r for r in links.run_source_distinct_destinations(spark, folder).collect()}
    _, exact = run_sql(
        "SELECT source, count(*), count(DISTINCT destination) FROM link_pings "
        "WHERE source IS NOT NULL AND destination IS NOT NULL GROUP BY source", folder
    )
    assert len(exact) == len(got)
    close = sum(1 for s, n, d in exact if got[s]["probes"] == n and abs(got[s]["destinations"] - d) <= 0.05 * d)
    assert all(got[s]["probes"] == n for s, n, _ in exact)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("scale", SCALES)
def test_authors_per_language_estimates(spark, scale):
    folder = tables(scale)
    got = {r["language"]: r for r in books.run_book_authors_per_language_approx(spark, folder).collect()}
    _, exact = run_sql(
        "SELECT bibliography_languages, count(*), count(DISTINCT bibliography_author_name) FROM book_catalog "
        "WHERE bibliography_author_name IS NOT NULL GROUP BY 1", folder
    )
    assert len(exact) == len(got)
    for lang, n, d in exact:
        assert got[lang]["rows"] == n and abs(got[lang]["authors"] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", SCALES)
def test_partition_profile_counts_every_row(spark, scale):
    out = farm.run_farm_partition_profile(spark, tables(scale)).collect()
    assert sum(r["rows"] for r in out) == read_named_table(spark, tables(scale), "farm_reports").count()
