"""Physical plans: native expressions only, pushed filters, one exchange per aggregation."""

import pytest

from tableprep.plans import airline, books, cards, cases, farm, links, students, vehicles
from tests.conftest import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

NATIVE_JOBS = [
    links.run_link_bands,
    links.run_manufacturer_band_counts,
    links.run_link_error_rate_by_source,
    books.run_books_per_author,
    farm.run_farm_sales_summary,
    farm.run_farm_stand_month_share,
    cards.run_card_month_share,
    cases.run_case_county_daily_peak,
    students.run_student_grade_rows,
    students.run_student_load_counts,
    vehicles.run_car_fuel_share_by_make,
    airline.run_airport_month_share,
]


def plan_text(df) -> str:
    """The executed plan; after adaptive execution, only its final plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, tables("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_share_pivot_sums_once_per_bucket_then_pivots(spark):
    df = farm.run_farm_stand_month_share(spark, tables("sf0.001"))
    df.collect()
    text = plan_text(df)
    # One exchange of partial sums per (stand, month), one of per-stand rows.
    assert text.count("Exchange hashpartitioning") == 2


def test_lookup_is_broadcast(spark):
    df = links.run_transmitter_manufacturers(spark, tables("sf0.001"))
    assert "BroadcastHashJoin" in plan_text(df)


def test_fetch_by_names_filter_reaches_the_scan(spark):
    df = students.fetch_by_names(spark, tables("sf0.001"), ["A'b", "c"])
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(name" in text or "PushedFilters: [IsNotNull(name), In(name" in text


def test_scan_reads_only_needed_columns(spark):
    df = vehicles.run_car_records(spark, tables("sf0.001"))
    text = plan_text(df)
    # Columns are read in table order; the first needed one leads the pruned schema.
    assert "ReadSchema: struct<engine_information_transmission:string" in text


def test_empty_name_list_reads_nothing(spark):
    assert students.fetch_by_names(spark, tables("sf0.001"), []).count() == 0
