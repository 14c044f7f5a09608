"""Hand-worked examples; all names and numbers are made up for these tests."""

import datetime as dt

from tableprep.plans import airline, books, cards, cases, farm, foods, links, students, vehicles
from tests.helpers import multiset


def test_student_grades_recode_and_dedupe(spark):
    sheets = spark.createDataFrame(
        [
            (None, None),
            ("Imani", "5 6 05 +5 -3 9"),
            ("D'Arcy", "9"),
            ("Imani", "5 6 05 +5 -3 9"),
            ("Teo", "12 B  6.5 0"),
            ("Imani", "6 6 6 6 6"),
            ("Soraya", None),
        ],
        "Student_Name string, Grades string",
    )
    out = students.student_grades(sheets)
    assert multiset(out.collect()) == multiset(
        [
            (None, None, None, None, None, None),
            ("Imani", "R", "6", "R", "R", "R"),
            ("D'Arcy", "9", None, None, None, None),
            ("Teo", "12", "B", "", "6.5", "R"),
            ("Imani", "6", "6", "6", "6", "6"),
            ("Soraya", None, None, None, None, None),
        ]
    )


def test_airport_shares(spark):
    flights = spark.createDataFrame(
        [
            ("AAA", "2005/01", 1, 10),
            ("AAA", "2005/01", 1, 20),
            ("AAA", "2005/03", 3, 90),
            ("AAA", "2006/03", 3, 500),
            ("BBB", "2005/02", 2, 0),
            ("CCC", "2005/04", None, 5),
            ("CCC", "2005/04", 13, 5),
            ("CCC", "2005/04", 4, 10),
        ],
        "airport_code string, time_label string, time_month int, statistics_flights_total int",
    )
    rows = {r["airport_code"]: r for r in airline.airport_seasonality(flights).collect()}
    assert (rows["AAA"]["Jan"], rows["AAA"]["March"], rows["AAA"]["Feb"]) == (25.0, 75.0, 0.0)
    assert rows["AAA"].asDict().keys() >= set(airline.MONTH_LABELS)
    assert all(rows["BBB"][m] is None for m in airline.MONTH_LABELS)
    assert rows["CCC"]["Apr"] == 50.0
    totals = {(r["airport_code"], r["month"]): r["total_flights"] for r in airline.month_totals(
        flights.withColumnRenamed("time_month", "time_month")).collect()}
    assert totals[("AAA", 3)] == 590 and totals[("CCC", None)] == 5 and totals[("CCC", 13)] == 5


def test_network_reports_agree_on_incomplete_probes(spark):
    pings = spark.createDataFrame(
        [
            ("kqd7", "zul40", 12, 0),
            ("zul40", "kqd9", 64, 0),
            ("kqd9", "kqd7", 431, 2),
            ("kqd7", None, 8, 0),
            ("pw", "zul40", 0, 0),
            (None, None, None, None),
        ],
        "source string, destination string, ping int, errors int",
    )
    makers = spark.createDataFrame([("zul", "North Works"), ("kqd", "Quay Radio")], "Transmitter_id string, Manufacturer string")
    bands = links.link_bands(pings).collect()
    assert bands == [("kqd7", "ACPT"), ("zul40", "CGTD"), ("kqd9", "OVLD"), ("ERR", "ERR"), ("pw", "ACPT"), ("ERR", "ERR")]
    assert links.link_null_row_count(pings).collect()[0][0] == 2
    assert multiset(links.ping_anomalies(pings).collect()) == multiset([("kqd7", "zul40"), ("zul40", "kqd9"), ("kqd9", "kqd7")])
    named = multiset(links.transmitter_manufacturers(pings, makers).collect())
    assert named == multiset([("kqd", "Quay Radio")] * 3 + [("zul", "North Works")] + [("ERR", "ERR")] * 2)


def test_card_products_are_unrounded(spark):
    series = spark.createDataFrame(
        [("S1", "2020.1", "0.7", "3"), ("S1", "2020.03", "181.25", "4"), ("S2", "2020.02", "..", "3"),
         ("S2", "2020.02", " 10 ", "0"), ("S3", "2020.05", None, "6")],
        "Series_reference string, Period string, Data_value string, Magnitude string",
    )
    values = [r["total_units_value"] for r in cards.card_totals(series).collect()]
    assert values == [0.7 * 3, 725.0, None, 0.0, None]
    share = {r["Series_reference"]: r for r in cards.month_share(series.withColumn("Group", series["Period"])).collect()}
    assert round(share["S1"]["m10"] + share["S1"]["m03"], 9) == 100.0 and share["S1"]["m01"] == 0.0
    assert all(share["S3"][f"m{m:02d}"] is None for m in range(1, 13))


def test_case_dates_outside_january(spark):
    rows = spark.createDataFrame(
        [(1, "2020/11/23 00:00:00"), (2, "2021/02/30 00:00:00"), (3, None), (4, "2022/07/04 12:30:00")],
        "OBJECTID long, EventDate string",
    )
    got = {r["OBJECTID"]: r["EventDateParsed"] for r in cases.case_dates(rows).collect()}
    assert got == {1: dt.date(2020, 11, 23), 2: None, 3: None, 4: dt.date(2022, 7, 4)}


def test_book_keys_with_null_author_and_comma(spark):
    names = ["bibliography_congress_classifications", "bibliography_languages", "bibliography_subjects",
             "bibliography_title", "bibliography_type", "metadata_downloads", "metadata_id", "metadata_rank",
             "metadata_url", "bibliography_author_birth", "bibliography_author_death", "bibliography_author_name",
             "bibliography_publication_day", "bibliography_publication_full", "bibliography_publication_month",
             "bibliography_publication_month_name", "bibliography_publication_year",
             "metrics_difficulty_automated_readability_index", "c18", "c19"]
    base = ["QK", "pt", "Tides", "Salt, and After", "Map", "88", "9104", "17", "none", "1931", None, "Okafor, Lin",
            "30", "May, 2011", "5", "May", "2011", "4.4", None, None]
    no_author = base.copy()
    no_author[11] = None
    no_subject = base.copy()
    no_subject[2] = None
    spaced = base.copy()
    spaced[2] = " Tides"
    df = spark.createDataFrame([tuple(base), tuple(no_author), tuple(no_subject), tuple(spaced), tuple(base)],
                               ", ".join(f"{n} string" for n in names))
    keyed = books.catalog_books(df).select("BookID", "SubjectID").collect()
    assert multiset(keyed) == multiset([
        ("Salt, and After_Okafor, Lin", "Tides_S"), (None, "Tides_S"),
        ("Salt, and After_Okafor, Lin", " Tides_S"), ("Salt, and After_Okafor, Lin", "Tides_S"),
    ])
    assert multiset(books.catalog_subjects(df).collect()) == multiset([("Tides", "Tides_S"), (" Tides", " Tides_S")])
    assert len(books.catalog_clean(df).columns) == 13


def test_cars_keep_transmission_and_fuel_apart(spark):
    df = spark.createDataFrame(
        [("id1", "Audi", "2009", "6 Speed Automatic", "Gasoline"), ("id1", "Audi", "2009", "6 Speed Automatic", "Gasoline"),
         ("id2", "Audi", "2010", None, "E85")],
        "identification_id string, identification_make string, identification_year string, "
        "engine_information_transmission string, fuel_information_fuel_type string",
    )
    out = vehicles.car_records(df).collect()
    assert out[0].asDict() == {"id": "id1", "make": "Audi", "year": "2009", "transmission": "6 Speed Automatic",
                               "fuelType": "Gasoline"}
    assert len(out) == 3
    share = vehicles.fuel_share_by_make(df).collect()[0]
    assert round(share["gasoline"], 9) == round(200 / 3, 9) and share["electricity"] == 0.0


def test_foods_keep_exact_subgroup(spark):
    df = spark.createDataFrame(
        [("Basil", "Ocimum", "Herbs and  Spices ", "Herbs"), ("Dill", "Anethum", "Herbs", "herbs"),
         ("Mint", None, None, "Herbs"), ("Sage", "Salvia", "Herbs", " Herbs")],
        "food_name string, scientific_name string, group string, sub_group string",
    )
    assert multiset(foods.food_subgroup(df).collect()) == multiset(
        [("Basil", "Ocimum", "Herbs_and__Spices_", "Herbs"), ("Mint", None, None, "Herbs")]
    )


def test_farm_totals_skip_bad_amounts(spark):
    df = spark.createDataFrame(
        [("A", "January", "2020", "1204.50", "10", "1"), ("A", "Sept", "2020", "n/a", "", "2"),
         ("B", "March", "2020", " 312.4", "-", "1,204.50"), ("B", "March", "2020", None, None, None)],
        "farm_stand string, month string, year string, total_sales string, total_snap_sales string, "
        "total_double_sales string",
    )
    row = farm.farm_summary(df).collect()[0].asDict()
    assert row == {"total_sales": 1516.9, "total_snap_sales": 10.0, "total_double_sales": 3.0,
                   "max_total_sales": 1204.5, "min_total_sales": 312.4, "mean_total_sales": 1516.9 / 2}
    empty = farm.farm_summary(df.where("false")).collect()[0]
    assert all(v is None for v in empty)
