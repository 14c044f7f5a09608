"""The command entry point on raw CSV exports with their original headers (all rows are made up)."""

import os

from tableprep.cli import run
from tests.helpers import multiset


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_cars_command_flattens_headers(spark, scratch):
    header = ("Engine_Information.Transmission,Fuel_Information.Fuel_Type,Identification.ID,"
              "Identification.Make,Identification.Year,Dimensions.Height\n")
    path = write(os.path.join(scratch, "cars.csv"), header + '"6 Speed","Gasoline","id1","Audi","2009","140"\n'
                 '"6 Speed","Gasoline","id1","Audi","2009","140"\n')
    out = run(spark, ["cars", "--input", path, "--output", os.path.join(scratch, "out")])["cars"]
    assert multiset(out.collect()) == multiset([("id1", "Audi", "2009", "6 Speed", "Gasoline")] * 2)
    assert os.path.isdir(os.path.join(scratch, "out", "cars"))


def test_network_command_infers_types(spark, scratch):
    probes = write(os.path.join(scratch, "net.csv"), "source,destination,ping,errors\nmov5,kip11,97,0\nkip11,mov5,0,0\nkip12,mov5,,1\n")
    makers = write(os.path.join(scratch, "makers.csv"), "Transmitter_id,Manufacturer\nkip,Kiln Ltd\n")
    out = run(spark, ["network-transit", "--input", probes, "--makers", makers, "--show", "5"])
    assert multiset(out["bands"].collect()) == multiset([("mov5", "CGTD"), ("kip11", "ACPT"), ("ERR", "ERR")])
    assert out["incomplete"].collect()[0][0] == 1
    assert multiset(out["anomalies"].collect()) == multiset([("mov5", "kip11")])


def test_student_command_loads_target(spark, scratch):
    sheets = write(os.path.join(scratch, "s.csv"), "Student_Name,Grades\nAnn,6 3 9 11 5 8\nAnn,6 3 9 11 5 8\nBo,1 7\n")
    target = os.path.join(scratch, "grades")
    out = run(spark, ["student-subjects", "--input", sheets, "--target", target])["student_grade"]
    assert multiset(r[1:] for r in out.collect()) == multiset(
        [("Ann", "6", "R", "9", "11", "R"), ("Bo", "R", "7", None, None, None)]
    )
    again = run(spark, ["student-subjects", "--input", sheets, "--target", target])["student_grade"]
    assert again.count() == 2


def test_complex_file_command(spark, scratch):
    path = write(os.path.join(scratch, "t.txt"), "one\ntwo")
    out = run(spark, ["complex-file", "--input", path, "--format", "TXT"])["rows"]
    assert [r[0] for r in out.collect()] == ["one", "two"]


def test_master_sale_command_with_export_headers(spark, scratch):
    # Dotted headers and two blank ones, as exports have them.
    header = ("bibliography.congress classifications,bibliography.languages,bibliography.subjects,"
              "bibliography.title,bibliography.type,metadata.downloads,metadata.id,metadata.rank,metadata.url,"
              "bibliography.author.birth,bibliography.author.death,bibliography.author.name,"
              "bibliography.publication.day,bibliography.publication.full,bibliography.publication.month,"
              "bibliography.publication.month name,bibliography.publication.year,"
              "metrics.difficulty.automated readability index,,\n")
    row = 'TX,nl,Bridges,"Spans, Vol. 4",Atlas,302,77,1,none,1960,,"Visser, Noor",9,"August, 2004",8,August,2004,11.2,,\n'
    no_subject = 'TX,nl,,"Locks",Atlas,12,78,6,none,1960,,"Visser, Noor",2,"March, 2007",3,March,2007,9,,\n'
    path = write(os.path.join(scratch, "books.csv"), header + row + no_subject)
    out = run(spark, ["books", "--input", path])["books"].collect()
    assert len(out) == 1
    assert out[0]["BookID"] == "Spans, Vol. 4_Visser, Noor" and out[0]["SubjectID"] == "Bridges_S"
    clean = run(spark, ["master-sale", "--input", path])["books"]
    assert clean.columns[:3] == ["classifications", "languages", "subjects"] and len(clean.columns) == 13


def test_airline_covid_foods_and_farm_commands(spark, scratch):
    flights = write(os.path.join(scratch, "airlines.csv"),
                    "Airport.Code,Time.Label,Time.Month,Statistics.Flights.Total\n"
                    "AAA,2005/01,1,10\nAAA,2005/01,1,20\nAAA,2005/03,3,90\nAAA,2006/03,3,500\n")
    out = run(spark, ["airline", "--input", flights, "--year", "2005"])
    share = out["month_share"].collect()[0]
    assert (share["airport_code"], share["Jan"], share["March"]) == ("AAA", 25.0, 75.0)
    assert {(r["month"], r["total_flights"]) for r in out["month_totals"].collect()} == {(1, 30), (3, 590)}

    covid = write(os.path.join(scratch, "covid.csv"),
                  "OBJECTID,LE_ID,ENGLISH,COUNTY,GUID,P14_100k,EventDate\n"
                  "1,10,Area,KERRY,g1,12.5,2020/11/23 00:00:00\n2,10,Area,KERRY,g2,,2021/02/30 00:00:00\n")
    dates = {r["OBJECTID"]: r["EventDateParsed"] for r in run(spark, ["covid-19", "--input", covid])["cases"].collect()}
    assert str(dates[1]) == "2020-11-23" and dates[2] is None

    foods = write(os.path.join(scratch, "foods.csv"),
                  "FOOD NAME,SCIENTIFIC NAME,GROUP,SUB GROUP\nBasil,Ocimum,Herbs and  Spices,Herbs\nDill,Anethum,Herbs,herbs\n")
    herbs = run(spark, ["generic-foods", "--input", foods])["foods"]
    assert herbs.columns == ["food_name", "scientific_name", "group", "sub_group"]
    assert herbs.collect() == [("Basil", "Ocimum", "Herbs_and__Spices", "Herbs")]

    farm_csv = write(os.path.join(scratch, "farm.csv"),
                     "farm_stand,month,year,days,visitors,total_sales,total_snap_sales,total_double_sales\n"
                     "A,June,2020,4,100,1204.50,10,1\nB,July,2020,4,90,n/a,,2\n")
    result = run(spark, ["farm-data", "--input", farm_csv, "--partitions", "2"])
    summary = result["summary"].collect()[0]
    assert (summary["total_sales"], summary["total_double_sales"]) == (1204.5, 3.0)
    assert sum(r["rows"] for r in result["partitions"].collect()) == 2
