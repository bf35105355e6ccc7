"""Reports over a small hand-made CSV delivery with typical defects.

The lines are made up for the test: a repeated header, a quoted comma, a
seven-field line, empty, malformed and NaN measures, a bad time and a
missing zone id.
"""

from pyspark.sql import functions as F

from gridstats.plans import reports
from gridstats.schema import HEADER_LINE
from gridstats.sources.csv import csv_readings, scan_csv
from gridstats.sources.landing import tag_country

IT_LINES = [
    HEADER_LINE,
    "2021-01-01 00:00:00,Italy,Italy,IT,99.5,150,40,30,src,false,",
    "2021-01-01 01:00:00,Italy,Italy,IT,100.5,150,100,30,src,false,",
    '2021-02-01 00:00:00,Italy,"Italy, mainland",IT,200,250,10,5,src,false,',
    "2021-02-01 01:00:00,Italy,Italy,IT,400,,30,,src,false,",
    "2021-03-28 02:00:00,Italy,Italy,IT,50,60,70",
    "2021-03-01 00:00:00,Italy,Italy,IT,,60,70,60,src,false,",
    "2021-03-01 01:00:00,Italy,Italy,IT,n/a,60,70,60,src,false,",
    "2021-03-01 02:00:00,Italy,Italy,IT,NaN,60,70,60,src,false,",
    "not-a-date,Italy,Italy,IT,1,1,1,1,src,false,",
    HEADER_LINE,
    "2022-01-01 00:00:00,Italy,Italy,,10,20,90,80,src,false,",
]
SE_LINES = [HEADER_LINE, "2021-01-01 00:00:00,Sweden,Sweden,SE,0,20,99,70,src,false,"]
# A file with its columns in another order is skipped, not misread.
SWAPPED = HEADER_LINE.replace("Carbon intensity gCO₂eq/kWh (direct)", "X").replace(
    "Carbon-free energy percentage (CFE%)", "Carbon intensity gCO₂eq/kWh (direct)").replace(
    "X", "Carbon-free energy percentage (CFE%)")
XX_LINES = [SWAPPED, "2021-01-01 00:00:00,Italy,Italy,IT,40,150,99.5,30,src,false,"]


def dirty_lines(spark):
    rows = []
    for name, lines in (("IT_dirty.csv", IT_LINES), ("SE_dirty.csv", SE_LINES), ("IT_swapped.csv", XX_LINES)):
        rows += [(f"/data/csv/hourly/{name}", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_yearly_by_zone_id(spark):
    yearly = reports.yearly_report(csv_readings(dirty_lines(spark)), "zone_id", per_country=False)
    got = collect(yearly, ["year", "zone_id", "carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max"])
    assert got == [(2021, "IT", 170.0, 50.0, 400.0, 50.0, 10.0, 100.0), (2021, "SE", 0.0, 0.0, 0.0, 99.0, 99.0, 99.0)]


def test_monthly_and_strict(spark):
    readings = csv_readings(dirty_lines(spark))
    got = collect(reports.monthly_report(readings, ("IT",)), ["period", "carbon_mean", "cfe_mean"])
    assert got == [("2021_01", 100.0, 70.0), ("2021_02", 300.0, 20.0), ("2021_03", 50.0, 70.0), ("2022_01", 10.0, 90.0)]
    strict = collect(reports.monthly_report(readings, ("IT",), strict=True), ["period", "carbon_mean", "cfe_mean"])
    assert strict == [("2021_01", 100.0, 70.0), ("2021_02", 200.0, 10.0), ("2022_01", 10.0, 90.0)]


def test_extremes_break_ties_by_earlier_month(spark):
    monthly = reports.monthly_report(csv_readings(dirty_lines(spark)), ("IT",))
    ext = reports.extremes_report(monthly, 5)
    assert ext.count() == 16
    block3 = [r["period"] for r in ext.where(F.col("block") == 3).orderBy("rank").collect()]
    assert block3 == ["2022_01", "2021_01", "2021_03", "2021_02"]


def test_quoted_comma_and_skipped_header(spark):
    scanned = scan_csv(dirty_lines(spark))
    assert scanned.where(F.col("file_path").endswith("IT_swapped.csv")).count() == 0
    names = {r["zone_name"] for r in scanned.collect()}
    assert "Italy, mainland" in names


def test_country_tags(spark):
    listing = spark.createDataFrame(
        [("/data/csv/hourly/misc.csv",), ("/data/csv/hourly/IT_result.csv",), ("/data/csv/hourly/IT_dirty.csv",)],
        "file_path string",
    )
    got = dict((r[0], r[1]) for r in tag_country(listing).collect())
    assert got["/data/csv/hourly/misc.csv"] == "unknown"
    assert got["/data/csv/hourly/IT_dirty.csv"] == "IT"


def test_empty_country_selection_gives_no_rows(spark):
    readings = csv_readings(dirty_lines(spark))
    assert reports.monthly_report(readings, ("FR",)).count() == 0
