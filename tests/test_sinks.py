"""Report files: exact bytes, one file per report, replacement and empty input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridstats.sinks import csv_files


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="gridstats-sink-")


def yearly_rows(spark, rows):
    df = spark.createDataFrame(rows, "country string, year int, zone_id string, carbon_mean double, carbon_min double, "
                                     "carbon_max double, cfe_mean double, cfe_min double, cfe_max double")
    return df.select("country", "year", "zone_id", csv_files.yearly_line(df).alias("line"))


ROWS = [
    ("IT", 2022, "IT", 1.0, 0.5, 2.0, 50.0, 40.0, 60.0),
    ("IT", 2021, "IT-0001", 0.0078125, 0.0, 1e7, 12.3456785, 1.0, 2.0),
    ("SE", 2021, "SE 1,2", -2.5, -3.0, 0.0, 99.0, 98.0, 100.0),
    ("IT", 2021, "IT", 3.0, 3.0, 3.0, 3.0, 3.0, 3.0),
]


def test_single_file_exact_bytes_and_replacement(spark, out_dir):
    path = os.path.join(out_dir, "query1.csv")
    with open(path, "w") as f:
        f.write("old content\n")
    lines = yearly_rows(spark, ROWS)
    written = csv_files.write_single_csv(spark, lines, path, csv_files.YEARLY_HEADER, ["year", "zone_id"])
    expected = (
        "date,zone_id,carbon_mean,carbon_min,carbon_max,cfe_mean,cfe_min,cfe_max\n"
        "2021,IT,3.000000,3.000000,3.000000,3.000000,3.000000,3.000000\n"
        "2021,IT-0001,0.007812,0.000000,10000000.000000,12.345678,1.000000,2.000000\n"
        '2021,"SE 1,2",-2.500000,-3.000000,0.000000,99.000000,98.000000,100.000000\n'
        "2022,IT,1.000000,0.500000,2.000000,50.000000,40.000000,60.000000\n"
    )
    with open(path) as f:
        assert f.read() == expected
    assert sorted(os.listdir(out_dir)) in (["query1.csv"], [".query1.csv.crc", "query1.csv"])
    got = [r["line"] for r in written.orderBy("line_no").collect()]
    assert got == expected.splitlines()


def test_empty_report_writes_header_only(spark, out_dir):
    path = os.path.join(out_dir, "query2_IT_full.csv")
    empty = spark.createDataFrame([], "period string, line string")
    csv_files.write_single_csv(spark, empty, path, csv_files.MONTHLY_HEADER, ["period"])
    with open(path) as f:
        assert f.read() == "date,carbon_intensity,cfe\n"


def test_one_file_per_country(spark, out_dir):
    with open(os.path.join(out_dir, "query1_SE.csv"), "w") as f:
        f.write("stale\n")
    written = csv_files.write_per_country(spark, yearly_rows(spark, ROWS), out_dir, csv_files.YEARLY_HEADER,
                                          ["year", "zone_id"])
    files = sorted(n for n in os.listdir(out_dir) if not n.startswith("."))
    assert files == ["query1_IT.csv", "query1_SE.csv"]
    with open(os.path.join(out_dir, "query1_SE.csv")) as f:
        se = f.read().splitlines()
    assert se[0].startswith("date,zone_id") and se[1].startswith('2021,"SE 1,2",') and len(se) == 2
    with open(os.path.join(out_dir, "query1_IT.csv")) as f:
        it = [line.split(",")[:2] for line in f.read().splitlines()[1:]]
    assert it == [["2021", "IT"], ["2021", "IT-0001"], ["2022", "IT"]]
    assert written.where(F.col("file_name") == "query1_IT.csv").count() == 4
