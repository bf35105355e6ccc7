"""The basic operators on a small dataset folder made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from gridstats import batch
from gridstats.operators.ranking import top_k
from gridstats.schema import HEADER_LINE, PARQUET_LANDING_SCHEMA

PARQUET, CSV = "/data/parquet/hourly/", "/data/csv/hourly/"
NAN = float("nan")


def reading(file, ts, name, zone, carbon, cfe):
    time = ts and dt.datetime.strptime(ts, "%Y-%m-%d %H:%M")
    return (PARQUET + file, time, "Italy", name, zone, carbon, None, cfe, None, "made up", False, None)


# Two countries; a null of every required column, a NaN, an older report and a file of a subfolder.
READINGS = [
    reading("IT_2023_1.parquet", "2023-01-05 10:00", "Nord", "IT-1", 100.0, 40.0),
    reading("IT_2023_1.parquet", "2023-01-06 10:00", "Nord", "IT-1", 300.0, 60.0),
    reading("IT_2023_1.parquet", "2023-02-01 00:00", "Nord", "IT-2", 20.0, 90.0),
    reading("IT_2023_1.parquet", "2024-03-01 00:00", None, "IT-2", 50.0, 50.0),
    reading("IT_2023_1.parquet", "2024-03-01 01:00", "Sud", None, 70.0, 30.0),
    reading("IT_2023_1.parquet", None, "Sud", "IT-1", 1.0, 1.0),
    reading("IT_2023_1.parquet", "2023-01-07 10:00", "Sud", "IT-1", None, 1.0),
    reading("IT_2023_1.parquet", "2023-01-07 10:00", "Sud", "IT-1", NAN, 1.0),
    reading("IT_2023_1.parquet", "2023-01-07 10:00", "Sud", "IT-1", 1.0, None),
    reading("SE_2023_1.parquet", "2023-01-01 00:00", "Nord", "SE-1", 5.0, 99.0),
    reading("IT_result_1.parquet", "2023-01-01 00:00", "Nord", "IT-1", 9.0, 9.0),
    reading("archive/IT_2023_2.parquet", "2023-01-01 00:00", "Nord", "IT-1", 9.0, 9.0),
]
OTHER_HEADER = "time,place"
FILES = {
    "IT_2023_1.csv": ["﻿" + HEADER_LINE + "\r", '2023-01-05 10:00:00,Italy,"Nord, ""alto""",IT-1,100,,40,,src,false,\r', "\r", HEADER_LINE,
                      "2023-02-30 10:00:00,Italy,Nord,IT-1, 7 ,,40,,src,false,", "bad,Italy,Nord,,1,,2"],
    "SE_2023_1.csv": [OTHER_HEADER, "1999,here", OTHER_HEADER, HEADER_LINE, "a,b,c,d,e,f,g"],
    "notes.txt": ["first", "second"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("dataset"))
    spark.createDataFrame(READINGS, PARQUET_LANDING_SCHEMA).write.parquet(f"{root}/parquet_readings.parquet")
    lines = [(CSV + name, i, line) for name, own in FILES.items() for i, line in enumerate(own, 1)]
    spark.createDataFrame(lines, "file_path string, line_no long, line string").write.parquet(f"{root}/csv_lines.parquet")
    names = ["IT_1.csv", ".hidden.csv", "_temporary.csv", "IT_1.csv.crc", "archive/IT_2.csv", "empty.csv"]
    listing = [(CSV + name, i, dt.datetime(2024, 1, 1)) for i, name in enumerate(names)] + [("/data/csv/hourly2/x.csv", 9, dt.datetime(2024, 1, 1))]
    spark.createDataFrame(listing, "file_path string, size_bytes long, modified_at timestamp").write.parquet(f"{root}/landing_files.parquet")
    return root


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_discover_files(spark, folder):
    assert rows(batch.discover_files(spark, folder), "file_name", "size_bytes") == [("IT_1.csv", 0), ("empty.csv", 5)]


def test_drop_header_rows_keeps_all_else_unchanged(spark, folder):
    found = {(r.file_path.removeprefix(CSV), r.line_no): r.line for r in batch.drop_header_rows(spark, folder).collect()}
    kept = {"IT_2023_1.csv": (2, 3, 5, 6), "SE_2023_1.csv": (2, 4, 5), "notes.txt": (2,)}
    assert found == {(name, n): FILES[name][n - 1] for name, numbers in kept.items() for n in numbers}


def test_text_rows_and_their_years(spark, folder):
    found = {(r.file_path.removeprefix(CSV), r.line_no): r.fields for r in batch.scan_text_rows(spark, folder).collect()}
    assert set(found) == {("IT_2023_1.csv", 2), ("IT_2023_1.csv", 5), ("IT_2023_1.csv", 6), *(("SE_2023_1.csv", n) for n in (2, 4, 5))}
    assert found["IT_2023_1.csv", 2] == ["2023-01-05 10:00:00", "Italy", 'Nord, "alto"', "IT-1", "100", "", "40", "", "src", "false", ""]
    assert rows(batch.fn_year_prefix(spark, folder).where("line_no IN (2, 5)"), "year_text") == [("1999",), ("2023",), ("2023",), ("a",)]


def test_raw_rows_with_the_fields_of_the_yearly_report(spark, folder):
    """Text isn't read here, so the 30 February stays; a row without a zone id and one of two fields go."""
    assert rows(batch.filter_yearly_by_id(spark, folder), "line_no") == [(2,), (4,), (5,), (5,)]


def test_projection_and_filter_by_name(spark, folder):
    projected = batch.project_measures(spark, folder)
    assert projected.columns == ["ts", "zone_id", "carbon_direct", "cfe_pct"] and projected.count() == 10
    assert rows(batch.filter_yearly_by_name(spark, folder), "carbon_direct") == [(100.0,), (20.0,), (300.0,), (5.0,), (70.0,)]


BY_ID = [(2023, "IT-1", 200.0, 100.0, 300.0, 50.0, 40.0, 60.0), (2023, "IT-2", 20.0, 20.0, 20.0, 90.0, 90.0, 90.0),
         (2023, "SE-1", 5.0, 5.0, 5.0, 99.0, 99.0, 99.0), (2024, "IT-2", 50.0, 50.0, 50.0, 50.0, 50.0, 50.0)]


def test_yearly_statistics_in_order(spark, folder):
    assert sorted(map(tuple, batch.sort_year_zone(spark, folder).collect())) == [(i, *row) for i, row in enumerate(BY_ID, 1)]
    assert rows(batch.yearly_stats_by_name(spark, folder), "year", "zone_name", "carbon_mean", "cfe_min") == [
        (2023, "Nord", 106.25, 40.0), (2024, "Sud", 70.0, 30.0)]
    assert sorted(map(tuple, batch.preview(spark, folder, n=2).collect())) == [("IT", 1, *BY_ID[0]), ("IT", 2, *BY_ID[1]), ("SE", 1, *BY_ID[2])]


def test_yearly_points(spark, folder):
    start = {2023: 1672531200 * 10**9, 2024: 1704067200 * 10**9}
    assert sorted(map(tuple, batch.yearly_points(spark, folder).collect()), key=str) == sorted(
        (("carbon_data", zone, start[year], *stats) for year, zone, *stats in BY_ID), key=str)


MONTHS = [("2023_01", 200.0, 50.0), ("2023_02", 20.0, 90.0), ("2024_03", 60.0, 40.0)]


def test_months_in_order_and_ranked(spark, folder):
    assert sorted(map(tuple, batch.sort_month(spark, folder).collect())) == [(i, *m) for i, m in enumerate(MONTHS, 1)]
    january, february, march = MONTHS
    for query, order in ((batch.highest_carbon, (january, march)), (batch.lowest_carbon, (february, march)),
                         (batch.highest_cfe, (february, january)), (batch.lowest_cfe, (march, january))):
        assert sorted(map(tuple, query(spark, folder, k=2).collect())) == [(1, *order[0]), (2, *order[1])]


def test_equal_months_go_to_the_earlier(spark):
    months = spark.createDataFrame([("2023_03", 5.0), ("2023_01", 5.0), ("2023_02", 7.0), ("2023_04", None)], "period string, carbon_mean double")
    ranked = lambda down: [(r["rank"], r.period) for r in top_k(months, "carbon_mean", 2, down).orderBy("rank").collect()]
    assert ranked(False) == [(1, "2023_01"), (2, "2023_03")] and ranked(True) == [(1, "2023_02"), (2, "2023_01")]


def test_both_folders_as_one_relation(spark, folder):
    found = rows(batch.union_inputs(spark, folder), "source", "country", "zone_name", "carbon_direct")
    assert ("csv", "IT", 'Nord, "alto"', 100.0) in found and len(found) == 11 and sum(r[0] == "parquet" for r in found) == 10
