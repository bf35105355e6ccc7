"""Fields of any length, exact decimals of large values, and results that do not depend on the session's zone."""

import os
import tempfile

from pyspark.sql import functions as F

from gridstats.functions import csv_fields, fixed6
from gridstats.operators import points, quality
from gridstats.plans import jobs
from gridstats.schema import HEADER_LINE
from gridstats.sinks.point_store import PointStore


def _fields(spark, *lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    return [r.f for r in df.orderBy("i").select(csv_fields("line").alias("f")).collect()]


def test_long_and_malformed_quoted_fields(spark):
    # Deliberately corrupted text, made up for the test.
    long = "x" * 1_000_000
    assert _fields(spark, f'a,"{long}, y",b', f'a,"{long},b', 'a,"say ""hi""",b', '"abc"",d') == [
        ["a", f"{long}, y", "b"], ["a", f'"{long}', "b"], ["a", 'say "hi"', "b"], ['abc"', "d"]]


def test_fixed6_of_large_values(spark):
    values = [98765432109.87654, -98765432109.87654, 1e15, 999999999999.9999999, 12345678.0000005, -1234567.25, 0.0078125, 999999.9999999]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i")
    assert [r.t for r in df.select(fixed6("v").alias("t")).collect()] == [f"{v:.6f}" for v in values]


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        # 2021-01-31 23:30 and 2021-02-01 00:30 UTC
        stored = spark.createDataFrame([(1612135800 * 10**9,), (1612139400 * 10**9,)], "time_ns long")
        assert points.retain(stored, "2021-03-03 00:00:00", 30).count() == 1
        times = ["2021-03-28 01:00:00", "2021-03-28 02:00:00", "2021-03-28 02:30:00", "2021-03-28 03:00:00"]
        readings = spark.createDataFrame([("IT", t, 1.0, 1.0) for t in times], "zone_id string, t string, carbon_direct double, cfe_pct double")
        covered = quality.zone_hour_coverage(readings.withColumn("ts", F.col("t").cast("timestamp_ntz")))
        assert covered.first().hours_covered == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _lines(spark, *data):
    rows = [("/data/csv/hourly/IT_2021_1.csv", i + 1, line) for i, line in enumerate((HEADER_LINE, *data))]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_ingest_without_a_valid_line_is_empty(spark):
    root = tempfile.mkdtemp(prefix="gridstats-ingest-")
    lines = _lines(spark, "not-a-date,Italy,Italy,IT,1,1,1,1,x,false,")
    assert jobs.ingest_csv_to_parquet(spark, lines, os.path.join(root, "t"), os.path.join(root, "q")).count() == 0
    assert spark.read.parquet(os.path.join(root, "q")).count() == 1


def test_monthly_points_of_two_countries_are_one_series(spark):
    readings = spark.createDataFrame([("IT", "2021-01-01 00:00:00", 10.0, 50.0), ("SE", "2021-01-02 00:00:00", 20.0, 70.0)],
                                     "country string, t string, carbon_direct double, cfe_pct double")
    readings = readings.withColumn("ts", F.col("t").cast("timestamp_ntz"))
    store = PointStore(spark, tempfile.mkdtemp(prefix="gridstats-points-"))
    made = jobs.monthly_points_job(spark, readings, store, ("IT", "SE")).collect()
    assert [(r.carbon_mean, r.cfe_mean) for r in made] == [(15.0, 60.0)]
