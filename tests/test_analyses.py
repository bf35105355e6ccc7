"""Analyses of made-up readings against results worked out by hand or by trying everything."""

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from gridstats import analyses
from gridstats.operators.clusters import cluster_line
from gridstats.operators.corrections import latest_readings, report_changes
from gridstats.operators.emissions import usage_emissions
from gridstats.operators.outliers import unusual_values
from gridstats.operators.series import cleanest_stretches, fill_gaps, forecast, hour_number, hour_start, hourly_means
from gridstats.operators.spread import spread
from gridstats.plans import jobs, reports
from gridstats.schema import HEADER_LINE, READINGS_SCHEMA, SOURCE_HEADERS
from gridstats.sinks.point_store import PointStore
from tests.conftest import data_root

T0 = dt.datetime(2023, 12, 31, 20)


def readings(spark, rows):
    """Readings of (hours after 31 December 2023 20:00, zone, carbon, cfe[, file])."""
    full = [(file[0] if file else "f1", "IT", T0 + dt.timedelta(hours=h), "Italy", "Zone", zone, c, None, f, None, "made up", False, None)
            for h, zone, c, f, *file in rows]
    return spark.createDataFrame(full, READINGS_SCHEMA)


@pytest.fixture
def hourly(spark):
    return lambda rows: hourly_means(readings(spark, rows), "zone_id", "carbon_direct", "cfe_pct")


def test_gaps_of_six_hours_are_filled_over_new_year(spark, hourly):
    rows = [(0, "a", 10.0, 0.0), (0.5, "a", 20.0, 0.0), (7, "a", 85.0, 70.0), (15, "a", 1.0, 1.0), (0, "b", 1.0, 1.0), (7, "c", 1.0, 1.0)]
    found = fill_gaps(hourly(rows), "zone_id", ("carbon_direct", "cfe_pct"), 6).withColumn("at", hour_start()).orderBy("zone_id", "hour").collect()
    own = [(r["at"], r.carbon_direct, r.cfe_pct, r.filled) for r in found if r.zone_id == "a"]
    line = [(T0 + dt.timedelta(hours=h), 15.0 + 10 * h, 10.0 * h, 0 < h < 7) for h in range(8)]
    assert own == [*line, (T0 + dt.timedelta(hours=15), 1.0, 1.0, False)]    # seven hours are missing before the last
    assert [r.zone_id for r in found if r.zone_id != "a"] == ["b", "c"]


def test_hours_do_not_depend_on_the_session(spark, hourly):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = readings(spark, [(0, "a", 1.0, 1.0)]).select(hour_number(), "ts").select(hour_start().alias("hour"), "ts").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[0].hour == rows[0].ts == T0


def test_cleanest_stretch_skips_missing_hours_and_takes_the_earlier_of_ties(spark, hourly):
    """1 January from 00:00: a missing hour at 03:00, then two stretches of three hours whose means differ by rounding only."""
    by_hour = {0: 1.0, 1: 1.0, 2: 9.0, 4: 0.1, 5: 0.2, 6: 0.3, 7: 0.1 + 1e-12, 8: 0.2, 23: 0.0}
    rows = [(h + 4, "a", c, 1.0) for h, c in by_hour.items()] + [(0, "a", 0.0, 1.0), (28, "a", 0.0, 1.0), (29, "a", 0.0, 1.0)]
    found = cleanest_stretches(hourly(rows), "zone_id", 3).collect()
    assert [(r.day, r.start_hour) for r in found] == [(dt.date(2024, 1, 1), 4)]
    assert math.isclose(found[0].carbon_mean, 0.2) and math.isclose(found[0].day_mean, sum(by_hour.values()) / len(by_hour))


def test_percentiles_equal_those_of_a_sorted_list(spark):
    rng = random.Random(7)
    groups = {g: [float(rng.choice([rng.randint(0, 5), rng.gauss(0, 9)])) for _ in range(n)] for g, n in (("a", 1), ("b", 2), ("c", 997), ("d", 400))}
    values = spark.createDataFrame([(g, v) for g, own in groups.items() for v in own], "g string, value double").repartition(5)
    for r in spread(values, ["g"], (1, 25, 50, 75, 100)).collect():
        own = sorted(groups[r.g])
        assert [r[f"p{p}"] for p in (1, 25, 50, 75, 100)] == [own[math.ceil(len(own) * p / 100) - 1] for p in (1, 25, 50, 75, 100)]
        assert (r.row_count, r.min, r.max) == (len(own), own[0], own[-1]) and math.isclose(r["mean"], sum(own) / len(own))


def squares(part):
    return sum((x - sum(part) / len(part)) ** 2 for x in part)


@pytest.mark.parametrize("k", [1, 3, 4])
def test_clusters_are_the_best_of_all_divisions(spark, k):
    rng = random.Random(k)
    for numbers in ([5.0], [1.0, 1.0, 2.0], [rng.gauss(0, 1) for _ in range(9)], [1e6, 1e6 + 1, 3.0, 3.0, 3.1, 2.0, -7.0]):
        rows = spark.createDataFrame([(x,) for x in numbers], "x double")
        found = sorted(map(tuple, cluster_line(rows, "x", k).select("x", "cluster", "center").collect()))
        distinct, numbers = sorted(set(numbers)), sorted(numbers)
        bounds = [(-math.inf, *cut, math.inf) for cut in itertools.combinations(distinct[1:], min(k, len(distinct)) - 1)]
        least = min(sum(squares([x for x in numbers if a <= x < b]) for a, b in itertools.pairwise(cut)) for cut in bounds)
        assert [x for x, *_ in found] == numbers
        assert [c for _, c, _ in found] == sorted(c for _, c, _ in found) and {c for _, c, _ in found} == set(range(1, min(k, len(distinct)) + 1))
        assert math.isclose(sum((x - center) ** 2 for x, _, center in found), least, abs_tol=1e-6)


def test_clusters_of_many_numbers_with_far_ones(spark):
    """20,000 made-up numbers in three clumps, one of them very far away: clumps stay whole."""
    rows = spark.range(20_000).selectExpr("id % 3 AS clump", "CASE id % 3 WHEN 0 THEN 1e7 WHEN 1 THEN 5 ELSE 0 END + (id % 1000) / 1000 AS x")
    found = cluster_line(rows, "x", 3).groupBy("clump").agg(F.collect_set("cluster").alias("c")).collect()
    assert {r.clump: r.c for r in found} == {0: [3], 1: [2], 2: [1]}


def test_no_numbers_no_clusters(spark):
    assert cluster_line(spark.createDataFrame([], "x double"), "x", 3).collect() == []


def test_last_delivery_wins_whole(spark):
    lines = [("f1", 2, 10.0, "old"), ("f2", 2, 11.0, None), ("f3", 2, 12.0, "tie, lesser path"), ("f4", 5, 12.0, "first line"), ("f4", 7, 12.5, None)]
    rows = readings(spark, [(0, "a", 0.0, 50.0)]).drop("file_path", "carbon_direct", "data_source").crossJoin(
        spark.createDataFrame(lines, "file_path string, line_no long, carbon_direct double, data_source string"))
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame([("f1", day(1)), ("f2", day(2)), ("f3", day(3)), ("f4", day(3))], "file_path string, modified_at timestamp")
    (last,) = latest_readings(rows, listing).collect()
    assert (last.file_path, last.line_no, last.carbon_direct, last.data_source, last.versions, last.changed) == ("f4", 7, 12.5, None, 5, True)
    (same,) = latest_readings(rows.where("carbon_direct = 12"), listing).collect()
    assert (same.line_no, same.versions, same.changed) == (5, 2, False)


def test_current_readings_feed_the_reports(spark, tmp_path):
    listing = spark.createDataFrame([("f1", dt.datetime(2024, 1, 1)), ("f2", dt.datetime(2024, 1, 2))], "file_path string, modified_at timestamp")
    rows = readings(spark, [(0, "a", 10.0, 50.0), (0, "a", 30.0, 50.0, "f2"), (1, "a", 10.0, 50.0)]).withColumn("line_no", F.lit(1).cast("long"))
    jobs.current_readings_job(spark, rows, listing, f"{tmp_path}/current")
    (year,) = reports.yearly_report(spark.read.parquet(f"{tmp_path}/current")).collect()
    assert (year.country, year.carbon_mean) == ("IT", 20.0)


def test_file_that_landed_at_the_moment_itself_is_old(spark):
    listing = spark.createDataFrame([(f, dt.datetime(2024, 2, 1, 0, 0, s, tzinfo=dt.timezone.utc)) for f, s in (("f1", 0), ("f2", 1))],
                                    "file_path string, modified_at timestamp")
    rows = readings(spark, [(0, "a", 10.0, 1.0), (1, "a", 30.0, 3.0, "f2"), (0, "b", 1.0, 1.0), (0, "c", 2.0, 4.0, "f2")])
    found = {r.zone_id: tuple(r)[3:] for r in report_changes(rows, listing, "2024-02-01 00:00:00").collect()}
    assert found == {"a": (1, 1, 10.0, 20.0, 1.0, 2.0), "c": (0, 1, None, 2.0, None, 4.0)}


def test_unusual_readings(spark):
    usual = [(h, "a", float(10 + h % 3), 50.0) for h in range(5, 40)]
    found = unusual_values(readings(spark, [*usual, (40, "a", 16.0, 50.0), (41, "a", 16.5, 99.0), (41, "a", 16.5, 99.0), (5, "few", 1e9, 1.0)])).collect()
    assert [(r.measure, r.value, r.median, r.spread) for r in found] == [("carbon_direct", 16.5, 11.0, 1.0)] * 2


def test_use_takes_the_latest_intensity_of_a_day(spark):
    valid = readings(spark, [(0, "a", 100.0, 1.0), (0.5, "a", 300.0, 1.0), (0, "b", 1000.0, 1.0)])
    at = lambda h: T0 + dt.timedelta(hours=h)
    meters = [(1, 2, at(0.9), 1.0), (1, 2, at(0.9), 1.0), (2, 2, at(-1), 10.0), (3, -1, at(24.9), 5.0), (4, -1, at(25), 7.0), (5, 2, None, 1.0),
              (6, 2, at(0), -1.0), (7, 2, at(0), math.nan), (8, 2, at(0), math.inf)]
    found = usage_emissions(spark.createDataFrame(meters, "event_id long, site_id long, ts timestamp_ntz, kwh double"), valid).collect()
    assert {(r.site_id, r.period, r.zone_id): tuple(r)[3:] for r in found} == {
        (2, "2023_12", "a"): (11.0, 1.0, 0.2), (-1, "2024_01", "b"): (12.0, 5.0, 5.0)}


def test_publishing_again_changes_nothing(spark, tmp_path):
    """Made-up readings of two zones, next to an older run's point that stays and one that is replaced."""
    store, rows = PointStore(spark, f"{tmp_path}/store"), readings(spark, [(0, "a", 10.0, 50.0), (5, "a", 30.0, 60.0), (5, "b", 1.0, 2.0)])
    later = "TIMESTAMP '2999-01-01 00:00:00'"
    old = spark.sql(f"""SELECT 'Q1' AS bucket, 'carbon_data' AS measurement, zone_id, 1672531200000000000L AS time_ns, 5L AS write_id, 1L AS batch_id,
        {later} AS written_at, 7D AS carbon_mean, 7D AS carbon_min, 7D AS carbon_max, 7D AS cfe_mean, 7D AS cfe_min, double('NaN') AS cfe_max
        FROM VALUES ('a'), ('gone') AS z(zone_id)""")
    store.merge(old)
    out = tmp_path / "received"
    out.mkdir()

    def sender(bucket, lines):
        with open(out / bucket, "a") as file:
            file.writelines(f"{line}\n" for line in lines)

    def run():
        found = jobs.publish_points_job(spark, rows, store, f"{tmp_path}/out", sender=sender).collect()
        return sorted(map(str, found)), sorted(map(str, store.read().collect())), {p.name: sorted(p.read_text().splitlines()) for p in out.iterdir()}

    first = run()
    assert run() == first
    points = {(r.bucket, r.zone_id, r.time_ns // 10**9): r for r in jobs.publish_points_job(spark, rows, store, f"{tmp_path}/out").collect()}
    start_2023, start_2024, december = 1672531200, 1704067200, 1701388800
    assert {key: (r.carbon_mean, r.from_run) for key, r in points.items()} == {
        ("Q1", "a", start_2023): (10.0, True), ("Q1", "a", start_2024): (30.0, True), ("Q1", "b", start_2024): (1.0, True),
        ("Q1", "gone", start_2023): (7.0, False), ("Q2", None, december): (10.0, True), ("Q2", None, start_2024): (15.5, True)}
    assert [len(lines) for _, lines in sorted(first[2].items())] == [3, 2]
    assert {r.bucket: r.retention_days for r in store.buckets.read().collect()} == {"Q1": 0, "Q2": 0}
    assert (tmp_path / "out" / "query1_IT.csv").exists() and (tmp_path / "out" / "query2_IT_full.csv").exists()


def test_forecast_knows_season_and_hour_and_only_the_past(spark, hourly):
    """Hours since 31 December 2023 20:00: 4 is midnight of the first day forecast."""
    year = 366 * 24
    rows = [(4 - year, "a", 100.0, 1.0), (28 - year, "a", 200.0, 1.0), (5 - year, "a", 7.0, 1.0), (4 - year // 2, "a", 900.0, 1.0), (-1, "b", 3.0, 1.0),
            (4, "a", 1e9, 1.0), (6, "late", 1.0, 1.0)]
    start = (T0 - dt.datetime(1970, 1, 1)) // dt.timedelta(hours=1) + 4
    found = {(r.zone_id, r.hour - start): r.carbon_direct_forecast for r in forecast(hourly(rows), "zone_id", "carbon_direct", start, 2).collect()}
    assert len(found) == 2 * 48 and {z for z, _ in found} == {"a", "b"}
    assert found["a", 0] == found["a", 24] == 150.0 and found["a", 1] == 7.0 and found["a", 2] == (100 + 200 + 7 + 900) / 4 and found["b", 30] == 3.0


def test_forecast_beats_the_mean_of_the_past(spark):
    folder = f"{data_root()}/sf0.01"
    predicted = analyses.forecast_carbon_job(spark, folder)
    valid = analyses.fill_hourly_gaps_job(spark, folder).where("NOT filled")
    means = valid.where("hour < '2024-01-01'").groupBy("zone_id").agg(F.avg("carbon_direct").alias("mean"))
    errors = predicted.join(valid, ["zone_id", "hour"]).join(means, "zone_id").selectExpr(
        "sum(abs(carbon_forecast - carbon_direct)) AS own", "sum(abs(mean - carbon_direct)) AS plain").first()
    assert errors.own <= 0.9 * errors.plain
    assert predicted.where("carbon_forecast IS NULL OR carbon_forecast < 0").isEmpty()


def test_recovered_readings_are_added_once(spark, tmp_path):
    """Made-up deliveries: a file with its columns in another order, ISO times, and a time that nobody can read."""
    moved = ",".join(reversed(SOURCE_HEADERS))
    files = {"IT_2021_1.csv": [HEADER_LINE, "2021-01-01 00:00:00,Italy,N,IT,1,,2,,,,", "2021-01-01T01:00:00,Italy,N,IT,3,,4,,,,", "2021-01-01,Italy,N,IT,3,,4,,,,"],
             "SE_2021_1.csv": ["\ufeff" + moved, ",false,,,7,,n/a,SE,N,Sweden,2022-05-01 00:00:00", ",,,,7,,5,SE,N,Sweden,2022-05-01T00:00:00\r", moved],
             "FR_2021_1.csv": ["time,zone", "2021-01-01 00:00:00,FR"]}
    lines = spark.createDataFrame([("/data/csv/hourly/" + f, i, x) for f, own in files.items() for i, x in enumerate(own, 1)],
                                  "file_path string, line_no long, line string")
    table, quarantine = f"{tmp_path}/readings", f"{tmp_path}/quarantine"
    jobs.ingest_csv_to_parquet(spark, lines, table, quarantine)
    for _ in range(2):
        found = jobs.recover_readings_job(spark, lines, table, quarantine).collect()
        assert sorted((r.country, r.line_no, r.year, r.carbon_direct, r.cfe_pct, r.repair) for r in found) == [
            ("IT", 3, 2021, 3.0, 4.0, "time"), ("SE", 2, 2022, None, 7.0, "columns"), ("SE", 3, 2022, 5.0, 7.0, "columns,time")]
        assert spark.read.parquet(table).count() == 4
        assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [4, 4]
