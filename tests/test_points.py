"""Point merging, expiry, per-batch counts and line protocol."""

import datetime as dt
import pathlib
import random
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from gridstats.operators.points import (
    POINT_SCHEMA,
    latest_points,
    line_protocol,
    overwrites_per_batch,
    retain,
)
from gridstats.sinks.partitioned import PartitionedTable
from gridstats.sinks.point_store import PointStore, export_lines

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def writes(spark):
    # Made-up point writes: a point rewritten in several batches, a tie on
    # written_at, an untagged series and a tag with characters to escape.
    rows = [
        ("Q1", "carbon_data", "IT", 10, 1, 1, T0, 1.0, 0.5, 2.0, 50.0, 40.0, 60.0),
        ("Q1", "carbon_data", "IT", 10, 2, 2, T0 + dt.timedelta(hours=1), 1.5, 0.5, 2.0, 50.0, 40.0, 60.0),
        ("Q1", "carbon_data", "IT", 10, 3, 2, T0 + dt.timedelta(hours=1), 1.7, 0.5, 2.0, 50.0, 40.0, 60.0),
        ("Q1", "carbon_data", "IT", 10, 4, 3, T0 - dt.timedelta(hours=1), 9.9, 0.5, 2.0, 50.0, 40.0, 60.0),
        ("Q1", "carbon_data", "IT ", 10, 5, 3, T0, 2.0, None, None, float("nan"), None, None),
        ("Q2", "monthly_carbon_stats", None, 10, 6, 1, T0, 3.0, None, None, 40.0, None, None),
        ("Q2", "monthly_carbon_stats", None, 10, 7, 3, T0 + dt.timedelta(days=1), 3.5, None, None, 41.0, None, None),
        ("Q1", "carbon_data", "a b,c=d", 0, 8, 3, T0, float("nan"), None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, POINT_SCHEMA)


def as_set(df):
    return {tuple(None if (isinstance(v, float) and v != v) else v for v in r) for r in df.collect()}


def test_latest_write_wins_and_replays_change_nothing(spark):
    w = writes(spark)
    once = latest_points(w)
    got = {(r["zone_id"], r["write_id"]) for r in once.collect()}
    assert got == {("IT", 3), ("IT ", 5), (None, 7), ("a b,c=d", 8)}
    shuffled = w.orderBy(F.rand(7)).repartition(3)
    twice = latest_points(shuffled.unionByName(w))
    assert as_set(twice) == as_set(once)


def test_replayed_merge_changes_nothing(spark):
    store = PointStore(spark, tempfile.mkdtemp(prefix="gridstats-store-"))
    w = writes(spark)
    store.merge(w.where(F.col("batch_id") <= 2))
    store.merge(w.where(F.col("batch_id") == 3))
    first = as_set(store.read())
    store.merge(w.where(F.col("batch_id") == 3))
    assert as_set(store.read()) == first == as_set(latest_points(w))


def test_retention(spark):
    pts = latest_points(writes(spark))
    assert retain(pts, "2024-01-01 00:00:00", 0).count() == pts.count()
    as_of = dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc)
    kept = retain(pts, F.lit(as_of), 1)
    assert kept.count() == pts.count()
    assert retain(pts, F.lit(dt.datetime(1970, 1, 3, tzinfo=dt.timezone.utc)), 1).count() == 0


def test_overwrites_per_batch_law(spark):
    w = writes(spark)
    out = {r["batch_id"]: (r["writes"], r["new_points"], r["replaced"]) for r in overwrites_per_batch(w).collect()}
    # Replay order is by written_at: write 4 (batch 3) is the earliest write of the IT point.
    assert out == {1: (2, 1, 1), 2: (2, 0, 2), 3: (4, 3, 1)}
    assert sum(v[1] for v in out.values()) == latest_points(w).count()


def test_line_protocol(spark):
    lines = {r["line"] for r in line_protocol(latest_points(writes(spark))).collect()}
    assert lines == {
        "carbon_data,zone_id=IT carbon_mean=1.7,carbon_min=0.5,carbon_max=2.0,cfe_mean=50.0,cfe_min=40.0,cfe_max=60.0 10",
        "carbon_data,zone_id=IT\\  carbon_mean=2.0 10",
        "monthly_carbon_stats carbon_mean=3.5,cfe_mean=41.0 10",
    }


def test_export_sends_from_executors(spark):
    pts = latest_points(writes(spark))
    out = tempfile.mkdtemp(prefix="gridstats-export-")
    export_lines(pts, folder=f"{out}/lines")
    written = spark.read.text(f"{out}/lines").count()
    assert written == 3


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(root).rglob("*.parquet")}


def test_merge_leaves_other_partitions_alone(spark, tmp_path):
    """Made-up points of two years and buckets: a write to one leaves the files of the others."""
    year = 366 * 86_400 * 10**9
    w = writes(spark)
    store = PointStore(spark, str(tmp_path))
    store.merge(w.unionByName(w.withColumn("time_ns", F.col("time_ns") + year)))
    before = files(tmp_path / "points" / "rows")
    newer = w.where("write_id = 3").withColumn("write_id", F.lit(99).cast("long")).withColumn("carbon_mean", F.lit(7.0))
    store.merge(newer)
    after = files(tmp_path / "points" / "rows")
    assert {p for p in before if after.get(p) != before[p]} == {p for p in before if "part=Q1 1970" in p or "part=Q1%201970" in p}
    assert {(r.zone_id, r.time_ns) for r in store.read().where("carbon_mean = 7").collect()} == {("IT", 10)}


def test_expired_points_leave_the_disk(spark, tmp_path):
    day = 86_400 * 10**9
    points = writes(spark).where("write_id IN (1, 6)")
    later = points.withColumn("time_ns", F.lit(400 * day)).withColumn("zone_id", F.lit("kept"))
    store = PointStore(spark, str(tmp_path))
    store.merge(points.unionByName(later))
    store.expire("1971-03-01 00:00:00", 60)
    assert {r.zone_id for r in store.read().collect()} == {"kept"}
    on_disk = spark.read.option("recursiveFileLookup", "true").schema("zone_id string, time_ns long").parquet(f"{tmp_path}/points/rows")
    assert {(r.zone_id, r.time_ns) for r in on_disk.collect()} == {("kept", 400 * day)}


def test_interrupted_change_is_finished(spark, tmp_path, monkeypatch):
    store, w = PointStore(spark, str(tmp_path)), writes(spark)
    store.merge(w.where("batch_id < 3"))
    with monkeypatch.context() as broken:
        finish, calls = PartitionedTable.finish, []
        # The change is complete but not copied when the process dies.
        broken.setattr(PartitionedTable, "finish", lambda t: finish(t) if len(calls) < 2 and not calls.append(1) else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.merge(w)
    assert as_set(PointStore(spark, str(tmp_path)).read()) == as_set(latest_points(w))


def test_looking_for_an_interrupted_change_takes_no_job(spark, tmp_path):
    store, context = PointStore(spark, str(tmp_path)), spark.sparkContext
    store.merge(writes(spark))
    context.setJobGroup("looking", "looking for an interrupted change")
    try:
        store.points.finish()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert not context.statusTracker().getJobIdsForGroup("looking")


def test_each_line_is_sent_once(spark, tmp_path):
    """A made-up sender that keeps its lines in files, as it runs on the executors."""
    out = tmp_path / "received"
    out.mkdir()

    def sender(bucket, lines):
        (out / uuid.uuid4().hex).write_text("".join(f"{bucket} {line}\n" for line in lines))

    received = lambda: sorted(line for p in out.iterdir() for line in p.read_text().splitlines())
    store, points = PointStore(spark, str(tmp_path / "store")), latest_points(writes(spark))
    expected = sorted(f"{r.bucket} {r.line}" for r in line_protocol(points).collect())
    store.deliver(points, sender)
    assert received() == expected
    store.deliver(points, sender)
    assert received() == expected
    store.deliver(points.withColumn("cfe_mean", F.when(F.col("bucket") == "Q2", 1.0).otherwise(F.col("cfe_mean"))), sender)
    assert received() == sorted([*expected, "Q2 monthly_carbon_stats carbon_mean=3.5,cfe_mean=1.0 10"])


def test_random_replay_orders(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(200):
        rows.append(("Q1", "carbon_data", rnd.choice(["A", "B", None]), rnd.randrange(3), i, rnd.randrange(4),
                     T0 + dt.timedelta(minutes=rnd.randrange(20)), float(i), None, None, None, None, None))
    w = spark.createDataFrame(rows, POINT_SCHEMA)
    expected = {}
    for r in sorted(rows, key=lambda r: (r[6], r[4])):
        expected[(r[2], r[3])] = r[4]
    got = {(r["zone_id"], r["time_ns"]): r["write_id"] for r in latest_points(w.repartition(5)).collect()}
    assert got == expected
