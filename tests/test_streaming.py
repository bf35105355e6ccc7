"""Streaming jobs stopped and restarted, and micro-batches replayed."""

import os
import tempfile

import pandas as pd
import pytest

from pyspark.sql import functions as F

from gridstats.plans.jobs import INGEST_COLUMNS, ingest_rows
from gridstats.schema import LINES_SCHEMA, PARQUET_LANDING_SCHEMA
from gridstats.sinks.versioned import VersionedTable
from gridstats.streaming import ingest, watermark, yearly
from gridstats.streaming.sources import file_stream
from tests.test_dirty_csv import dirty_lines

from tests.conftest import assert_same_rows


def _land(df, folder, name):
    tmp = tempfile.mkdtemp(prefix="gridstats-stage-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [n for n in os.listdir(tmp) if n.startswith("part-")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))


def test_ingest_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="gridstats-ingest-")
    lines = dirty_lines(spark)
    files = [r[0] for r in lines.select("file_path").distinct().orderBy("file_path").collect()]

    def run():
        src = file_stream(spark, f"{root}/landing", LINES_SCHEMA, max_files_per_trigger=1)
        q = ingest.start_incremental_ingest(src, f"{root}/cp", f"{root}/table", f"{root}/quarantine")
        q.awaitTermination()

    _land(lines.where(F.col("file_path") == files[0]), f"{root}/landing", "f0.parquet")
    run()
    for i, f in enumerate(files[1:], start=1):
        _land(lines.where(F.col("file_path") == f), f"{root}/landing", f"f{i}.parquet")
    run()
    got = ingest.read_ingested(spark, f"{root}/table")
    expected = ingest_rows(lines)[0].select(*INGEST_COLUMNS)
    assert_same_rows(got.toPandas(), expected.toPandas())
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_replayed_ingest_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="gridstats-replay-")
    lines = dirty_lines(spark)
    ingest.ingest_batch(lines, 0, f"{root}/table", f"{root}/q")
    first = ingest.read_ingested(spark, f"{root}/table").count()
    ingest.ingest_batch(lines, 0, f"{root}/table", f"{root}/q")
    assert ingest.read_ingested(spark, f"{root}/table").count() == first > 0


def test_lines_of_a_batch_are_parsed_once_for_both_outputs(spark, tmp_path, monkeypatch):
    split, kept = ingest.split_by_time, []
    monkeypatch.setattr(ingest, "split_by_time", lambda parsed: kept.append(parsed.storageLevel.useDisk) or split(parsed))
    ingest.ingest_batch(dirty_lines(spark), 0, f"{tmp_path}/table", f"{tmp_path}/q")
    assert kept == [True]


def test_published_snapshot_replay(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="gridstats-snap-"), yearly.YEARLY_SCHEMA)
    row = lambda y, z, v: (y, z, v, v, v, v, v, v)
    b0 = spark.createDataFrame([row(2021, "IT", 1.0), row(2021, "SE", 2.0)], yearly.YEARLY_SCHEMA)
    b1 = spark.createDataFrame([row(2021, "IT", 3.0), row(2022, None, 4.0)], yearly.YEARLY_SCHEMA)
    yearly.upsert_snapshot(table, b0, yearly.KEYS, 1)
    yearly.upsert_snapshot(table, b1, yearly.KEYS, 2)
    once = sorted(map(tuple, table.read().collect()), key=str)
    yearly.upsert_snapshot(table, b1, yearly.KEYS, 2)
    assert sorted(map(tuple, table.read().collect()), key=str) == once
    assert {(r[0], r[1], r[2]) for r in once} == {(2021, "IT", 3.0), (2021, "SE", 2.0), (2022, None, 4.0)}


def test_yearly_stream_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="gridstats-yearly-")
    rows = [
        ("/data/parquet/hourly/IT_2021_1.parquet", "2021-01-01 00:00:00", "IT", 10.0, 50.0),
        ("/data/parquet/hourly/IT_2021_1.parquet", "2021-06-01 00:00:00", "IT", float("nan"), 50.0),
        ("/data/parquet/hourly/IT_2022_2.parquet", "2022-01-01 00:00:00", "IT", 20.0, 60.0),
        ("/data/parquet/hourly/IT_2022_2.parquet", "2021-12-31 23:00:00", "IT", 30.0, 70.0),
        ("/data/parquet/hourly/IT_result_3.parquet", "2021-12-31 23:00:00", "IT", 999.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "file_path string, t string, zone_id string, c double, f double").select(
        "file_path", F.col("t").cast("timestamp_ntz").alias("datetime__utc_"), "zone_id",
        F.col("c").alias("carbon_intensity_gco_eq_kwh__direct_"), F.col("f").alias("carbon_free_energy_percentage__cfe__"))
    for name in PARQUET_LANDING_SCHEMA.fieldNames():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(PARQUET_LANDING_SCHEMA[name].dataType))
    df = df.select(*PARQUET_LANDING_SCHEMA.fieldNames())
    paths = sorted({r[0] for r in rows})

    def run():
        src = file_stream(spark, f"{root}/landing", PARQUET_LANDING_SCHEMA, max_files_per_trigger=1)
        yearly.start_yearly_stats(src, f"{root}/cp", f"{root}/pub").awaitTermination()

    _land(df.where(F.col("file_path") == paths[0]), f"{root}/landing", "a.parquet")
    run()
    for i, p in enumerate(paths[1:]):
        _land(df.where(F.col("file_path") == p), f"{root}/landing", f"b{i}.parquet")
    run()
    got = {(r["year"], r["zone_id"]): (r["carbon_mean"], r["cfe_max"]) for r in yearly.read_yearly_stats(spark, f"{root}/pub").collect()}
    assert got == {(2021, "IT"): (20.0, 70.0), (2022, "IT"): (20.0, 60.0)}


def test_ingest_stream_from_text_files(spark):
    from gridstats.sinks.fs import qualified
    from gridstats.sources.text import read_text_lines
    from gridstats.streaming.sources import text_lines_stream
    from tests.test_dirty_csv import IT_LINES, SE_LINES

    root = tempfile.mkdtemp(prefix="gridstats-textstream-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    folder = qualified(spark, landing)

    def run():
        src = text_lines_stream(spark, landing, max_files_per_trigger=1)
        ingest.start_incremental_ingest(src, f"{root}/cp", f"{root}/table", f"{root}/q", folder=folder).awaitTermination()

    for name, lines in (("IT_2021_1.csv", IT_LINES), ("SE_2021_2.csv", SE_LINES)):
        with open(os.path.join(landing, name), "w") as f:
            f.write("\n".join(lines) + "\n")
        run()
    got = ingest.read_ingested(spark, f"{root}/table")
    expected = ingest_rows(read_text_lines(spark, landing), folder)[0].select(*INGEST_COLUMNS)
    assert got.count() == 10  # every line with a valid time, bad measures included
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_watermark_closes_months_and_drops_late_rows(spark):
    from gridstats.streaming import watermark
    from gridstats.streaming.ingest import INGESTED_SCHEMA

    root = tempfile.mkdtemp(prefix="gridstats-wm-")
    landing = os.path.join(root, "landing")

    def readings(rows):
        df = spark.createDataFrame(rows, "t string, c double, f double").select(
            F.col("t").cast("timestamp_ntz").alias("ts"), F.col("c").alias("carbon_direct"), F.col("f").alias("cfe_pct"))
        for field in INGESTED_SCHEMA.fields:
            if field.name not in df.columns:
                value = "IT" if field.name == "country" else None
                df = df.withColumn(field.name, F.lit(value).cast(field.dataType))
        return df.select(*INGESTED_SCHEMA.fieldNames())

    def run():
        src = spark.readStream.schema(INGESTED_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
        watermark.start_monthly_watermark(src, f"{root}/cp", f"{root}/closed", "14 days").awaitTermination()

    _land(readings([("2021-01-10 00:00:00", 10.0, 50.0), ("2021-01-20 00:00:00", 20.0, 60.0)]), landing, "a.parquet")
    run()
    _land(readings([("2021-02-10 00:00:00", 30.0, 70.0)]), landing, "b.parquet")
    run()
    # 26 days behind the latest reading, but January is open until 14 February.
    _land(readings([("2021-01-15 00:00:00", 60.0, 40.0)]), landing, "late.parquet")
    run()
    _land(readings([("2021-02-20 00:00:00", 30.0, 70.0)]), landing, "later.parquet")
    run()
    _land(readings([("2021-01-31 00:00:00", 999.0, 0.0)]), landing, "c.parquet")
    run()
    closed = [(r["country"], r["period"], r["carbon_mean"], r["cfe_mean"], r["row_count"])
              for r in watermark.read_closed_months(spark, f"{root}/closed").collect()]
    assert closed == [("IT", "2021_01", 30.0, 50.0, 3)]


def test_rows_of_a_month_are_summed_before_they_reach_the_state():
    rows = pd.DataFrame({"country": ["IT", "FR", "IT"], "period": ["2021_01"] * 3, "time": [5, 7, 3],
                         "carbon_direct": [1.0, 8.0, 2.0], "cfe_pct": [10.0, 80.0, 20.0]})
    (sums,) = watermark._make_partial_sums()([rows])
    assert sums.values.tolist() == [["IT", "2021_01", 5, 3.0, 30.0, 2], ["FR", "2021_01", 7, 8.0, 80.0, 1]]


def test_monthly_means_count_a_replayed_ingest_batch_once(spark, monkeypatch):
    from gridstats.schema import HEADER_LINE
    from gridstats.sinks import fs
    from gridstats.streaming import ingest, monthly

    root = tempfile.mkdtemp(prefix="gridstats-replay-")
    table = f"{root}/table"

    def lines(*values):
        data = [f"2021-01-0{i + 1} 00:00:00,Italy,Italy,IT,{v},1,50,1,x,false," for i, v in enumerate(values)]
        rows = [("/data/csv/hourly/IT_2021_1.csv", i + 1, x) for i, x in enumerate((HEADER_LINE, *data))]
        return spark.createDataFrame(rows, "file_path string, line_no long, line string")

    def means():
        monthly.start_monthly_means(ingest.ingested_stream(spark, table), f"{root}/cp", f"{root}/means").awaitTermination()
        return [r.carbon_mean for r in monthly.read_monthly_means(spark, f"{root}/means").collect()]

    ingest.ingest_batch(lines(20.0), 0, table, f"{root}/bad")
    assert means() == [20.0]
    with monkeypatch.context() as stopped:
        # Stops the job after it has written a batch and before it publishes it.
        stopped.setattr(fs, "replace_file", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            ingest.ingest_batch(lines(40.0, 60.0), 1, table, f"{root}/bad")
    assert means() == [20.0]
    for _ in range(2):
        ingest.ingest_batch(lines(40.0, 60.0), 1, table, f"{root}/bad")
    assert means() == [40.0]


def test_snapshot_of_few_rows_is_one_file_however_many_parts_the_batch_has(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/yearly", yearly.YEARLY_SCHEMA)
    batch = spark.range(40).selectExpr("int(id) AS year", "'IT' AS zone_id", *[f"double(id) AS {c}" for c in yearly.YEARLY_SCHEMA.names[2:]])
    for version in (1, 2):
        yearly.upsert_snapshot(table, batch.repartition(40, "year"), yearly.KEYS, version)
        assert table.read().count() == 40
        assert len(table.read().inputFiles()) == 1
