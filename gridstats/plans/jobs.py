"""Jobs that publish the reports: compute once, write files or points, return the rows.

Each job materialises its (small, aggregated) result with a reliable
checkpoint, so the files written and the rows returned come from one
computation and the lineage back to the readings is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from gridstats.functions import csv_line, fixed6
from gridstats.operators.corrections import latest_readings
from gridstats.operators.filters import filter_monthly
from gridstats.operators.points import FIELDS, IDENTITY, POINT_SCHEMA, monthly_points, yearly_points
from gridstats.operators.spread import MEASURE_ROWS, spread
from gridstats.operators.stats import MEASURE_PAIRS
from gridstats.plans import reports
from gridstats.sinks import csv_files
from gridstats.session import materialise
from gridstats.sinks.point_store import PointStore, export_lines, same_point
from gridstats.schema import READINGS_COLUMNS
from gridstats.sources import DEFAULT_CSV_FOLDER
from gridstats.sources.csv import file_headers, parsed_csv, recovered_rows
from gridstats.sources.landing import directly_in, is_result_file

YEARLY_ORDER = ["year", "zone_id"]


def country_label(countries) -> str:
    return "-".join(countries) if countries else "all"


def yearly_report_job(spark: SparkSession, readings: DataFrame, out_folder: str) -> DataFrame:
    """Yearly statistics per country and zone id, one file query1_{country}.csv per country."""
    return _publish_yearly(spark, reports.yearly_report(readings, "zone_id", per_country=True), out_folder)


def _publish_yearly(spark: SparkSession, report: DataFrame, out_folder: str) -> DataFrame:
    report = materialise(report)
    lines = report.select("country", *YEARLY_ORDER, csv_files.yearly_line(report).alias("line"))
    csv_files.write_per_country(spark, lines, out_folder, csv_files.YEARLY_HEADER, YEARLY_ORDER)
    return report


def monthly_report_job(spark: SparkSession, readings: DataFrame, out_folder: str, countries=("IT",)) -> DataFrame:
    """Monthly means of the listed countries, written as query2_{country}_full.csv."""
    return _publish_monthly(spark, reports.monthly_report(readings, countries), out_folder, countries)


def _publish_monthly(spark: SparkSession, report: DataFrame, out_folder: str, countries) -> DataFrame:
    report = materialise(report)
    lines = report.select("period", csv_files.monthly_line(report).alias("line"))
    path = f"{out_folder.rstrip('/')}/query2_{country_label(countries)}_full.csv"
    csv_files.write_single_csv(spark, lines, path, csv_files.MONTHLY_HEADER, ["period"])
    return report


def extremes_report_job(spark: SparkSession, readings: DataFrame, out_folder: str, countries=("IT",),
                        k: int = 5) -> DataFrame:
    """Four top-k blocks of months, written as query2_{country}_rk.csv in block, rank order."""
    monthly = reports.monthly_report(readings, countries)
    ranked = materialise(reports.extremes_report(monthly, k).select(
        F.col("block").cast("int").alias("block"), F.col("rank").cast("int").alias("rank"),
        "period", "carbon_mean", "cfe_mean",
    ))
    lines = ranked.select("block", "rank", csv_files.monthly_line(ranked).alias("line"))
    path = f"{out_folder.rstrip('/')}/query2_{country_label(countries)}_rk.csv"
    csv_files.write_single_csv(spark, lines, path, csv_files.MONTHLY_HEADER, ["block", "rank"])
    return ranked


def _as_writes(store: PointStore, points: DataFrame) -> DataFrame:
    """Stamp points as one write batch that is newer than every stored write; columns they lack become null."""
    last = store.read().agg(F.max("write_id").alias("w"), F.max("batch_id").alias("b"), F.unix_micros(F.max("written_at")).alias("t")).first()
    stamped = points.select(
        *points.columns,
        (F.monotonically_increasing_id() + F.lit((last["w"] or 0) + 1)).alias("write_id"),
        F.lit((last["b"] or 0) + 1).cast("long").alias("batch_id"),
        F.greatest(F.current_timestamp(), F.timestamp_micros(F.lit(last["t"] or 0))).alias("written_at"),
    )
    return store.spark.createDataFrame([], POINT_SCHEMA).unionByName(stamped, allowMissingColumns=True)


def write_points(store: PointStore, points: DataFrame, retention_days: int = 0) -> None:
    """Create missing buckets and merge the points into theirs once."""
    for (bucket,) in points.select("bucket").distinct().collect():
        store.ensure_bucket(bucket, retention_days)
    store.merge(_as_writes(store, points))


def yearly_points_job(spark: SparkSession, readings: DataFrame, store: PointStore, year_offset: int = 0,
                      bucket: str = "Q1") -> DataFrame:
    """carbon_data points of yearly zone statistics (all countries pooled), written to the bucket."""
    yearly = reports.yearly_report(readings, "zone_id", per_country=False)
    points = materialise(yearly_points(yearly, year_offset))
    store.ensure_bucket(bucket)
    write_points(store, points.withColumn("bucket", F.lit(bucket)))
    return points


def _pooled_monthly_points(monthly: DataFrame, countries) -> DataFrame:
    """Untagged points of the countries' common monthly means."""
    pool = "+".join(countries)  # one series for all of them
    return monthly_points(monthly.withColumn("country", F.lit(pool)), (pool,), tagged=False).drop("country")


def monthly_points_job(spark: SparkSession, readings: DataFrame, store: PointStore, countries=("IT",),
                       bucket: str = "Q2") -> DataFrame:
    """Untagged monthly_carbon_stats points of the countries' pooled monthly means, written to the bucket."""
    points = materialise(_pooled_monthly_points(reports.monthly_report(readings, countries), countries))
    store.ensure_bucket(bucket)
    write_points(store, points.withColumn("bucket", F.lit(bucket)))
    return points


def publish_points_job(spark: SparkSession, readings: DataFrame, store: PointStore, out_folder: str, countries=("IT",),
                       sender: Callable[[str, Iterable[str]], None] | None = None) -> DataFrame:
    """Write the yearly and monthly report files and, from the same pass over the readings, their points.

    The readings are read once, into one state per country, month and zone, from which all
    results follow.  Points go to the buckets Q1 and Q2 and their lines to `lines/` in the output folder; a
    sender gets only lines that it hasn't had (see `PointStore.deliver`).  Returns the stored
    points with from_run: whether this run has them.  Running the job again changes nothing.
    """
    state = materialise(reports.report_state(readings))
    _publish_yearly(spark, reports.yearly_from_state(state, per_country=True), out_folder)
    monthly = _publish_monthly(spark, reports.monthly_from_state(state, countries), out_folder, countries)
    yearly = yearly_points(reports.yearly_from_state(state, per_country=False)).withColumn("bucket", F.lit("Q1"))
    points = materialise(yearly.unionByName(
        _pooled_monthly_points(monthly, countries).withColumn("bucket", F.lit("Q2")), allowMissingColumns=True))
    for bucket in ("Q1", "Q2"):
        store.ensure_bucket(bucket)
    stored = store.read()
    unchanged = [F.col(f"p.{f}").eqNullSafe(F.col(f"s.{f}")) for f in FIELDS]
    changed = points.alias("p").join(stored.alias("s"), reduce(and_, unchanged, same_point("p", "s")), "left_anti")
    write_points(store, materialise(changed))
    export_lines(points, folder=f"{out_folder.rstrip('/')}/lines")
    if sender is not None:
        store.deliver(points, sender)
    own = points.select(*IDENTITY, F.lit(True).alias("own")).alias("p")
    return store.read().alias("s").join(own, same_point("s", "p"), "left").select(
        *(F.col(f"s.{c}") for c in (*IDENTITY, *FIELDS)), F.coalesce("own", F.lit(False)).alias("from_run"))


def current_readings_job(spark: SparkSession, rows: DataFrame, listing: DataFrame, table: str) -> DataFrame:
    """Write one reading per zone and time, the one delivered last, as a table that every report can read.

    `rows` are typed CSV readings with their file and line, `listing` the files' arrival times.  The table
    is replaced as a whole and partitioned by country; see `operators.corrections.latest_readings`.
    """
    current = latest_readings(rows, listing)
    current.hint("rebalance", "country").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("country").parquet(table)
    return spark.read.schema(current.schema).parquet(table).select(*current.columns)


PROFILE_HEADER = "hour,row_count," + ",".join(f"{p}_{s}" for p in ("carbon", "cfe") for s in ("mean", "min", "p25", "p50", "p75", "max"))


def daily_profile_job(spark: SparkSession, readings: DataFrame, out_folder: str) -> DataFrame:
    """How both measures are spread at each UTC hour of the day, one file profile_{country}.csv per country."""
    values = filter_monthly(readings).select("country", F.hour("ts").alias("hour"), F.expr(MEASURE_ROWS))
    by_measure = spread(values, ["country", "hour", "measure"], (25, 50, 75))
    own = lambda measure, column: F.max(F.when(F.col("measure") == measure, F.col(column)))
    columns = [own(measure, s).alias(f"{prefix}_{s}") for measure, prefix in MEASURE_PAIRS for s in ("mean", "min", "p25", "p50", "p75", "max")]
    profile = materialise(by_measure.groupBy("country", "hour").agg(F.max("row_count").alias("row_count"), *columns))
    line = csv_line(F.col("hour").cast("string"), F.col("row_count").cast("string"), *(fixed6(c) for c in profile.columns[3:]))
    csv_files.write_per_country(spark, profile.select("country", "hour", line.alias("line")), out_folder, PROFILE_HEADER, ["hour"],
                                "profile_{country}.csv")
    return profile


INGEST_COLUMNS = ["file_path", "line_no", "country", "year", *READINGS_COLUMNS[2:]]


def ingest_rows(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> tuple[DataFrame, DataFrame]:
    """Typed rows of valid time, and quarantined lines of invalid time, from CSV lines."""
    return split_by_time(parsed_csv(lines, folder, keep_line=True))


def split_by_time(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of valid time, and the lines of the others, from the output of `parsed_csv`."""
    good = parsed.where(F.col("ts").isNotNull()).select(*INGEST_COLUMNS)
    bad = parsed.where(F.col("ts").isNull()).select("file_path", "line_no", "line")
    return good, bad


def skipped_files(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Files with lines that ingest does not read, and why."""
    heads = file_headers(lines)
    path = F.col("file_path")
    reason = (
        F.when(~directly_in(path, folder), F.lit("not in the landing folder"))
        .when(~path.endswith(".csv"), F.lit("not a .csv"))
        .when(is_result_file(path), F.lit("result file"))
        .when(~F.col("header_ok"), F.lit("wrong header"))
    )
    return heads.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def ingest_csv_to_parquet(spark: SparkSession, lines: DataFrame, table: str, quarantine: str,
                          skipped: str | None = None, folder: str | None = None) -> DataFrame:
    """Convert CSV lines into a typed table partitioned by country and year.

    Partitions present in this run's output replace the same partitions of
    an earlier run (dynamic partition overwrite); others are kept.  Lines
    with an invalid time go to the quarantine table with their text, and
    the skipped files with their reason.
    """
    folder = folder or DEFAULT_CSV_FOLDER
    # Lines are read and parsed once; what a lost executor held is parsed again.
    parsed = parsed_csv(lines, folder, keep_line=True).persist(StorageLevel.DISK_ONLY)
    good, bad = split_by_time(parsed)
    # Rebalance by partition keys: adaptive execution splits a hot country
    # over several tasks and merges small ones, so files come out even-sized.
    try:
        (good.hint("rebalance", "country", "year").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("country", "year").parquet(table))
        bad.write.mode("overwrite").parquet(quarantine)
    finally:
        parsed.unpersist()
    if skipped is not None:
        skipped_files(lines, folder).write.mode("overwrite").parquet(skipped)
    return spark.read.schema(good.schema).parquet(table).select(*INGEST_COLUMNS)


def recover_readings_job(spark: SparkSession, lines: DataFrame, table: str, quarantine: str, folder: str | None = None) -> DataFrame:
    """Add readings that the ingest could not read to its table, and leave in quarantine what stays unreadable.

    See `sources.csv.recovered_rows` for what is repaired.  Rows that the table has already are not added
    again.  An ingest replaces whole partitions, so run this after each.
    """
    found = materialise(recovered_rows(lines, folder or DEFAULT_CSV_FOLDER))
    recovered = found.where("ts IS NOT NULL")
    stored = spark.read.schema(recovered.select(*INGEST_COLUMNS).schema).parquet(table).select("file_path", "line_no")
    new = recovered.select(*INGEST_COLUMNS).join(stored, ["file_path", "line_no"], "left_anti")
    new.hint("rebalance", "country", "year").write.mode("append").partitionBy("country", "year").parquet(table)
    found.where("ts IS NULL").select("file_path", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    return recovered.select(*INGEST_COLUMNS, "repair")


def quarantine_job(spark: SparkSession, lines: DataFrame, table: str, folder: str | None = None) -> DataFrame:
    """Write the data lines the yearly report cannot use, with their first failing test, as a table."""
    from gridstats.operators.quality import quarantine_bad_lines

    quarantine_bad_lines(lines, folder or DEFAULT_CSV_FOLDER).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
