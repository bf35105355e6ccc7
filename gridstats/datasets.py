"""The four input tables of a dataset folder.

A dataset folder holds one Parquet table per input: the Parquet landing
readings, the CSV landing lines, the listing of both landing folders, and
the log of points written to the time-series store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARQUET_READINGS = "parquet_readings"
CSV_LINES = "csv_lines"
LANDING_FILES = "landing_files"
POINT_LOG = "point_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def parquet_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, PARQUET_READINGS)


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, CSV_LINES)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, LANDING_FILES)


def point_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, POINT_LOG)
