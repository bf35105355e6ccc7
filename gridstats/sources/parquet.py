"""The Parquet landing folder as typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.functions import country_or_unknown, finite, parse_bool, parse_double, parse_timestamp
from gridstats.schema import MEASURES, READINGS_COLUMNS, SHORT_NAMES, SHORT_TYPES, normalize_columns
from gridstats.sources import DEFAULT_PARQUET_FOLDER
from gridstats.sources.landing import directly_in, is_result_file


def read_parquet_landing(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Read a folder of landed Parquet files, adding each row's file_path."""
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.parquet(folder)
    return df.select(F.col("_metadata.file_path").alias("file_path"), *[F.col(c) for c in df.columns])


def _typed(df: DataFrame, name: str) -> F.Column:
    target = SHORT_TYPES[name]
    if name not in df.columns:
        return F.lit(None).cast(target).alias(name)
    col = F.col(name)
    source = df.schema[name].dataType
    if source == target:
        return col
    if isinstance(source, T.StringType):
        if isinstance(target, T.DoubleType):
            return parse_double(col).alias(name)
        if isinstance(target, T.TimestampNTZType):
            return parse_timestamp(col).alias(name)
        if isinstance(target, T.BooleanType):
            return parse_bool(col).alias(name)
    return col.cast(target).alias(name)


def scan_parquet(landing: DataFrame, folder: str = DEFAULT_PARQUET_FOLDER) -> DataFrame:
    """Data files directly in the folder, named *.parquet, in the readings layout.

    Source columns are mapped from their sanitised names to the short names;
    country is the file-name prefix.  Values are kept as stored, NaN included.
    """
    df = normalize_columns(landing)
    df = df.where(directly_in("file_path", folder) & F.col("file_path").endswith(".parquet"))
    return df.select(
        "file_path",
        country_or_unknown("file_path").alias("country"),
        *[_typed(df, n) for n in SHORT_NAMES],
    )


def readings(landing: DataFrame, folder: str = DEFAULT_PARQUET_FOLDER) -> DataFrame:
    """Readings the reports use: no earlier report files, NaN and infinities as NULL."""
    df = scan_parquet(landing, folder).where(~is_result_file("file_path"))
    return df.select(*[finite(c).alias(c) if c in MEASURES else F.col(c) for c in READINGS_COLUMNS])


def readings_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of a Parquet landing folder on any Hadoop file system."""
    from gridstats.sinks.fs import qualified

    return readings(read_parquet_landing(spark, folder), qualified(spark, folder))
