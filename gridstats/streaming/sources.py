"""Streaming readers of landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, fmt: str = "parquet",
                max_file_age: str = "36500d") -> DataFrame:
    """New files of a folder, oldest modification time first, as a stream of rows.

    Files are read however long after their modification time they land;
    late deliveries are normal for this data.
    """
    reader = spark.readStream.schema(schema).format(fmt).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def parquet_landing_stream(spark: SparkSession, folder: str, schema: T.StructType,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet readings as a stream, with each row's file_path."""
    df = file_stream(spark, folder, schema, max_files_per_trigger)
    return df.select(F.col("_metadata.file_path").alias("file_path"), *[F.col(c) for c in schema.fieldNames()])


def text_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed text files as a stream of (file_path, block, line) rows.

    A file is always read whole within one micro-batch, so per-file facts
    such as the header can be derived inside the batch; numbering lines
    within the batch uses `gridstats.sources.text`'s split offsets.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(folder)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
