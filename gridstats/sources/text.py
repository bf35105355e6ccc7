"""Text files on any Hadoop file system as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats.operators.joins import broadcast_if_small
from gridstats.session import materialise


def read_text_lines(spark: SparkSession, path, recursive: bool = False) -> DataFrame:
    """Physical lines of text files as (file_path, line_no, line), line_no from 1.

    Lines are split on LF only, so a CR before it stays in the line.  Large
    files are read in parallel splits; see `number_lines`.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    return number_lines(raw)


def number_lines(raw: DataFrame, fixed: bool = True) -> DataFrame:
    """Number lines read as (file_path, _block, line) rows, in file order.

    A line's number is the count of lines in the earlier splits of its file
    plus its place in its own split.  Only the per-split counts (one row
    per split) are combined, never the lines themselves.

    Places within a split come from the order rows are read in.  They are
    fixed once and written to the shared checkpoint folder, so the count
    and the numbering see the same rows even if the scan is planned into
    other partitions later (for example after executors come and go).
    """
    raw = raw.select(
        "file_path", "_block", "line",
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_idx"),
    )
    if fixed:
        raw = materialise(raw)
    splits = raw.groupBy("file_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    numbered = raw.join(broadcast_if_small(materialise(offsets)), ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_idx") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
