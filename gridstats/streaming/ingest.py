"""Incremental CSV ingest: landed files into the typed readings table.

The file source records which files each micro-batch read; foreachBatch
parses the batch with the batch ingest rules (a file always arrives whole
in one batch, so its header is checked inside the batch) and writes:

* lines with an invalid time to `quarantine`, partitioned by ingest batch;
* typed rows of valid time to `table`, partitioned by ingest batch, country and year.

A batch is written aside and its folder renamed into the table as the last
step.  Readers, streams included, see a batch whole or not at all; a batch
replayed after a failure is written anew, and one already there is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from gridstats.plans.jobs import INGEST_COLUMNS, split_by_time
from gridstats.schema import SHORT_NAMES, SHORT_TYPES
from gridstats.sinks import fs
from gridstats.sources import DEFAULT_CSV_FOLDER
from gridstats.sources.csv import parsed_csv
from gridstats.sources.text import number_lines

BATCH_COL = "ingest_batch"
STAGING = "_ingest_staging"

INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(n, SHORT_TYPES[n]) for n in SHORT_NAMES]
    + [T.StructField("country", T.StringType()), T.StructField("year", T.IntegerType()),
       T.StructField(BATCH_COL, T.LongType())]
)


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COL}={batch_id}"


def ingest_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str,
                 folder: str = DEFAULT_CSV_FOLDER) -> None:
    """Write one micro-batch of lines; idempotent per batch_id.

    The batch holds (file_path, line_no, line) rows, or raw text rows
    (file_path, _block, line) from `text_lines_stream`, which are numbered
    here: every file is whole within its batch.
    """
    spark = batch.sparkSession
    committed = _batch_folder(table, batch_id)
    if fs.exists(spark, committed):
        return
    if "line_no" not in batch.columns:
        batch = number_lines(batch)
    # Lines are parsed once for both outputs; what a lost executor held is parsed again.
    parsed = parsed_csv(batch, folder, keep_line=True).persist(StorageLevel.DISK_ONLY)
    good, bad = split_by_time(parsed)
    stamp = F.lit(batch_id).cast("long").alias(BATCH_COL)
    staged = f"{table.rstrip('/')}/{STAGING}/{batch_id}"
    (good.hint("rebalance", "country", "year").write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("country", "year").parquet(staged))
    (bad.select("*", stamp).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL).parquet(quarantine))
    fs.replace_file(spark, staged, committed)
    parsed.unpersist()


def start_incremental_ingest(lines_stream: DataFrame, checkpoint: str, table: str, quarantine: str,
                             available_now: bool = True, folder: str = DEFAULT_CSV_FOLDER) -> StreamingQuery:
    """Start ingesting a stream of CSV lines: numbered lines, or raw text rows of landed files."""
    writer = lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: ingest_batch(df, bid, table, quarantine, folder)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The ingested readings in the batch ingest layout."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], INGESTED_SCHEMA).select(*INGEST_COLUMNS)
    return spark.read.schema(INGESTED_SCHEMA).parquet(table).select(*INGEST_COLUMNS)


def ingested_stream(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ingested readings table as a stream of new rows, for downstream aggregates."""
    reader = spark.readStream.schema(INGESTED_SCHEMA).option("basePath", table).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)
