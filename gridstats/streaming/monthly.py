"""Monthly means per file country kept current over the ingested readings.

The mean's state (sum and count per country and period) lives in Spark's
state store; each batch's changed rows are merged into a versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gridstats.functions import month_key
from gridstats.operators.filters import filter_monthly
from gridstats.operators.stats import mean_stats
from gridstats.sinks.versioned import VersionedTable
from gridstats.streaming.yearly import upsert_snapshot

MONTHLY_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("period", T.StringType()),
     T.StructField("carbon_mean", T.DoubleType()), T.StructField("cfe_mean", T.DoubleType())]
)
KEYS = ["country", "period"]


def monthly_mean_updates(ingested_stream: DataFrame) -> DataFrame:
    return mean_stats(filter_monthly(ingested_stream), ["country", month_key("ts").alias("period")])


def start_monthly_means(ingested_stream: DataFrame, checkpoint: str, table_root: str,
                        available_now: bool = True) -> StreamingQuery:
    spark = ingested_stream.sparkSession
    table = VersionedTable(spark, table_root, MONTHLY_SCHEMA)
    writer = (monthly_mean_updates(ingested_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_snapshot(table, df, KEYS, bid + 1)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_monthly_means(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, table_root, MONTHLY_SCHEMA).read()
