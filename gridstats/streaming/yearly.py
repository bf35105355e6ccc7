"""Yearly zone statistics kept current while Parquet files land.

The aggregate lives in Spark's state store inside the checkpoint; each
micro-batch emits the keys it changed (update mode), and a foreachBatch
step merges them into a versioned published table.  Snapshot n+1 is
always built from the latest snapshot before it, so a replayed batch
rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridstats.operators.filters import filter_yearly_by_id
from gridstats.operators.stats import summary_stats
from gridstats.functions import year_key
from gridstats.sinks.versioned import VersionedTable
from gridstats.sources.parquet import readings
from pyspark.sql import types as T

YEARLY_SCHEMA = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("zone_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in
       ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max")]
)
KEYS = ["year", "zone_id"]


def yearly_stats_updates(landing_stream: DataFrame, folder: str = "/data/parquet/hourly/") -> DataFrame:
    """The streaming aggregate: six statistics per year and zone id over valid readings."""
    valid = filter_yearly_by_id(readings(landing_stream, folder))
    return summary_stats(valid, [year_key("ts").alias("year"), "zone_id"])


def upsert_snapshot(table: VersionedTable, updates: DataFrame, keys: list[str], version: int) -> None:
    """Write snapshot `version`: the previous snapshot with `updates` replacing rows of the same keys.

    The batch is read once, since reading a stateful batch again runs its state update again.
    """
    base = table.read_before(version)
    values = F.struct(*[c for c in base.columns if c not in keys])
    both = base.select(*keys, values.alias("values"), F.lit(0).alias("age")).unionByName(
        updates.select(*keys, values.alias("values"), F.lit(1).alias("age")))
    table.write(both.groupBy(*keys).agg(F.max_by("values", "age").alias("values")).select(*keys, "values.*"), version)


def start_yearly_stats(landing_stream: DataFrame, checkpoint: str, table_root: str,
                       available_now: bool = True, folder: str = "/data/parquet/hourly/") -> StreamingQuery:
    """Start the stream; published rows are read with `read_yearly_stats`."""
    spark = landing_stream.sparkSession
    table = VersionedTable(spark, table_root, YEARLY_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(table, batch, KEYS, batch_id + 1)

    writer = (yearly_stats_updates(landing_stream, folder).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_yearly_stats(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, table_root, YEARLY_SCHEMA).read()
