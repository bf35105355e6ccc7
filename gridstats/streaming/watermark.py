"""Monthly means that close once event time has moved past the month.

The watermark is the latest reading time seen minus an allowed lateness.
Rows are first summed by file country and month within each part of a
micro-batch, so that few of them reach the state.  Per country and month, a
stateful step adds these sums; when the
watermark passes the end of the month, an event-time timeout emits the
month's final means once and drops its state.  Readings that arrive for a
month already closed are dropped.  Spark itself drops every row older than its
watermark, even of a month still open, so its watermark stays a month behind
the one that closes months.  Emitted rows are appended to a Parquet
table through the exactly-once file sink.
"""

from __future__ import annotations

import calendar
import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from gridstats.functions import month_key, utc_instant
from gridstats.operators.filters import filter_monthly

CLOSED_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("period", T.StringType()),
     T.StructField("carbon_mean", T.DoubleType()), T.StructField("cfe_mean", T.DoubleType()),
     T.StructField("row_count", T.LongType())]
)
STATE_SCHEMA = T.StructType(
    [T.StructField("carbon_sum", T.DoubleType()), T.StructField("cfe_sum", T.DoubleType()),
     T.StructField("n", T.LongType())]
)


# The longest month: no row of an open month is older than the latest time minus the lateness and this.
MONTH_MS = 31 * 86_400_000


def _make_close_months(month_ms: int = MONTH_MS):
    # Built in a closure so the function ships to Python workers by value.
    def month_end_ms(period: str) -> int:
        y, m = int(period[:4]), int(period[5:7])
        last = calendar.monthrange(y, m)[1]
        end = dt.datetime(y, m, last, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        return int(end.timestamp() * 1000)

    def close_months(key, batches, state):
        country, period = key
        if state.hasTimedOut:
            c, f, n = state.get
            state.remove()
            yield pd.DataFrame({"country": [country], "period": [period], "carbon_mean": [c / n],
                                "cfe_mean": [f / n], "row_count": [n]})
            return
        end = month_end_ms(period)
        closed = state.getCurrentWatermarkMs() + month_ms >= end
        c = f = 0.0
        n = 0
        for pdf in batches:
            if closed:
                continue
            c += float(pdf["carbon_sum"].sum())
            f += float(pdf["cfe_sum"].sum())
            n += int(pdf["n"].sum())
        if closed or n == 0:
            return
        if state.exists:
            c0, f0, n0 = state.get
            c, f, n = c + c0, f + f0, n + n0
        state.update((c, f, n))
        state.setTimeoutTimestamp(end - month_ms)

    return close_months


PARTIAL_SCHEMA = "country string, period string, latest bigint, carbon_sum double, cfe_sum double, n bigint"


def _make_partial_sums():
    def total(values):
        return values.sum()

    def partial_sums(frames):
        for frame in frames:
            yield frame.groupby(["country", "period"], sort=False, dropna=False).agg(
                latest=("time", "max"), carbon_sum=("carbon_direct", total), cfe_sum=("cfe_pct", total), n=("time", "size")
            ).reset_index()

    return partial_sums


def closed_month_updates(readings_stream: DataFrame, lateness: str = "14 days") -> DataFrame:
    """The stateful stream of closed months: final means of each file country and month."""
    rows = filter_monthly(readings_stream).select(
        "country", month_key("ts").alias("period"), F.unix_micros(utc_instant("ts")).alias("time"),
        "carbon_direct", "cfe_pct",
    )
    # The latest time of a month's rows stands for all of them: they are late together, by the end of the month.
    sums = (rows.mapInPandas(_make_partial_sums(), PARTIAL_SCHEMA).withColumn("event_time", F.timestamp_micros("latest"))
            .withWatermark("event_time", f"{lateness} {MONTH_MS} milliseconds"))
    return sums.groupBy("country", "period").applyInPandasWithState(
        _make_close_months(), CLOSED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def start_monthly_watermark(readings_stream: DataFrame, checkpoint: str, out_table: str,
                            lateness: str = "14 days", available_now: bool = True) -> StreamingQuery:
    writer = (closed_month_updates(readings_stream, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", out_table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_closed_months(spark, out_table: str) -> DataFrame:
    return spark.read.schema(CLOSED_SCHEMA).parquet(out_table).select(*[F.col(f.name) for f in CLOSED_SCHEMA])
