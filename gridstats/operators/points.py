"""Time-series points: building them from statistics, merging writes, expiry and line protocol.

A point is identified by bucket, measurement, its zone_id tag (NULL when
untagged) and its time in nanoseconds.  When a point is written again, the
write with the latest written_at wins, ties to the greater write_id.
Merging takes the maximum of (written_at, write_id, values) per identity:
an associative, commutative step that Spark partially aggregates before
the shuffle, so replaying writes in any order or twice changes nothing.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstats.functions import epoch_micros, month_start_ns, shortest_decimal, year_start_ns

FIELDS = ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max")
IDENTITY = ("bucket", "measurement", "zone_id", "time_ns")
POINT_COLUMNS = IDENTITY + ("write_id", "batch_id", "written_at") + FIELDS

POINT_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("time_ns", T.LongType()),
        T.StructField("write_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in FIELDS]
)

YEARLY_MEASUREMENT = "carbon_data"
MONTHLY_MEASUREMENT = "monthly_carbon_stats"
NANOS_PER_SECOND = 1_000_000_000


def yearly_points(yearly: DataFrame, year_offset: int = 0) -> DataFrame:
    """One carbon_data point per year and zone, tagged with zone_id, dated 1 January."""
    return yearly.select(
        F.lit(YEARLY_MEASUREMENT).alias("measurement"),
        "zone_id",
        year_start_ns("year", year_offset).alias("time_ns"),
        *FIELDS,
    )


def monthly_points(monthly: DataFrame, countries=("IT",), tagged: bool = False) -> DataFrame:
    """One monthly_carbon_stats point per country and period, dated the first of the month.

    Untagged points of two countries would share one series, so without
    tags only one country may be listed.
    """
    if not tagged and (countries is None or len(countries) != 1):
        raise ValueError("untagged monthly points need exactly one country")
    rows = monthly.where(F.col("country").isin(list(countries))) if countries is not None else monthly
    return rows.select(
        F.lit(MONTHLY_MEASUREMENT).alias("measurement"),
        (F.col("country") if tagged else F.lit(None).cast("string")).alias("country"),
        month_start_ns("period").alias("time_ns"),
        "carbon_mean",
        "cfe_mean",
    )


def _winner_struct() -> F.Column:
    rest = [c for c in POINT_COLUMNS if c not in IDENTITY and c not in ("written_at", "write_id")]
    return F.struct(F.col("written_at"), F.col("write_id"), *[F.col(c) for c in rest])


def latest_points(writes: DataFrame) -> DataFrame:
    """Per point identity, the values of its winning write."""
    agg = writes.groupBy(*IDENTITY).agg(F.max(_winner_struct()).alias("_w"))
    return agg.select(*IDENTITY, *[F.col(f"_w.{c}").alias(c) for c in POINT_COLUMNS if c not in IDENTITY])


def retention_limit(as_of, days) -> F.Column:
    """The earliest time_ns that a retention of `days` (a number or column) keeps.

    as_of is a UTC time without zone, as text or datetime, or a column of instants.
    """
    micros = F.unix_micros(as_of) if isinstance(as_of, F.Column) else epoch_micros(F.lit(str(as_of)).cast("timestamp_ntz"))
    return micros * F.lit(1000) - days * F.lit(86_400 * NANOS_PER_SECOND)


def retain(points: DataFrame, as_of, days: int = 0) -> DataFrame:
    """Points at or after as_of minus `days` days, see `retention_limit`; 0 days keeps every point."""
    return points.where(F.col("time_ns") >= retention_limit(as_of, F.lit(int(days)))) if days else points


def overwrites_per_batch(log: DataFrame) -> DataFrame:
    """Per write batch: writes, writes that created a point, and writes that replaced one.

    The first write of each point, in (written_at, write_id) order, is the
    one that creates it; its batch is found with a partially aggregated
    minimum per identity, and counted per batch.  No per-point ordering of
    all writes is needed.
    """
    first = log.groupBy(*IDENTITY).agg(F.min(F.struct("written_at", "write_id", "batch_id")).alias("_f"))
    created = first.groupBy(F.col("_f.batch_id").alias("batch_id")).agg(F.count(F.lit(1)).alias("new_points"))
    writes = log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("writes"))
    out = writes.join(created, "batch_id", "left").fillna(0, ["new_points"])
    return out.select("batch_id", "writes", "new_points", (F.col("writes") - F.col("new_points")).alias("replaced"))


def _escape(c: F.Column) -> F.Column:
    """Backslash before comma, space and '=' in measurement and tag text."""
    return F.regexp_replace(c, r"([, =])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One line-protocol line per point with at least one writable field.

    measurement[,zone_id=tag] field=value[,...] time_ns, with fields in a fixed
    order, NULL, NaN and infinite fields left out, and values as shortest round-trip
    decimals.
    """
    writable = {f: F.col(f).isNotNull() & ~F.isnan(f) & (F.abs(f) < math.inf) for f in FIELDS}
    field_texts = [F.when(has_value, F.concat(F.lit(f + "="), shortest_decimal(F.col(f)))) for f, has_value in writable.items()]
    fields = F.concat_ws(",", *field_texts)
    head = F.concat(
        _escape(F.col("measurement")),
        F.when(F.col("zone_id").isNotNull(), F.concat(F.lit(",zone_id="), _escape(F.col("zone_id")))).otherwise(F.lit("")),
    )
    line = F.concat_ws(" ", head, fields, F.col("time_ns").cast("string"))
    return points.where(reduce(or_, writable.values())).select(*IDENTITY, line.alias("line"))
