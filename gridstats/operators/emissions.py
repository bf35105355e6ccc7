"""Carbon emissions of metered electricity use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridstats.functions import is_finite, month_key
from gridstats.operators.joins import broadcast_if_small
from gridstats.operators.series import carry_forward, hour_number, hourly_means
from gridstats.session import materialise


def usage_emissions(meters: DataFrame, valid: DataFrame, max_age: int = 24) -> DataFrame:
    """Per site and month: zone, all kWh, those with an intensity, and their emissions in kg.

    `meters` has event_id, site_id, ts and kwh; records that lack one of them or whose kWh isn't a finite number from 0 on are
    left out, and equal ones count once.  The zones of `valid` are numbered from 0 in order of their ids, and a site belongs to the
    one of its id modulo their number.  A record takes the mean intensity of its clock hour or of the latest hour
    before, at most `max_age` hours back.  Records are added up by hour before they meet the intensities.
    """
    hourly = materialise(hourly_means(valid, "zone_id", "carbon_direct"))
    zones = materialise(hourly.select("zone_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("zone_id")) - 1))
    usable = meters.select("event_id", "site_id", "ts", "kwh").dropna().where(is_finite("kwh") & (F.col("kwh") >= 0)).distinct()
    use = usable.groupBy("site_id", month_key("ts").alias("period"), hour_number()).agg(F.sum("kwh").alias("kwh"))
    placed = use.withColumn("number", F.pmod("site_id", F.lit(max(zones.count(), 1)))).join(broadcast_if_small(zones), "number")
    matched = placed.join(carry_forward(hourly, "zone_id", max_age), ["zone_id", "hour"], "left")
    known = F.col("carbon_direct").isNotNull()
    total = lambda kwh: F.coalesce(F.sum(F.when(known, kwh)), F.lit(0.0))
    return matched.groupBy("site_id", "period", "zone_id").agg(
        F.sum("kwh").alias("kwh"), total(F.col("kwh")).alias("matched_kwh"),
        total(F.col("kwh") * F.col("carbon_direct") / 1000).alias("emissions_kg"))
