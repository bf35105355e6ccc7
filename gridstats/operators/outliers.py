"""Readings far outside what is usual for their zone and year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions import year_key
from gridstats.operators.filters import filter_yearly_by_id
from gridstats.operators.joins import broadcast_if_small
from gridstats.operators.spread import MEASURE_ROWS, spread
from gridstats.session import materialise

GROUP = ["year", "zone_id", "measure"]
# A distance must exceed its limit by more than this, so that rounding makes no outliers.
MARGIN = 1e-9


def unusual_values(readings: DataFrame, factor: float = 5, min_rows: int = 30) -> DataFrame:
    """One row per reading and measure farther from the group's median than `factor` times the median distance.

    Groups with fewer than `min_rows` rows, and measures whose median distance is 0, give no rows.
    """
    values = filter_yearly_by_id(readings).select("file_path", "zone_id", "ts", year_key("ts").alias("year"), F.expr(MEASURE_ROWS))
    medians = materialise(spread(values, GROUP, (50,)).where(F.col("row_count") >= min_rows).select(*GROUP, F.col("p50").alias("median")))
    distance = F.abs(F.col("value") - F.col("median"))
    distances = values.join(broadcast_if_small(medians), GROUP).withColumn("value", distance)
    usual = spread(distances, GROUP, (50,)).select(*GROUP, F.col("p50").alias("spread")).where("spread > 0")
    limits = materialise(medians.join(usual, GROUP))
    return values.join(broadcast_if_small(limits), GROUP).where(distance > factor * F.col("spread") + MARGIN).select(
        "file_path", "zone_id", "ts", "measure", "value", "median", "spread")
