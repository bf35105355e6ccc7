"""Mean, minimum and maximum of the two report measures, and their mergeable state.

Every statistic is a hash aggregate with a map-side partial step, so a key
holding a large share of the rows is combined on each executor before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions import month_key, year_key

# (input column, output prefix) of the two report measures.
MEASURE_PAIRS = (("carbon_direct", "carbon"), ("cfe_pct", "cfe"))

STATS_COLUMNS = ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max")
PARTIAL_COLUMNS = (
    "carbon_sum", "carbon_min", "carbon_max", "cfe_sum", "cfe_min", "cfe_max", "row_count",
)


def mean(col: str, exact: bool = False) -> Column:
    """Mean of a measure over the group's rows.

    By default a double sum divided by the count, whose last bits depend on
    the order rows are summed in.  With exact, values are summed as
    decimals with six places, so the result is the same in any order and
    partitioning (values are rounded to six decimals; a mean of values from 1e31 on is null); this costs decimal arithmetic on every row.
    """
    if not exact:
        return F.avg(col)
    return F.try_sum(F.col(col).try_cast("decimal(38,6)")).cast("double") / F.count(col)


def summary_stats(df: DataFrame, keys: list[Column | str], exact: bool = False) -> DataFrame:
    """Per key: mean, min and max of direct carbon and of CFE."""
    aggs = []
    for col, p in MEASURE_PAIRS:
        aggs += [mean(col, exact).alias(f"{p}_mean"), F.min(col).alias(f"{p}_min"), F.max(col).alias(f"{p}_max")]
    return df.groupBy(*keys).agg(*aggs)


def mean_stats(df: DataFrame, keys: list[Column | str], exact: bool = False) -> DataFrame:
    """Per key: mean direct carbon and mean CFE."""
    return df.groupBy(*keys).agg(
        mean("carbon_direct", exact).alias("carbon_mean"), mean("cfe_pct", exact).alias("cfe_mean")
    )


def partial_stats(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Per key: sums, minima, maxima and row count, mergeable across any grouping."""
    aggs = []
    for col, p in MEASURE_PAIRS:
        aggs += [F.sum(col).alias(f"{p}_sum"), F.min(col).alias(f"{p}_min"), F.max(col).alias(f"{p}_max")]
    aggs.append(F.count(F.lit(1)).alias("row_count"))
    return df.groupBy(*keys).agg(*aggs)


def merge_partial_stats(partials: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Combine partial states: sums and counts add, minima and maxima combine."""
    aggs = []
    for _, p in MEASURE_PAIRS:
        aggs += [F.sum(f"{p}_sum").alias(f"{p}_sum"), F.min(f"{p}_min").alias(f"{p}_min"),
                 F.max(f"{p}_max").alias(f"{p}_max")]
    aggs.append(F.sum("row_count").alias("row_count"))
    return partials.groupBy(*keys).agg(*aggs)


def finish_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Turn partial states into means, minima and maxima."""
    n = F.col("row_count")
    return partials.select(
        *keys,
        (F.col("carbon_sum") / n).alias("carbon_mean"), "carbon_min", "carbon_max",
        (F.col("cfe_sum") / n).alias("cfe_mean"), "cfe_min", "cfe_max",
    )


def yearly_stats(valid: DataFrame, zone_col: str = "zone_id", per_country: bool = False,
                 exact: bool = False) -> DataFrame:
    """Per calendar year and zone (and file country if asked): the six statistics."""
    keys = (["country"] if per_country else []) + [year_key("ts").alias("year"), zone_col]
    return summary_stats(valid, keys, exact)


def monthly_partial_stats(valid: DataFrame) -> DataFrame:
    """Per yyyy_MM period and zone id: the mergeable state of both measures."""
    return partial_stats(valid, [month_key("ts").alias("period"), "zone_id"])


def merge_to_yearly(partials: DataFrame) -> DataFrame:
    """Monthly zone states merged into yearly ones and finished into statistics."""
    year = F.substring("period", 1, 4).cast("int").alias("year")
    merged = merge_partial_stats(partials, [year, "zone_id"])
    return finish_stats(merged, ["year", "zone_id"])
