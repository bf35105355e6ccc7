"""The three reports of the project over typed readings.

* yearly: per year and zone, mean, min and max of direct carbon intensity
  and of carbon-free energy share (CFE);
* monthly: per calendar month, the two means over all zones of the
  selected countries;
* extremes: the five highest and lowest months of each monthly mean.

Input is any DataFrame in the readings layout (Parquet or CSV landing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions import month_key, year_key
from gridstats.operators.filters import (
    filter_country,
    filter_monthly,
    filter_monthly_strict,
    filter_yearly_by_id,
    filter_yearly_by_name,
)
from gridstats.operators.ranking import extremes
from gridstats.operators.stats import (
    finish_stats,
    mean_stats,
    merge_partial_stats,
    partial_stats,
    summary_stats,
    yearly_stats,
)


def yearly_report(readings: DataFrame, zone_col: str = "zone_id", per_country: bool = True,
                  exact: bool = False) -> DataFrame:
    """Six statistics per (file country,) calendar year and zone; exact as in `operators.stats.mean`."""
    valid = filter_yearly_by_id(readings) if zone_col == "zone_id" else filter_yearly_by_name(readings)
    return yearly_stats(valid, zone_col=zone_col, per_country=per_country, exact=exact)


def monthly_means(readings: DataFrame) -> DataFrame:
    """Mean direct carbon and CFE per file country and yyyy_MM, all zones pooled."""
    return mean_stats(filter_monthly(readings), ["country", month_key("ts").alias("period")])


def monthly_report(readings: DataFrame, countries=("IT",), strict: bool = False, exact: bool = False) -> DataFrame:
    """Mean direct carbon and CFE per yyyy_MM over the listed countries' files.

    With strict, readings must also carry life-cycle carbon and renewable
    share; exact as in `operators.stats.mean`.
    """
    rows = filter_country(readings, countries)
    valid = filter_monthly_strict(rows) if strict else filter_monthly(rows)
    return mean_stats(valid, [month_key("ts").alias("period")], exact)


def report_state(readings: DataFrame) -> DataFrame:
    """Mergeable state of both measures per country, year, yyyy_MM and zone id (null where missing): what every report needs."""
    keys = ["country", year_key("ts").alias("year"), month_key("ts").alias("period"), "zone_id"]
    return partial_stats(filter_monthly(readings), keys)


def yearly_from_state(state: DataFrame, per_country: bool = True) -> DataFrame:
    """The yearly report from the result of `report_state`."""
    keys = (["country"] if per_country else []) + ["year", "zone_id"]
    return finish_stats(merge_partial_stats(state.where("zone_id IS NOT NULL"), keys), keys)


def monthly_from_state(state: DataFrame, countries=("IT",)) -> DataFrame:
    """The monthly report from the result of `report_state`."""
    merged = merge_partial_stats(filter_country(state, countries), ["period"])
    return finish_stats(merged, ["period"]).select("period", "carbon_mean", "cfe_mean")


def extremes_report(monthly: DataFrame, k: int = 5) -> DataFrame:
    """Highest and lowest k months of each mean, in blocks 1-4."""
    return extremes(monthly, k)


def extremes_per_country(readings: DataFrame, k: int = 5) -> DataFrame:
    """The extremes report for every file country in one pass."""
    return extremes(monthly_means(readings), k, per=("country",))


def reconcile_monthly_yearly(readings: DataFrame) -> DataFrame:
    """Per country and year: yearly means against monthly means weighted by row counts.

    One scan feeds a monthly partial state; the yearly figures sum it, and
    the month-weighted figures re-weight the finished monthly means.
    """
    valid = filter_monthly(readings)
    months = partial_stats(valid, ["country", year_key("ts").alias("year"), month_key("ts").alias("period")])
    months = months.select(
        "country", "year", "period", "row_count", "carbon_sum", "cfe_sum",
        (F.col("carbon_sum") / F.col("row_count")).alias("m_carbon"),
        (F.col("cfe_sum") / F.col("row_count")).alias("m_cfe"),
    )
    n = F.sum("row_count")
    return months.groupBy("country", "year").agg(
        n.alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("months"),
        (F.sum("carbon_sum") / n).alias("carbon_mean"),
        (F.sum(F.col("m_carbon") * F.col("row_count")) / n).alias("carbon_from_months"),
        (F.sum("cfe_sum") / n).alias("cfe_mean"),
        (F.sum(F.col("m_cfe") * F.col("row_count")) / n).alias("cfe_from_months"),
    )


def yearly_report_by_zone_name(readings: DataFrame) -> DataFrame:
    return yearly_report(readings, zone_col="zone_name", per_country=True)


__all__ = [
    "extremes_per_country",
    "extremes_report",
    "monthly_means",
    "monthly_report",
    "reconcile_monthly_yearly",
    "summary_stats",
    "yearly_report",
    "yearly_report_by_zone_name",
]
