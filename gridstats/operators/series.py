"""Hourly series: means per clock hour, short gaps filled, and the cleanest stretch of a day.

An hour is a whole number, counted from 1970-01-01 00:00 UTC, so that the session's
time zone plays no role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Means closer than this count as equal.
TIE = 1e-9


def hour_number(ts: str = "ts") -> Column:
    return (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)).alias("hour")


def hour_start(hour: str = "hour") -> Column:
    """The time, without zone, at which an hour begins."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, int({hour}))")


def hourly_means(valid: DataFrame, key: str, *measures: str) -> DataFrame:
    """Per key and clock hour: the plain mean of each measure."""
    return valid.groupBy(key, hour_number()).agg(*(F.avg(m).alias(m) for m in measures))


def _until_next(hourly: DataFrame, key: str) -> DataFrame:
    """With next: the key's next hour that has values, null after its last."""
    return hourly.withColumn("next", F.lead("hour").over(Window.partitionBy(key).orderBy("hour")))


def fill_gaps(hourly: DataFrame, key: str, measures: tuple[str, ...], max_gap: int = 6) -> DataFrame:
    """`hourly` and, in gaps of up to `max_gap` hours, rows on the straight line between both sides; filled tells them apart.

    Each row before a gap gives the rows within it, so nothing is joined and filled values never fill others.
    """
    order = Window.partitionBy(key).orderBy("hour")
    ends = _until_next(hourly, key).select("*", *(F.lead(m).over(order).alias(f"{m}_next") for m in measures))
    missing = F.col("next") - F.col("hour") - 1
    steps = ends.select("*", F.explode(F.sequence(F.lit(0), F.when(missing <= max_gap, missing).otherwise(0).cast("int"))).alias("step"))
    share = F.col("step") / (F.col("next") - F.col("hour"))
    return steps.select(
        key, (F.col("hour") + F.col("step")).alias("hour"),
        *(F.when(F.col("step") == 0, F.col(m)).otherwise(F.col(m) + (F.col(f"{m}_next") - F.col(m)) * share).alias(m) for m in measures),
        (F.col("step") > 0).alias("filled"))


def carry_forward(hourly: DataFrame, key: str, max_age: int) -> DataFrame:
    """`hourly`, with each row repeated for the hours after it until the next row, at most `max_age` of them."""
    kept = F.least(F.coalesce(F.col("next") - F.col("hour") - 1, F.lit(max_age)), F.lit(max_age)).cast("int")
    return _until_next(hourly, key).withColumn("hour", F.explode(F.sequence(F.col("hour"), F.col("hour") + kept))).drop("next")


def cleanest_stretches(hourly: DataFrame, key: str, hours: int = 4) -> DataFrame:
    """Per key and day: the consecutive hours with the lowest mean carbon_direct, the earliest of equal ones, and the day's mean.

    A stretch lies within one UTC day and each of its hours has a value; days without one give no row.
    """
    day = Window.partitionBy(key, "day")
    ahead = day.orderBy("start_hour").rangeBetween(0, hours - 1)
    means = hourly.select(key, F.expr("date_add(DATE '1970-01-01', int(hour div 24))").alias("day"),
                          (F.col("hour") % 24).cast("int").alias("start_hour"), "carbon_direct")
    stretches = means.select("*", F.avg("carbon_direct").over(ahead).alias("carbon_mean"), F.count("*").over(ahead).alias("n"),
                             F.avg("carbon_direct").over(day).alias("day_mean")).where(F.col("n") == hours)
    lowest = stretches.withColumn("least", F.min("carbon_mean").over(day)).where(F.col("carbon_mean") - F.col("least") < TIE)
    return lowest.groupBy(key, "day").agg(
        F.min("start_hour").alias("start_hour"), F.min_by("carbon_mean", "start_hour").alias("carbon_mean"), F.first("day_mean").alias("day_mean"))


def forecast(hourly: DataFrame, key: str, measure: str, start: int, days: int, near: int = 30) -> DataFrame:
    """Per key and hour from `start` on, for `days` days (300 at most): the measure to expect, never below 0.

    That is the mean at the same hour of the day over all earlier years' days within `near` days of the same
    season; without such, the mean at that hour of the day, or else of all hours.  Only hours before `start` count.
    What is known of a key is reduced to one row for each day of the year and hour of the day first.
    """
    if days > 300:
        raise ValueError("a forecast covers 300 days at most")
    past = hourly.where(F.col("hour") < start)
    day_of_year = lambda hour: F.dayofyear(F.expr(f"date_add(DATE '1970-01-01', int({hour} div 24))"))
    known = past.groupBy(key, (F.col("hour") % 24).alias("clock"), (
        F.pmod(day_of_year("hour") - day_of_year(f"{start}L") + near, F.lit(366)) - near).alias("day")).agg(
        F.sum(measure).alias("total"), F.count(measure).alias("n"))
    wanted = past.select(key).distinct().withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + 24 * days - 1)))).select(
        key, "hour", (F.col("hour") % 24).alias("clock"), F.expr(f"int(hour div 24 - {start}L div 24)").alias("day"))
    clock = Window.partitionBy(key, "clock")
    mean = lambda rows: F.try_divide(F.sum("total").over(rows), F.sum("n").over(rows))
    expected = F.coalesce(mean(clock.orderBy("day").rangeBetween(-near, near)), mean(clock), mean(Window.partitionBy(key)))
    return known.unionByName(wanted, allowMissingColumns=True).select(
        key, "hour", F.greatest(expected, F.lit(0.0)).alias(f"{measure}_forecast")).where("hour IS NOT NULL")
