"""Repeated and corrected readings, told apart by when their files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions import epoch_micros, year_key
from gridstats.operators.filters import filter_yearly_by_id
from gridstats.operators.joins import broadcast_if_small
from gridstats.schema import SHORT_NAMES

DELIVERY = ("modified_at", "file_path", "line_no")


def with_arrival(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows with modified_at, when their file landed; the listing has one row per file."""
    return rows.join(broadcast_if_small(listing.select("file_path", "modified_at")), "file_path")


def latest_readings(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Per zone_id and ts, the whole usable row delivered last: by arrival, then file path, then line number.

    versions counts the rows of that zone and time; changed tells whether they disagree in either measure.
    A maximum of whole rows needs no sort of a zone's history, and each task reduces its own rows first.
    """
    others = [c for c in ("country", *SHORT_NAMES) if c not in ("zone_id", "ts")]
    pair = F.struct("carbon_direct", "cfe_pct")
    settled = with_arrival(filter_yearly_by_id(rows), listing).groupBy("zone_id", "ts").agg(
        F.max(F.struct(*DELIVERY, *others)).alias("last"), F.count(F.lit(1)).alias("versions"),
        (F.min(pair) != F.max(pair)).alias("changed"))
    return settled.select("zone_id", "ts", *(F.col(f"last.{c}") for c in (*others, "file_path", "line_no", "modified_at")), "versions", "changed")


def report_changes(readings: DataFrame, listing: DataFrame, as_of: str) -> DataFrame:
    """Per country, year and zone with readings landed after `as_of` (UTC): row counts and means before and after them.

    One pass: sums and counts of old rows are kept apart from those of all rows.
    """
    old = F.unix_micros("modified_at") <= epoch_micros(F.lit(as_of).cast("timestamp_ntz"))
    rows = with_arrival(filter_yearly_by_id(readings), listing).withColumn("old", old)
    before = lambda measure: F.avg(F.when(F.col("old"), F.col(measure)))
    return rows.groupBy("country", year_key("ts").alias("year"), "zone_id").agg(
        F.count_if("old").alias("rows_before"), F.count_if(~F.col("old")).alias("rows_added"),
        before("carbon_direct").alias("carbon_before"), F.avg("carbon_direct").alias("carbon_after"),
        before("cfe_pct").alias("cfe_before"), F.avg("cfe_pct").alias("cfe_after")).where("rows_added > 0")
