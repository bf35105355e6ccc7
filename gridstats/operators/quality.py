"""Delivery-quality checks over the landing folders.

Each check is a grouped aggregate with map-side combining, so a file, zone
or reading that holds a large share of the rows is summed per executor
before any shuffle.  Distinct counts are two aggregation steps (dedupe on
the wider key, then count) instead of collecting values per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions import epoch_micros, file_name, parse_double, parse_timestamp, strip_bom, strip_cr
from gridstats.functions.text import csv_fields
from gridstats.operators.filters import filter_yearly_by_id
from gridstats.schema import HEADER_LINE
from gridstats.sources import DEFAULT_CSV_FOLDER
from gridstats.sources.csv import accepted_lines, csv_files_in, line_kind
from gridstats.sources.landing import is_result_file

# Data-line defects, in the order a line is reported by its first one.
DEFECTS = ("time", "zone_id", "carbon", "cfe")


def _with_defects(df: DataFrame) -> DataFrame:
    """Add the line kind and one flag per defect, parsing each line's fields once."""
    text = strip_cr(F.col("line"))
    parsed = df.select("*", text.alias("_t")).select("*", csv_fields(F.col("_t")).alias("_f"))
    f = F.col("_f")
    ts, zone, carbon, cfe = (F.nullif(F.get(f, i), F.lit("")) for i in (0, 3, 4, 6))
    return parsed.select(
        *df.columns,
        line_kind(F.col("line_no"), F.col("_t")).alias("kind"),
        ((F.col("line_no") == 1) & (strip_bom(F.col("_t")) == HEADER_LINE)).alias("first_ok"),
        parse_timestamp(ts).isNull().alias("bad_time"),
        zone.isNull().alias("no_zone"),
        parse_double(carbon).isNull().alias("bad_carbon"),
        parse_double(cfe).isNull().alias("bad_cfe"),
    )


def reading_quality_report(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Per CSV file: its status, line counts by kind and data-line defect counts.

    status is 'result' for earlier report files, 'wrong_header' when the
    first line is not the expected header, else 'accepted'.  The per-file
    status comes from the first line inside the same aggregate, so no join
    is needed.  Counts by kind and defect are 0 unless the file is accepted.
    """
    flagged = _with_defects(csv_files_in(lines, folder))
    is_data = F.col("kind") == "data"
    valid = is_data & ~(F.col("bad_time") | F.col("no_zone") | F.col("bad_carbon") | F.col("bad_cfe"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    agg = flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max("first_ok").alias("_ok"),
        n(F.col("kind") == "header").alias("header_lines"),
        n(F.col("kind") == "blank").alias("blank_lines"),
        n(is_data).alias("data_lines"),
        *[n(is_data & F.col(c)).alias(c) for c in ("bad_time", "no_zone", "bad_carbon", "bad_cfe")],
        n(valid).alias("valid"),
    )
    status = (
        F.when(is_result_file("file_path"), F.lit("result"))
        .when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("wrong_header"))
        .otherwise(F.lit("accepted"))
    )
    counted = ("header_lines", "blank_lines", "data_lines", "bad_time", "no_zone", "bad_carbon", "bad_cfe", "valid")
    return agg.select(
        "file_path",
        status.alias("status"),
        "line_count",
        *[F.when(status == "accepted", F.col(c)).otherwise(F.lit(0).cast("long")).alias(c) for c in counted],
    )


def quarantine_bad_lines(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Data lines of accepted files that the yearly report cannot use, with the first failing test."""
    df = accepted_lines(csv_files_in(lines, folder).where(~is_result_file("file_path")))
    d = _with_defects(df).where(F.col("kind") == "data")
    reason = (F.when(F.col("bad_time"), "time").when(F.col("no_zone"), "zone_id")
              .when(F.col("bad_carbon"), "carbon").when(F.col("bad_cfe"), "cfe"))
    return d.select("file_path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_readings(landing: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL, NaN equals NaN), with their size.

    Nearly all rows are unique, and grouping them would keep them all in memory.  So hashes are
    counted first, and only rows whose hash occurs again are grouped.
    """
    cols = landing.columns
    row_hash = F.xxhash64(*cols)
    again = (landing.select(row_hash.alias("again")).groupBy("again").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > 1).select("again"))
    candidates = landing.join(again, row_hash == F.col("again"), "left_semi")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Zone and time pairs whose valid rows carry more than one distinct measure pair."""
    valid = filter_yearly_by_id(readings)
    pairs = valid.groupBy("zone_id", "ts", "carbon_direct", "cfe_pct").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy("zone_id", "ts").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("carbon_direct").alias("carbon_min"),
        F.max("carbon_direct").alias("carbon_max"),
        F.min("cfe_pct").alias("cfe_min"),
        F.max("cfe_pct").alias("cfe_max"),
    )
    return out.where(F.col("distinct_values") > 1)


def zone_hour_coverage(readings: DataFrame) -> DataFrame:
    """Per zone and year: distinct clock hours with a valid reading, against the hours of the year."""
    valid = filter_yearly_by_id(readings)
    hours = valid.select("zone_id", F.year("ts").alias("year"), F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).distinct()
    out = hours.groupBy("zone_id", "year").agg(F.count(F.lit(1)).alias("hours_covered"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    in_year = F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
    return out.select(
        "zone_id", "year", "hours_covered", in_year.alias("hours_in_year"),
        (F.col("hours_covered") / in_year).alias("coverage"),
    )


def backfilled_readings(landing: DataFrame, time_col: str = "datetime__utc_") -> DataFrame:
    """Per file named XX_YYYY_...: rows, rows without time, and rows of an earlier or later year."""
    name = file_name("file_path")
    named = landing.where(name.rlike(r"^[A-Za-z]{2}_[0-9]{4}_"))
    file_year = F.substring(name, 4, 4).cast("int")
    y = F.year(time_col)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return named.groupBy("file_path").agg(
        F.first(file_year).alias("file_year"),
        F.count(F.lit(1)).alias("row_count"),
        n(F.col(time_col).isNull()).alias("no_time"),
        n(y < file_year).alias("earlier"),
        n(y > file_year).alias("later"),
    )


def file_arrival_lag(landing: DataFrame, listing: DataFrame, time_col: str = "datetime__utc_") -> DataFrame:
    """Per data file with a reading time: first and last time, arrival time, and the lag in days.

    Readings are reduced to one row per file before joining the listing,
    so only per-file rows meet in the join.
    """
    spans = landing.where(F.col(time_col).isNotNull()).groupBy("file_path").agg(
        F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")
    )
    joined = spans.join(listing.select("file_path", "modified_at"), "file_path")
    lag_s = (F.unix_micros("modified_at") - epoch_micros(F.col("last_ts"))).cast("double") / 1e6
    return joined.select("file_path", "first_ts", "last_ts", "modified_at", (lag_s / 86400.0).alias("lag_days"))


def zone_id_variants(readings: DataFrame) -> DataFrame:
    """Zone ids that differ only by case or surrounding spaces, with each spelling's row count.

    Rows are first counted per exact zone id (a partial aggregate, one row
    per id); the spellings of one normalised id are then compared within
    that small table.
    """
    from pyspark.sql import Window

    per_id = readings.where(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(F.count(F.lit(1)).alias("row_count"))
    keyed = per_id.withColumn("zone_key", F.upper(F.trim(F.col("zone_id"))))
    w = Window.partitionBy("zone_key")
    counted = keyed.withColumn("spellings", F.count(F.lit(1)).over(w).cast("int"))
    return counted.where(F.col("spellings") > 1).select("zone_key", "zone_id", "row_count", "spellings")


def estimated_share(readings: DataFrame) -> DataFrame:
    """Per zone id and year of valid readings: how many were estimated, and with how many methods."""
    valid = filter_yearly_by_id(readings).select(
        "zone_id", F.year("ts").alias("year"), F.coalesce(F.col("data_estimated"), F.lit(False)).alias("est"),
        "estimation_method",
    )
    per_method = valid.groupBy("zone_id", "year", "est", "estimation_method").agg(F.count(F.lit(1)).alias("n"))
    out = per_method.groupBy("zone_id", "year").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("est"), F.col("n")).otherwise(0)).alias("estimated_rows"),
        F.count(F.when(F.col("est") & F.col("estimation_method").isNotNull(), F.lit(1))).cast("int").alias("methods"),
    )
    return out.select("zone_id", "year", "row_count", "estimated_rows",
                      (F.col("estimated_rows") / F.col("row_count")).alias("estimated_share"), "methods")
