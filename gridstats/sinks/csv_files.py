"""Reports as named CSV files: one file per report, or one per country.

Spark writes folders of part files; a report is published under its own
name by writing to a unique temporary folder beside the target and
renaming the single part file over the old report.  Reports are
aggregates whose size is bounded by their keys, so writing each file from
one task is cheap; readings are never written this way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats.functions import csv_field, csv_line, fixed6
from gridstats.session import materialise
from gridstats.sinks import fs
from gridstats.sources.text import read_text_lines

YEARLY_HEADER = "date,zone_id,carbon_mean,carbon_min,carbon_max,cfe_mean,cfe_min,cfe_max"
MONTHLY_HEADER = "date,carbon_intensity,cfe"

_STATS = ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max")


def yearly_line(df: DataFrame) -> Column:
    """year,zone_id and the six statistics with six decimals."""
    return csv_line(F.col("year").cast("string"), csv_field(F.col("zone_id")), *[fixed6(c) for c in _STATS])


def monthly_line(df: DataFrame) -> Column:
    """period and the two means with six decimals."""
    return csv_line(csv_field(F.col("period")), fixed6("carbon_mean"), fixed6("cfe_mean"))


def _parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def _part_files(spark: SparkSession, folder: str) -> list[str]:
    return sorted(n for n in fs.list_names(spark, folder) if n.startswith("part-"))


def write_single_csv(spark: SparkSession, lines: DataFrame, path: str, header: str,
                     order: list[Column | str]) -> DataFrame:
    """Write lines (a `line` column plus the sort keys) as exactly one file at path.

    The header comes first, then the lines in `order`; lines end in LF.  An
    empty input gives a header-only file.  An existing file at path is
    replaced only after the new one is complete.  Returns the written
    file's lines as (line_no, line).
    """
    tmp = f"{_parent(path)}/_tmp-{uuid.uuid4().hex}"
    head = spark.range(1).select(F.lit(0).alias("_h"), F.lit(header).alias("line"))
    body = lines.select(F.lit(1).alias("_h"), "line", *order)
    keyed = body.unionByName(head, allowMissingColumns=True)
    (keyed.repartition(1).sortWithinPartitions("_h", *order).select("line")
        .write.mode("errorifexists").text(tmp))
    parts = _part_files(spark, tmp)
    if len(parts) != 1:
        raise OSError(f"expected one part file in {tmp}, found {len(parts)}")
    fs.replace_file(spark, f"{tmp}/{parts[0]}", path)
    fs.remove_own_folder(spark, tmp)
    return read_text_lines(spark, path).select("line_no", "line")


def write_per_country(spark: SparkSession, lines: DataFrame, folder: str, header: str,
                      order: list[Column | str], name_pattern: str = "query1_{country}.csv") -> DataFrame:
    """Write one named file per country: header, then that country's lines in `order`.

    Each country's lines go to one task, so each country gives one part
    file, which is renamed over the older file of the same name.  Returns
    all written lines as (file_name, line_no, line).
    """
    folder = folder.rstrip("/")
    tmp = f"{folder}/_tmp-{uuid.uuid4().hex}"
    lines = materialise(lines)    # read twice below, for the countries and for their lines
    countries = lines.select("country").distinct()
    head = countries.select("country", F.lit(0).alias("_h"), F.lit(header).alias("line"))
    body = lines.select("country", F.lit(1).alias("_h"), "line", *order)
    keyed = body.unionByName(head, allowMissingColumns=True)
    (keyed.repartition("country").sortWithinPartitions("country", "_h", *order)
        .select("country", "line").write.partitionBy("country").mode("errorifexists").text(tmp))
    names = []
    for entry in fs.list_names(spark, tmp):
        if not entry.startswith("country="):
            continue
        country = entry.split("=", 1)[1]
        parts = _part_files(spark, f"{tmp}/{entry}")
        if len(parts) != 1:
            raise OSError(f"expected one part file for {country}, found {len(parts)}")
        name = name_pattern.format(country=country)
        fs.replace_file(spark, f"{tmp}/{entry}/{parts[0]}", f"{folder}/{name}")
        names.append(name)
    fs.remove_own_folder(spark, tmp)
    if not names:
        return spark.createDataFrame([], "file_name string, line_no bigint, line string")
    paths = [f"{folder}/{n}" for n in names]
    return read_text_lines(spark, paths).select(
        F.substring_index("file_path", "/", -1).alias("file_name"), "line_no", "line"
    )
