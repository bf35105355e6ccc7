"""Row filters: which readings each statistic can use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns that must be present for each use of a reading.
YEARLY_BY_ID = ("ts", "zone_id", "carbon_direct", "cfe_pct")
YEARLY_BY_NAME = ("ts", "zone_name", "carbon_direct", "cfe_pct")
MONTHLY = ("ts", "carbon_direct", "cfe_pct")
MONTHLY_STRICT = ("ts", "carbon_direct", "cfe_pct", "carbon_lca", "re_pct")

# Positions (0-based) in a raw field array of time, zone id, direct carbon and CFE.
RAW_YEARLY_POSITIONS = (0, 3, 4, 6)


def require(df: DataFrame, columns) -> DataFrame:
    """Rows where every listed column is non-null."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def filter_yearly_by_id(df: DataFrame) -> DataFrame:
    return require(df, YEARLY_BY_ID)


def filter_yearly_by_name(df: DataFrame) -> DataFrame:
    return require(df, YEARLY_BY_NAME)


def filter_monthly(df: DataFrame) -> DataFrame:
    return require(df, MONTHLY)


def filter_monthly_strict(df: DataFrame) -> DataFrame:
    return require(df, MONTHLY_STRICT)


def filter_country(df: DataFrame, countries=("IT",)) -> DataFrame:
    """Rows of files whose file-name country is listed; the Country column plays no role."""
    if countries is None:
        return df
    return df.where(F.col("country").isin(list(countries)))


def filter_raw_yearly(rows: DataFrame) -> DataFrame:
    """Raw positional rows with at least 7 fields whose time, zone id, carbon and CFE are not empty.

    Text is not parsed: whitespace or 'n/a' count as present.
    """
    f = F.col("fields")
    cond = F.size(f) >= 7
    for i in RAW_YEARLY_POSITIONS:
        cond = cond & (F.get(f, i) != "")
    return rows.where(cond)


def project_measures(df: DataFrame) -> DataFrame:
    """Time, zone and the two report measures."""
    return df.select("ts", "zone_id", "carbon_direct", "cfe_pct")
