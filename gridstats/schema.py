"""Column layout of the hourly readings, in all the spellings it arrives in."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 11 source headers of an hourly readings CSV file, in file order.
# "₂" is U+2082 (subscript two).
SOURCE_HEADERS = (
    "Datetime (UTC)",
    "Country",
    "Zone name",
    "Zone id",
    "Carbon intensity gCO₂eq/kWh (direct)",
    "Carbon intensity gCO₂eq/kWh (Life cycle)",
    "Carbon-free energy percentage (CFE%)",
    "Renewable energy percentage (RE%)",
    "Data source",
    "Data estimated",
    "Data estimation method",
)

# The exact header line of an accepted CSV file.
HEADER_LINE = ",".join(SOURCE_HEADERS)

# Our short name for each source column, in the same order.
SHORT_NAMES = (
    "ts",
    "country_name",
    "zone_name",
    "zone_id",
    "carbon_direct",
    "carbon_lca",
    "cfe_pct",
    "re_pct",
    "data_source",
    "data_estimated",
    "estimation_method",
)

MEASURES = ("carbon_direct", "carbon_lca", "cfe_pct", "re_pct")

SHORT_TYPES = {
    "ts": T.TimestampNTZType(),
    "country_name": T.StringType(),
    "zone_name": T.StringType(),
    "zone_id": T.StringType(),
    "carbon_direct": T.DoubleType(),
    "carbon_lca": T.DoubleType(),
    "cfe_pct": T.DoubleType(),
    "re_pct": T.DoubleType(),
    "data_source": T.StringType(),
    "data_estimated": T.BooleanType(),
    "estimation_method": T.StringType(),
}


def sanitize(name: str) -> str:
    """Parquet-safe spelling of a header: every character outside [A-Za-z0-9_] becomes '_'."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


# Lower-cased sanitised names, as the Parquet landing folder stores them.
PARQUET_NAMES = tuple(sanitize(h).lower() for h in SOURCE_HEADERS)

# Typed readings with their file of origin and file country.
READINGS_COLUMNS = ("file_path", "country") + SHORT_NAMES

READINGS_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("country", T.StringType())]
    + [T.StructField(n, SHORT_TYPES[n]) for n in SHORT_NAMES]
)

# The Parquet landing layout: file path plus the sanitised source columns.
PARQUET_LANDING_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType())]
    + [T.StructField(p, SHORT_TYPES[s]) for p, s in zip(PARQUET_NAMES, SHORT_NAMES)]
)

# One physical line of a CSV landing file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _spellings() -> dict[str, str]:
    out: dict[str, str] = {}
    for header, short in zip(SOURCE_HEADERS, SHORT_NAMES):
        for spelling in (header, sanitize(header), short):
            out[spelling.lower()] = short
    return out


_RENAMES = _spellings()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename any known spelling of the 11 source columns to the short names.

    Accepts the CSV headers, their sanitised Parquet spellings in any case,
    and the short names themselves.  Unknown columns are left alone, and
    absent ones are simply not renamed.
    """
    mapping = {}
    for c in df.columns:
        short = _RENAMES.get(c.lower())
        if short is not None and short != c:
            mapping[c] = short
    return df.withColumnsRenamed(mapping) if mapping else df
