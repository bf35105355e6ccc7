"""Column expressions: parsing, keys and formatting, all built from Spark SQL functions."""

from gridstats.functions.text import (
    csv_fields,
    file_name,
    naive_fields,
    strip_bom,
    strip_cr,
)
from gridstats.functions.parse import (
    finite,
    is_finite,
    parse_bool,
    parse_double,
    parse_timestamp,
)
from gridstats.functions.keys import (
    country_code,
    country_or_unknown,
    epoch_micros,
    month_key,
    month_key_or_raw,
    month_start,
    month_start_ns,
    year_key,
    year_prefix,
    utc_instant,
    year_start_ns,
)
from gridstats.functions.formats import csv_field, csv_line, fixed6, shortest_decimal

__all__ = [
    "country_code",
    "country_or_unknown",
    "csv_field",
    "csv_fields",
    "csv_line",
    "epoch_micros",
    "file_name",
    "finite",
    "fixed6",
    "is_finite",
    "month_key",
    "month_key_or_raw",
    "month_start",
    "month_start_ns",
    "naive_fields",
    "parse_bool",
    "parse_double",
    "parse_timestamp",
    "shortest_decimal",
    "strip_bom",
    "strip_cr",
    "utc_instant",
    "year_key",
    "year_prefix",
    "year_start_ns",
]
