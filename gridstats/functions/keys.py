"""Grouping keys and point times derived from reading times and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstats.functions.parse import parse_timestamp
from gridstats.functions.text import file_name

NANOS_PER_DAY = 86_400_000_000_000

# A data file named XX_<anything>.csv or XX_<anything>.parquet, XX upper case.
_COUNTRY_FILE = r"^([A-Z]{2})_.*\.(?:csv|parquet)\z"
_PERIOD_SHAPE = r"^[0-9]{4}_(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(path: Column | str) -> Column:
    """Two-letter country prefix of the file name, or '' when there is none."""
    return F.regexp_extract(file_name(path), _COUNTRY_FILE, 1)


def country_or_unknown(path: Column | str) -> Column:
    """Country prefix of the file name, or 'unknown'."""
    return F.coalesce(F.nullif(country_code(path), F.lit("")), F.lit("unknown"))


def year_key(ts: Column | str) -> Column:
    """Calendar year of a timestamp, as int."""
    return F.year(_col(ts))


def month_key(ts: Column | str) -> Column:
    """The yyyy_MM period of a timestamp; text order is chronological."""
    return F.date_format(_col(ts), "yyyy_MM")


def year_prefix(text: Column | str) -> Column:
    """First four characters of raw time text, unparsed."""
    return F.substring(_col(text), 1, 4)


def month_key_or_raw(text: Column | str) -> Column:
    """yyyy_MM of the time text when it parses, otherwise the text itself."""
    text = _col(text)
    return F.coalesce(month_key(parse_timestamp(text)), text)


def month_start(period: Column | str) -> Column:
    """First day of a yyyy_MM period; 1970-01-01 when the key cannot be read."""
    period = _col(period)
    day_one = F.make_date(
        F.substring(period, 1, 4).cast("int"), F.substring(period, 6, 2).cast("int"), F.lit(1)
    )
    return F.when(period.rlike(_PERIOD_SHAPE), day_one).otherwise(F.lit("1970-01-01").cast("date"))


def _date_ns(d: Column) -> Column:
    return F.unix_date(d).cast("long") * F.lit(NANOS_PER_DAY)


def year_start_ns(year: Column | str, offset: int = 0) -> Column:
    """Midnight UTC of 1 January of year + offset, in nanoseconds since the epoch."""
    y = _col(year) + F.lit(offset)
    return _date_ns(F.make_date(y, F.lit(1), F.lit(1)))


def month_start_ns(period: Column | str) -> Column:
    """Midnight UTC of the first day of a yyyy_MM period, in nanoseconds."""
    return _date_ns(month_start(period))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC.

    Built from the date and time parts, so the session time zone plays no role.
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * F.lit(1_000_000)
    sec = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return day + clock + sec


def utc_instant(ts: Column | str) -> Column:
    """A wall-clock time without zone as the UTC instant it denotes."""
    return F.timestamp_micros(epoch_micros(ts))
