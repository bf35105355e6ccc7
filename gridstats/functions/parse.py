"""Strict parsing of reading text into typed values; failures become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly "yyyy-MM-dd HH:mm:ss".
_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Optional sign, digits, optional fraction, optional exponent.
_NUMBER_SHAPE = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as a wall-clock time without time zone.

    Anything else (bare dates, 'T' separators, padding, impossible calendar
    times) is NULL.  No zone is applied, so hours that a local daylight
    saving change skips are still valid.
    """
    text = _col(text)
    return F.when(text.rlike(_TS_SHAPE), text.try_cast("timestamp_ntz"))


def is_finite(x: Column | str) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = _col(x)
    # Spark orders NaN above +Infinity, so this also rejects NaN and NULL.
    return F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))


def finite(x: Column | str) -> Column:
    """The value when it is finite, otherwise NULL."""
    x = _col(x)
    return F.when(is_finite(x), x)


def parse_double(text: Column | str) -> Column:
    """Read decimal text, spaces around allowed, as a finite double.

    'n/a', 'NaN', 'inf', '-inf', overflowing values such as '1e400', and
    empty text are all NULL rather than errors.
    """
    t = F.trim(_col(text))
    return finite(F.when(t.rlike(_NUMBER_SHAPE), t.try_cast("double")))


def parse_bool(text: Column | str) -> Column:
    """'true' or 'false' in any case; anything else is NULL."""
    t = F.lower(_col(text))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
