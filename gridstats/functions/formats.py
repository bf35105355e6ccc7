"""Text formatting for report files and time-series line protocol."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed6(x: Column | str) -> Column:
    """Exactly six decimals, rounded half-even from the exact binary value.

    No thousands separator and no exponent: 0.0078125 gives '0.007812'.
    Large values are written in two parts, as the formatter keeps only about
    17 digits: the whole part, and the fraction, which may round up to one.
    """
    x = _col(x)
    plain = lambda v: F.call_function("format_number", v, F.lit("0.000000"))
    whole = F.floor(F.abs(x))
    fraction = plain(F.abs(x) - whole.cast("double"))
    parts = F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")),
                     (whole + F.substring(fraction, 1, 1).cast("long")).cast("string"), F.substring(fraction, 2, 7))
    return F.when(F.abs(x).between(1e6, 9e18), parts).otherwise(plain(x))


def csv_field(x: Column | str) -> Column:
    """Text as a CSV field, quoted only when it holds a comma, quote, CR or LF."""
    x = _col(x)
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(x, F.lit("")))


def csv_line(*fields: Column) -> Column:
    """Join already formatted fields with commas; a NULL field is written empty."""
    return F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields])


def _make_plain_decimal():
    # Defined in a closure so that Python workers receive the function by
    # value and need no installed copy of this package.
    def plain_decimal(v: float) -> str | None:
        """Shortest round-trip decimal text of v, in plain notation with a fraction."""
        if v != v or v in (float("inf"), float("-inf")):
            return None
        r = repr(float(v))
        if "e" in r:
            mant, exp = r.split("e")
            neg = mant.startswith("-")
            whole, _, frac = mant.lstrip("-").partition(".")
            digits = (whole + frac).rstrip("0") or "0"
            point = len(whole) + int(exp)
            if point <= 0:
                body = "0." + "0" * (-point) + digits
            elif point >= len(digits):
                body = digits + "0" * (point - len(digits)) + ".0"
            else:
                body = digits[:point] + "." + digits[point:]
            r = ("-" if neg else "") + body
        elif "." not in r:
            r += ".0"
        return r

    return plain_decimal


plain_decimal = _make_plain_decimal()


def _shortest_decimal_udf():
    # Built in a closure so the function ships to Python workers by value.
    fmt = plain_decimal

    def format_series(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None or v != v else fmt(v))

    return F.pandas_udf(format_series, T.StringType())


_shortest_decimal = None


def shortest_decimal(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, plain notation.

    The JVM's own double-to-text conversion is not always shortest, so this
    one helper runs in Python over Arrow batches.  NaN, infinities and NULL
    give NULL.
    """
    global _shortest_decimal
    if _shortest_decimal is None:
        _shortest_decimal = _shortest_decimal_udf()
    return _shortest_decimal(_col(x))
