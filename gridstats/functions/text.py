"""Line and field handling for raw CSV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One CSV field after its comma: either a double-quoted run (where "" stands
# for a quote) or anything up to the next comma.  Lines get a leading comma,
# so every field, the first included, follows one and no match is empty.
# The quantifiers never give back what they took: fields of any length need no
# stack, and a quoted run without its closing quote ends at the next comma.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """Drop one trailing carriage return."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def strip_bom(c: Column | str) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    c = _col(c)
    return F.when(c.startswith(BOM), F.substring(c, F.lit(2), F.length(c))).otherwise(c)


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def csv_fields(line: Column | str) -> Column:
    """Split one CSV line into its fields.

    Double quotes group text that may hold commas; a doubled quote inside
    them stands for one quote.  Quotes are removed from the result.  Empty
    fields are empty strings, and an empty line is one empty field.
    """
    line = _col(line)
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def naive_fields(line: Column | str) -> Column:
    """Cut a line at every comma, treating quotes as ordinary characters."""
    return F.split(_col(line), ",", -1)
