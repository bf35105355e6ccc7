"""The CSV landing folder, read from its physical lines.

Input is a DataFrame of lines (file_path, line_no, line) with line_no
counted from 1 in each file; `gridstats.sources.text.read_text_lines` builds
one from files on any Hadoop file system.  Header handling needs one fact
per file, taken from its first line: the per-file table is small and is
broadcast after a row-count check, so the lines themselves never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstats.functions import (
    country_or_unknown,
    csv_fields,
    parse_bool,
    parse_double,
    parse_timestamp,
    strip_bom,
    strip_cr,
)
from gridstats.operators.joins import broadcast_if_small
from gridstats.session import materialise
from gridstats.schema import HEADER_LINE, MEASURES, SHORT_NAMES, SOURCE_HEADERS
from gridstats.sources import DEFAULT_CSV_FOLDER
from gridstats.sources.landing import directly_in, is_result_file

TEXT = "text"


def csv_files_in(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Lines of files directly in the folder whose name ends in .csv."""
    return lines.where(directly_in("file_path", folder) & F.col("file_path").endswith(".csv"))


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: its header (first line without CR and BOM) and whether it is the expected one."""
    header = strip_bom(strip_cr(F.col("line")))
    return lines.where(F.col("line_no") == 1).select(
        "file_path", header.alias("header"), (header == HEADER_LINE).alias("header_ok")
    )


def unexpected_headers(lines: DataFrame) -> DataFrame:
    """The headers of files that don't begin with the expected one: few, so they are found once and kept."""
    return broadcast_if_small(materialise(file_headers(lines).where(~F.col("header_ok")).select("file_path", "header")))


def _with_own_header(lines: DataFrame) -> DataFrame:
    """Attach each line's own file header.

    Files with the expected header need no lookup; only the few files with
    another header are joined in, broadcast when small enough.
    """
    joined = lines.join(unexpected_headers(lines).withColumnRenamed("header", "_own_header"), "file_path", "left")
    return joined.withColumn("_own_header", F.coalesce("_own_header", F.lit(HEADER_LINE)))


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line except each file's first and those equal to it.

    A line is compared after dropping one trailing CR; the header is the
    file's first line without its CR and byte-order mark.  Each file is
    compared only with its own header, and kept lines are unchanged.
    """
    df = _with_own_header(lines)
    return df.where((F.col("line_no") != 1) & (strip_cr(F.col("line")) != F.col("_own_header"))).select(
        "file_path", "line_no", "line"
    )


def scan_text_rows(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Positional rows: CSV fields of each line that is neither blank nor its file's header."""
    df = _with_own_header(csv_files_in(lines, folder)).withColumn(TEXT, strip_cr(F.col("line")))
    df = df.where((F.col("line_no") != 1) & (F.col(TEXT) != "") & (F.col(TEXT) != F.col("_own_header")))
    return df.select("file_path", "line_no", csv_fields(F.col(TEXT)).alias("fields"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose first line is the expected header; the rest are skipped."""
    return lines.join(unexpected_headers(lines), "file_path", "left_anti")


def line_kind(line_no: Column, text: Column) -> Column:
    """'header', 'blank' or 'data' for a line of an accepted file."""
    return (
        F.when((line_no == 1) | (text == HEADER_LINE), F.lit("header"))
        .when(text == "", F.lit("blank"))
        .otherwise(F.lit("data"))
    )


def data_lines(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Data lines of accepted CSV files in the folder, with CR-free text."""
    df = accepted_lines(csv_files_in(lines, folder)).withColumn(TEXT, strip_cr(F.col("line")))
    return df.where(line_kind(F.col("line_no"), F.col(TEXT)) == "data")


def field_texts(fields: Column) -> list[Column]:
    """The 11 source fields as text: missing or empty fields are NULL, others untrimmed."""
    return [F.nullif(F.get(fields, i), F.lit("")).alias(n) for i, n in enumerate(SHORT_NAMES)]


def scan_csv(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER, keep_line: bool = False) -> DataFrame:
    """The 11 source fields as text for each data line of an accepted file.

    With keep_line, the stored line is carried along for quarantine output.
    """
    df = data_lines(lines, folder).withColumn("_fields", csv_fields(F.col(TEXT)))
    return df.select(
        "file_path",
        "line_no",
        country_or_unknown("file_path").alias("country"),
        *field_texts(F.col("_fields")),
        *(["line"] if keep_line else []),
    )


def typed_fields(df: DataFrame) -> list[Column]:
    """Typed source columns from the text columns of scan_csv."""
    out = []
    for n in SHORT_NAMES:
        c = F.col(n)
        if n == "ts":
            out.append(parse_timestamp(c).alias(n))
        elif n in MEASURES:
            out.append(parse_double(c).alias(n))
        elif n == "data_estimated":
            out.append(parse_bool(c).alias(n))
        else:
            out.append(c)
    return out


def parsed_csv(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER, keep_line: bool = False) -> DataFrame:
    """Every data line of accepted non-result files, typed; bad times stay as NULL ts."""
    text = scan_csv(lines, folder, keep_line).where(~is_result_file("file_path"))
    return text.select(
        "file_path",
        "line_no",
        "country",
        F.year(parse_timestamp(F.col("ts"))).alias("year"),
        *typed_fields(text),
        *(["line"] if keep_line else []),
    )


def csv_readings(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Typed readings of the CSV folder: data lines whose time is valid.

    Invalid measures are NULL, not dropped; the reports filter on them.
    """
    return parsed_csv(lines, folder).where(F.col("ts").isNotNull())


def recovered_rows(lines: DataFrame, folder: str = DEFAULT_CSV_FOLDER) -> DataFrame:
    """Lines that `parsed_csv` skips or gives no time, read after all: typed, with repair and the stored line.

    repair 'columns': the file's header holds the source names, each once, in another order; fields are then taken
    by name.  repair 'time': the time has a T between date and clock.  Lines whose time stays unreadable have a null
    ts; lines that need no repair are left out.
    """
    files = csv_files_in(lines, folder).where(~is_result_file("file_path"))
    names = F.array(*map(F.lit, SOURCE_HEADERS))
    fields = csv_fields("header")
    places = unexpected_headers(lines).select("file_path", F.when(
        F.size(fields) == len(SOURCE_HEADERS), F.transform(names, lambda name: F.array_position(fields, name).cast("int"))).alias("places"))
    own = files.join(places.withColumn("other", F.lit(True)), "file_path", "left").where(
        F.col("other").isNull() | F.forall("places", lambda place: place > 0))
    data = own.withColumn(TEXT, strip_cr(F.col("line"))).where(line_kind(F.col("line_no"), F.col(TEXT)) == "data")
    found = csv_fields(TEXT)
    ordered = F.when(F.col("places").isNull(), found).otherwise(F.transform("places", lambda place: F.get(found, place - 1)))
    text = data.withColumn("_fields", ordered).select("file_path", "line_no", "line", "places", *field_texts(F.col("_fields")))
    late = F.col("ts").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z")
    repair = F.concat_ws(",", F.when(F.col("places").isNotNull(), "columns"), F.when(late, "time"))
    text = text.withColumns({"repair": repair, "ts": F.when(late, F.translate("ts", "T", " ")).otherwise(F.col("ts"))})
    typed = text.select("file_path", "line_no", "line", "repair", country_or_unknown("file_path").alias("country"), *typed_fields(text))
    return typed.withColumn("year", F.year("ts")).where((F.col("repair") != "") | F.col("ts").isNull())


def csv_readings_from_folder(spark, folder: str) -> DataFrame:
    """Typed readings of a CSV landing folder on any Hadoop file system."""
    from gridstats.sinks.fs import qualified
    from gridstats.sources.text import read_text_lines

    return csv_readings(read_text_lines(spark, folder), qualified(spark, folder))
