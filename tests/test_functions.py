"""Column functions on small rows built here, odd values included."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from gridstats.functions import (
    country_code,
    country_or_unknown,
    csv_field,
    csv_fields,
    fixed6,
    month_key,
    month_key_or_raw,
    month_start,
    month_start_ns,
    naive_fields,
    parse_bool,
    parse_double,
    parse_timestamp,
    shortest_decimal,
    strip_bom,
    strip_cr,
    utc_instant,
    year_start_ns,
)
from gridstats.functions.formats import plain_decimal


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_csv_fields_quotes_and_empties(spark):
    lines = ["a,b,,c", "", 'x,"q, r",""', '"a""b",c,', ",", ",a", "a,", '"Nordby, coast",IT']
    got = one_col(spark, lines, csv_fields)
    assert got == [
        ["a", "b", "", "c"], [""], ["x", "q, r", ""], ['a"b', "c", ""], ["", ""], ["", "a"], ["a", ""],
        ["Nordby, coast", "IT"],
    ]


def test_naive_fields_keep_quotes(spark):
    assert one_col(spark, ['a,"b,c"', ""], naive_fields) == [["a", '"b', 'c"'], [""]]


def test_strip_cr_and_bom(spark):
    assert one_col(spark, ["a\r", "a\r\r", "a", "", None], strip_cr) == ["a", "a\r", "a", "", None]
    assert one_col(spark, ["\ufeffDatetime", "Date\ufeff", ""], strip_bom) == ["Datetime", "Date\ufeff", ""]


def test_parse_timestamp_is_strict(spark):
    texts = ["2021-03-28 02:00:00", "2021-02-30 00:00:00", "2021-01-01T00:00:00", "2021-01-01",
             " 2021-01-01 00:00:00", "2021-12-31 24:00:00", "not-a-date", "", None, "2024-02-29 23:59:59"]
    got = one_col(spark, texts, parse_timestamp)
    assert got == [dt.datetime(2021, 3, 28, 2), None, None, None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_parse_double(spark):
    texts = [" 1.5 ", "1e400", "-inf", "inf", "NaN", "n/a", "", "5.", ".5", "+2E3", "-0.25", "1,5", None, "12"]
    got = one_col(spark, texts, parse_double)
    assert got == [1.5, None, None, None, None, None, None, 5.0, None, 2000.0, -0.25, None, None, 12.0]


def test_parse_bool(spark):
    assert one_col(spark, ["true", "FALSE", "True", "yes", "", None], parse_bool) == [True, False, True, None, None, None]


def test_country_code(spark):
    paths = ["/d/IT_2021_1.csv", "/d/it_2021_1.csv", "/d/misc_export.csv", "/d/IT_x.parquet", "/d/IT_x.csv.tmp",
             "/d/SE_.csv", "/x/IT_y/misc.csv", "IT_a.csv", "/d/ITA_1.csv"]
    assert one_col(spark, paths, country_code) == ["IT", "", "", "IT", "", "SE", "", "IT", ""]
    assert one_col(spark, paths[:3], country_or_unknown) == ["IT", "unknown", "unknown"]


def test_fixed6_rounds_half_even_on_exact_value(spark):
    values = [0.0078125, 2.5, 1e7, 123456789.125, -2.5, 0.30000000000000004, 2.0000005, 1e-7]
    got = one_col(spark, values, fixed6, "double")
    assert got == [f"{v:.6f}" for v in values]


def test_csv_field_quotes_only_when_needed(spark):
    got = one_col(spark, ["IT", "a,b", 'say "x"', "line\nbreak", "", None], csv_field)
    assert got == ["IT", '"a,b"', '"say ""x"""', '"line\nbreak"', "", ""]


def test_month_keys(spark):
    texts = ["2021-03-28 02:00:00", "not-a-date", "", "2021-01-01T00:00:00"]
    assert one_col(spark, texts, month_key_or_raw) == ["2021_03", "not-a-date", "", "2021-01-01T00:00:00"]
    periods = ["2022_12", "2022_13", "junk", None, "2022_1"]
    assert one_col(spark, periods, month_start) == [dt.date(2022, 12, 1)] + [dt.date(1970, 1, 1)] * 4


def test_point_times(spark):
    assert one_col(spark, [2021], lambda c: year_start_ns(c, -1), "int") == [1577836800 * 10**9]
    assert one_col(spark, [2021], year_start_ns, "int") == [1609459200 * 10**9]
    assert one_col(spark, ["2021_02", "junk"], month_start_ns) == [1612137600 * 10**9, 0]


def test_keys_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        ts = dt.datetime(2021, 3, 28, 2, 30)
        df = spark.createDataFrame([(ts,)], "x timestamp_ntz")
        r = df.select(month_key("x"), utc_instant("x").cast("long")).first()
        assert r[0] == "2021_03"
        assert r[1] == int(dt.datetime(2021, 3, 28, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("v", [1e7, 8.41e21, 1.5e-5, 0.1 + 0.2, -2.5, 100.0, 1e-7, 5e-324, 1.7976931348623157e308, 123.456])
def test_plain_decimal_round_trips_and_is_shortest(v):
    text = plain_decimal(v)
    assert "e" not in text.lower() and "." in text
    assert float(text) == v
    digits = text.lstrip("-").replace(".", "").strip("0")
    assert len(digits) <= len(repr(v).split("e")[0].replace("-", "").replace(".", "").strip("0"))


def test_shortest_decimal_column(spark):
    got = one_col(spark, [8.41e21, float("nan"), None, 0.1], shortest_decimal, "double")
    assert got == ["8410000000000000000000.0", None, None, "0.1"]
