"""DuckDB building blocks for stating query results as SQL.

The tables of a dataset folder are registered as views under their names
(parquet_readings, csv_lines, landing_files, point_log).  These fragments
restate the library's reading rules in SQL so that each query's result can
be computed a second, independent way and compared in the tests.
"""

from __future__ import annotations

from gridstats.schema import HEADER_LINE

CSV_FOLDER = "/data/csv/hourly/"
PARQUET_FOLDER = "/data/parquet/hourly/"


def file_name(col: str = "file_path") -> str:
    return f"regexp_extract({col}, '[^/]*$')"


def country(col: str = "file_path") -> str:
    n = file_name(col)
    return f"CASE WHEN regexp_full_match({n}, '[A-Z]{{2}}_.*\\.(csv|parquet)') THEN substr({n}, 1, 2) ELSE 'unknown' END"


def in_folder(col: str, folder: str) -> str:
    return (f"(starts_with({col}, '{folder}') AND length({col}) > {len(folder)} "
            f"AND position('/' IN substr({col}, {len(folder) + 1})) = 0)")


def finite(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN {x} END"


SCAN_PARQUET = f"""
SELECT file_path, {country()} AS country, datetime__utc_ AS ts, country AS country_name, zone_name, zone_id,
       carbon_intensity_gco_eq_kwh__direct_ AS carbon_direct,
       carbon_intensity_gco_eq_kwh__life_cycle_ AS carbon_lca,
       carbon_free_energy_percentage__cfe__ AS cfe_pct,
       renewable_energy_percentage__re__ AS re_pct,
       data_source, data_estimated, data_estimation_method AS estimation_method
FROM parquet_readings
WHERE {in_folder('file_path', PARQUET_FOLDER)} AND suffix(file_path, '.parquet')
"""

READINGS = f"""
SELECT file_path, country, ts, country_name, zone_name, zone_id,
       {finite('carbon_direct')} AS carbon_direct, {finite('carbon_lca')} AS carbon_lca,
       {finite('cfe_pct')} AS cfe_pct, {finite('re_pct')} AS re_pct,
       data_source, data_estimated, estimation_method
FROM ({SCAN_PARQUET}) AS s
WHERE {file_name()} NOT LIKE '%result%'
"""

YEARLY_VALID = "ts IS NOT NULL AND zone_id IS NOT NULL AND carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL"
MONTHLY_VALID = "ts IS NOT NULL AND carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL"

SIX_STATS = """avg(carbon_direct) AS carbon_mean, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max,
       avg(cfe_pct) AS cfe_mean, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max"""

# Physical lines with one trailing CR dropped, and each file's header.
LINES = """
SELECT file_path, line_no, line,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
FROM csv_lines
"""
HEADERS = f"""
SELECT file_path, CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS header
FROM ({LINES}) AS l0 WHERE line_no = 1
"""
HEADER = HEADER_LINE.replace("'", "''")


def fields(t: str) -> str:
    """CSV fields of text t, quotes removed and doubled quotes made single."""
    return (f"list_transform(regexp_extract_all(',' || {t}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
            "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND suffix(f, '\"') "
            "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")


def parse_ts(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END")


def parse_num(x: str) -> str:
    v = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite({v}) THEN {v} END")


SHORT = ("ts", "country_name", "zone_name", "zone_id", "carbon_direct", "carbon_lca",
         "cfe_pct", "re_pct", "data_source", "data_estimated", "estimation_method")

# Data lines of accepted CSV files directly in the folder, as text fields.
SCAN_CSV = f"""
SELECT file_path, line_no, {country()} AS country,
       {", ".join(f"nullif(f[{i + 1}], '') AS {n}" for i, n in enumerate(SHORT))}, line
FROM (
  SELECT l.file_path, l.line_no, l.line, {fields('l.t')} AS f
  FROM ({LINES}) AS l JOIN ({HEADERS}) AS h USING (file_path)
  WHERE {in_folder('l.file_path', CSV_FOLDER)} AND suffix(l.file_path, '.csv')
    AND h.header = '{HEADER}' AND l.line_no <> 1 AND l.t <> '' AND l.t <> '{HEADER}'
) AS d
"""

# Typed data lines of accepted non-result files; ts is NULL when invalid.
PARSED_CSV = f"""
SELECT file_path, line_no, country, CAST(year(ts) AS INT) AS year, ts, country_name, zone_name, zone_id,
       carbon_direct, carbon_lca, cfe_pct, re_pct, data_source, data_estimated, estimation_method, line
FROM (
  SELECT file_path, line_no, country, {parse_ts('ts')} AS ts, country_name, zone_name, zone_id,
         {parse_num('carbon_direct')} AS carbon_direct, {parse_num('carbon_lca')} AS carbon_lca,
         {parse_num('cfe_pct')} AS cfe_pct, {parse_num('re_pct')} AS re_pct, data_source,
         CASE lower(data_estimated) WHEN 'true' THEN true WHEN 'false' THEN false END AS data_estimated,
         estimation_method, line
  FROM ({SCAN_CSV}) AS s
  WHERE {file_name()} NOT LIKE '%result%'
) AS p
"""

CSV_READINGS = f"SELECT * FROM ({PARSED_CSV}) AS p WHERE ts IS NOT NULL"


# Shared result statements.

MONTHLY_IT = f"SELECT strftime(ts, '%Y_%m') AS period, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean FROM ({READINGS}) r WHERE country IN ('IT') AND {MONTHLY_VALID} GROUP BY 1"


def extremes(monthly: str, per: str) -> str:
    """Four ranked blocks of the top 5 months, per group when per names a column."""
    return f"""SELECT * FROM (
  SELECT {per}block, CAST(row_number() OVER (PARTITION BY {per}block ORDER BY sort_key, period) AS INT) AS rank, period, carbon_mean, cfe_mean
  FROM (SELECT {per}1 AS block, -carbon_mean AS sort_key, period, carbon_mean, cfe_mean FROM ({monthly}) m
        UNION ALL SELECT {per}2, carbon_mean, period, carbon_mean, cfe_mean FROM ({monthly}) m
        UNION ALL SELECT {per}3, -cfe_mean, period, carbon_mean, cfe_mean FROM ({monthly}) m
        UNION ALL SELECT {per}4, cfe_mean, period, carbon_mean, cfe_mean FROM ({monthly}) m) k) x WHERE rank <= 5"""

YEARLY_BY_COUNTRY = f"SELECT country, CAST(year(ts) AS INT) AS year, zone_id, {SIX_STATS} FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2, 3"

UPSERT_POINTS = """SELECT bucket, measurement, zone_id, time_ns, write_id, batch_id, written_at, carbon_mean, carbon_min, carbon_max, cfe_mean, cfe_min, cfe_max
FROM (SELECT *, row_number() OVER (PARTITION BY bucket, measurement, zone_id, time_ns ORDER BY written_at DESC, write_id DESC) AS rn FROM point_log) p WHERE rn = 1"""

TEXT_ROWS = f"""SELECT l.file_path, l.line_no, {fields('l.t')} AS fields FROM ({LINES}) l JOIN ({HEADERS}) h USING (file_path)
 WHERE {in_folder('l.file_path', CSV_FOLDER)} AND suffix(l.file_path, '.csv') AND l.line_no <> 1 AND l.t <> '' AND l.t <> h.header"""

MONTH_KEY_OR_RAW = f"SELECT file_path, line_no, coalesce(strftime({parse_ts('fields[1]')}, '%Y_%m'), fields[1]) AS period FROM ({TEXT_ROWS}) x"

INGEST_COLUMNS = "file_path, line_no, country, year, ts, country_name, zone_name, zone_id, carbon_direct, carbon_lca, cfe_pct, re_pct, data_source, data_estimated, estimation_method"

MONTHLY_CSV_IT = f"SELECT strftime(ts, '%Y_%m') AS period, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean FROM ({CSV_READINGS}) c WHERE country IN ('IT') AND {MONTHLY_VALID} GROUP BY 1"


def csv_text(x: str) -> str:
    """A text field as written to report files: quoted only when it holds a comma, quote, CR or LF."""
    return f"""CASE WHEN regexp_matches({x}, '[,"\\r\\n]') THEN '"' || replace({x}, '"', '""') || '"' ELSE {x} END"""


YEARLY_FILE_HEADER = "date,zone_id,carbon_mean,carbon_min,carbon_max,cfe_mean,cfe_min,cfe_max"


def yearly_file_line() -> str:
    stats = " || ',' || ".join(f"printf('%.6f', {c})" for c in
                               ("carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max"))
    return f"CAST(year AS VARCHAR) || ',' || {csv_text('zone_id')} || ',' || {stats}"
