"""Batch entry points: each reads a dataset folder and returns its result.

Every function takes (spark, data_dir), reads the input tables named in
`gridstats.datasets` from that folder, and returns a lazy DataFrame over
the whole tables.  Functions whose job also writes files write them to a
fresh folder under the session's checkpoint folder.

Beside each function, a NAME_SQL constant states the same result as DuckDB
SQL over the input tables registered as views under their names; the tests
run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstats import datasets
from gridstats.functions import (
    fixed6,
    month_key_or_raw,
    month_start,
    naive_fields,
    parse_double,
    parse_timestamp,
    strip_cr,
    year_prefix,
)
from gridstats.operators import filters
from gridstats.operators.stats import merge_to_yearly, monthly_partial_stats
from gridstats.operators.ranking import top_k
from gridstats.plans import reports
from gridstats.sources import csv as csv_source
from gridstats.sources import landing
from gridstats.sources.parquet import readings, scan_parquet as _scan_parquet
from gridstats.sql_fragments import (
    CSV_FOLDER,
    CSV_READINGS,
    HEADER,
    HEADERS,
    INGEST_COLUMNS,
    LINES,
    MONTHLY_CSV_IT,
    MONTHLY_IT,
    MONTHLY_VALID,
    MONTH_KEY_OR_RAW,
    PARSED_CSV,
    READINGS,
    SCAN_CSV,
    SCAN_PARQUET,
    SHORT,
    SIX_STATS,
    TEXT_ROWS,
    UPSERT_POINTS,
    YEARLY_BY_COUNTRY,
    YEARLY_FILE_HEADER,
    YEARLY_VALID,
    country,
    extremes,
    fields,
    file_name,
    in_folder,
    parse_num,
    parse_ts,
    yearly_file_line,
)
from gridstats.operators import quality
from gridstats.operators import points as point_ops
from gridstats.plans import jobs
from gridstats.session import new_work_dir
from gridstats.sinks import csv_files
from gridstats.sinks.point_store import PointStore, export_lines

YEARLY_COLUMNS = ["year", "zone_id", "carbon_mean", "carbon_min", "carbon_max", "cfe_mean", "cfe_min", "cfe_max"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(datasets.parquet_landing(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.csv_lines(spark, data_dir)


# ---- Parquet readings: projections and filters --------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_parquet(datasets.parquet_landing(spark, data_dir))


SCAN_PARQUET_SQL = SCAN_PARQUET


def project_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.project_measures(_readings(spark, data_dir))


PROJECT_MEASURES_SQL = f"SELECT ts, zone_id, carbon_direct, cfe_pct FROM ({READINGS}) r"


def filter_yearly_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_yearly_by_name(_readings(spark, data_dir))


FILTER_YEARLY_BY_NAME_SQL = f"SELECT * FROM ({READINGS}) r WHERE ts IS NOT NULL AND zone_name IS NOT NULL AND carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL"


def filter_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_monthly(_readings(spark, data_dir))


FILTER_MONTHLY_SQL = f"SELECT * FROM ({READINGS}) r WHERE {MONTHLY_VALID}"


def filter_monthly_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_monthly_strict(_readings(spark, data_dir))


FILTER_MONTHLY_STRICT_SQL = f"SELECT * FROM ({READINGS}) r WHERE {MONTHLY_VALID} AND carbon_lca IS NOT NULL AND re_pct IS NOT NULL"


def filter_country(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    return filters.filter_country(scan_parquet(spark, data_dir), countries)


FILTER_COUNTRY_SQL = f"SELECT * FROM ({SCAN_PARQUET}) s WHERE country IN ('IT')"


# ---- Parquet readings: statistics ----------------------------------------------

def yearly_stats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_report(_readings(spark, data_dir), "zone_id", per_country=False)


YEARLY_STATS_BY_ID_SQL = f"SELECT CAST(year(ts) AS INT) AS year, zone_id, {SIX_STATS} FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2"


def yearly_stats_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_report(_readings(spark, data_dir), "zone_name", per_country=False)


YEARLY_STATS_BY_NAME_SQL = f"SELECT CAST(year(ts) AS INT) AS year, zone_name, {SIX_STATS} FROM ({READINGS}) r WHERE ts IS NOT NULL AND zone_name IS NOT NULL AND carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL GROUP BY 1, 2"


def yearly_report_by_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_report_by_zone_name(_readings(spark, data_dir))


YEARLY_REPORT_BY_ZONE_NAME_SQL = f"SELECT country, CAST(year(ts) AS INT) AS year, zone_name, {SIX_STATS} FROM ({READINGS}) r WHERE ts IS NOT NULL AND zone_name IS NOT NULL AND carbon_direct IS NOT NULL AND cfe_pct IS NOT NULL GROUP BY 1, 2, 3"


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_means(_readings(spark, data_dir))


MONTHLY_MEANS_SQL = f"SELECT country, strftime(ts, '%Y_%m') AS period, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean FROM ({READINGS}) r WHERE {MONTHLY_VALID} GROUP BY 1, 2"


def partial_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_partial_stats(filters.filter_yearly_by_id(_readings(spark, data_dir)))


PARTIAL_STATS_SQL = f"""SELECT strftime(ts, '%Y_%m') AS period, zone_id, sum(carbon_direct) AS carbon_sum, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max,
  sum(cfe_pct) AS cfe_sum, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max, count(*) AS row_count FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2"""


def merge_partial_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_to_yearly(partial_stats(spark, data_dir))


MERGE_PARTIAL_STATS_SQL = YEARLY_STATS_BY_ID_SQL


def monthly_report_strict(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    return reports.monthly_report(_readings(spark, data_dir), countries, strict=True)


MONTHLY_REPORT_STRICT_SQL = f"SELECT strftime(ts, '%Y_%m') AS period, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean FROM ({READINGS}) r WHERE country IN ('IT') AND {MONTHLY_VALID} AND carbon_lca IS NOT NULL AND re_pct IS NOT NULL GROUP BY 1"


def reconcile_monthly_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_monthly_yearly(_readings(spark, data_dir))


RECONCILE_MONTHLY_YEARLY_SQL = f"""WITH m AS (SELECT country, CAST(year(ts) AS INT) AS year, strftime(ts, '%Y_%m') AS period, count(*) AS n, avg(carbon_direct) AS c, avg(cfe_pct) AS f FROM ({READINGS}) r WHERE {MONTHLY_VALID} GROUP BY 1, 2, 3),
 y AS (SELECT country, CAST(year(ts) AS INT) AS year, count(*) AS row_count, avg(carbon_direct) AS carbon_mean, avg(cfe_pct) AS cfe_mean FROM ({READINGS}) r WHERE {MONTHLY_VALID} GROUP BY 1, 2)
 SELECT y.country, y.year, y.row_count, CAST(count(*) AS INT) AS months, y.carbon_mean, sum(m.c * m.n) / sum(m.n) AS carbon_from_months, y.cfe_mean, sum(m.f * m.n) / sum(m.n) AS cfe_from_months
 FROM y JOIN m USING (country, year) GROUP BY y.country, y.year, y.row_count, y.carbon_mean, y.cfe_mean"""


def extremes_per_country(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.extremes_per_country(_readings(spark, data_dir), k)


EXTREMES_PER_COUNTRY_SQL = extremes(MONTHLY_MEANS_SQL, "country, ")


def fn_fixed6(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_stats_by_id(spark, data_dir).select(
        "year", "zone_id", fixed6("carbon_mean").alias("carbon_mean_text"), fixed6("cfe_mean").alias("cfe_mean_text")
    )


FN_FIXED6_SQL = f"SELECT year, zone_id, printf('%.6f', carbon_mean) AS carbon_mean_text, printf('%.6f', cfe_mean) AS cfe_mean_text FROM ({YEARLY_STATS_BY_ID_SQL}) y"


# ---- Monthly report of the Parquet folder and its rankings ---------------------

def monthly_report_parquet(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    return reports.monthly_report(_readings(spark, data_dir), countries)


def _ranked(spark, data_dir, by, descending, k, countries):
    top = top_k(monthly_report_parquet(spark, data_dir, countries), by, k, descending)
    return top.select(F.col("rank").cast("int").alias("rank"), "period", "carbon_mean", "cfe_mean")


def highest_carbon(spark: SparkSession, data_dir: str, k: int = 5, countries=("IT",)) -> DataFrame:
    return _ranked(spark, data_dir, "carbon_mean", True, k, countries)


HIGHEST_CARBON_SQL = f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY carbon_mean DESC, period) AS INT) AS rank, * FROM ({MONTHLY_IT}) m) x WHERE rank <= 5"


def lowest_carbon(spark: SparkSession, data_dir: str, k: int = 5, countries=("IT",)) -> DataFrame:
    return _ranked(spark, data_dir, "carbon_mean", False, k, countries)


LOWEST_CARBON_SQL = f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY carbon_mean ASC, period) AS INT) AS rank, * FROM ({MONTHLY_IT}) m) x WHERE rank <= 5"


def highest_cfe(spark: SparkSession, data_dir: str, k: int = 5, countries=("IT",)) -> DataFrame:
    return _ranked(spark, data_dir, "cfe_mean", True, k, countries)


HIGHEST_CFE_SQL = f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY cfe_mean DESC, period) AS INT) AS rank, * FROM ({MONTHLY_IT}) m) x WHERE rank <= 5"


def lowest_cfe(spark: SparkSession, data_dir: str, k: int = 5, countries=("IT",)) -> DataFrame:
    return _ranked(spark, data_dir, "cfe_mean", False, k, countries)


LOWEST_CFE_SQL = f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY cfe_mean ASC, period) AS INT) AS rank, * FROM ({MONTHLY_IT}) m) x WHERE rank <= 5"


# ---- Landing listing ------------------------------------------------------------

def discover_files(spark: SparkSession, data_dir: str, folder: str = "/data/csv/hourly/",
                   extension: str = ".csv") -> DataFrame:
    return landing.discover_files(datasets.landing_files(spark, data_dir), folder, extension)


DISCOVER_FILES_SQL = f"SELECT file_path, {file_name()} AS file_name, size_bytes, modified_at FROM landing_files WHERE {in_folder('file_path', CSV_FOLDER)} AND suffix({file_name()}, '.csv') AND NOT starts_with({file_name()}, '.') AND NOT starts_with({file_name()}, '_')"


def tag_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.tag_country(datasets.landing_files(spark, data_dir))


TAG_COUNTRY_SQL = f"SELECT file_path, {country()} AS country FROM landing_files"


def fn_country_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.country_codes(datasets.landing_files(spark, data_dir))


FN_COUNTRY_CODE_SQL = f"SELECT file_path, CASE WHEN regexp_full_match({file_name()}, '[A-Z]{{2}}_.*\\.(csv|parquet)') THEN substr({file_name()}, 1, 2) ELSE '' END AS code FROM landing_files"


def exclude_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.exclude_result_files(datasets.landing_files(spark, data_dir))


EXCLUDE_RESULT_FILES_SQL = f"SELECT file_path, size_bytes, modified_at FROM landing_files WHERE {file_name()} NOT LIKE '%result%'"


# ---- CSV lines ------------------------------------------------------------------

def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.drop_header_rows(_lines(spark, data_dir))


DROP_HEADER_ROWS_SQL = f"SELECT l.file_path, l.line_no, l.line FROM ({LINES}) l LEFT JOIN ({HEADERS}) h USING (file_path) WHERE l.line_no <> 1 AND (h.header IS NULL OR l.t <> h.header)"


def scan_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.scan_text_rows(_lines(spark, data_dir))


SCAN_TEXT_ROWS_SQL = TEXT_ROWS


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.scan_csv(_lines(spark, data_dir))


SCAN_CSV_SQL = f"SELECT {', '.join(['file_path','line_no','country'] + list(SHORT))} FROM ({SCAN_CSV}) s"


def filter_yearly_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_raw_yearly(scan_text_rows(spark, data_dir))


FILTER_YEARLY_BY_ID_SQL = f"SELECT * FROM ({TEXT_ROWS}) x WHERE len(fields) >= 7 AND fields[1] <> '' AND fields[4] <> '' AND fields[5] <> '' AND fields[7] <> ''"


def fn_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = naive_fields(strip_cr(F.col("line")))
    return _lines(spark, data_dir).select(
        "file_path", "line_no",
        F.size(fields).cast("int").alias("n_fields"),
        fields.alias("fields"),
        F.get(fields, 6).alias("field_7"),
    )


FN_SPLIT_FIELDS_SQL = f"SELECT file_path, line_no, CAST(len(string_split(t, ',')) AS INT) AS n_fields, string_split(t, ',') AS fields, string_split(t, ',')[7] AS field_7 FROM ({LINES}) l"


def fn_year_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_text_rows(spark, data_dir).select(
        "file_path", "line_no", year_prefix(F.get(F.col("fields"), 0)).alias("year_text")
    )


FN_YEAR_PREFIX_SQL = f"SELECT file_path, line_no, substr(fields[1], 1, 4) AS year_text FROM ({TEXT_ROWS}) x"


def fn_month_key_or_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_text_rows(spark, data_dir).select(
        "file_path", "line_no", month_key_or_raw(F.get(F.col("fields"), 0)).alias("period")
    )


FN_MONTH_KEY_OR_RAW_SQL = MONTH_KEY_OR_RAW


def fn_month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return fn_month_key_or_raw(spark, data_dir).select(
        "file_path", "line_no", "period", month_start("period").alias("month_start")
    )


FN_MONTH_START_SQL = f"SELECT file_path, line_no, period, CASE WHEN regexp_full_match(period, '[0-9]{{4}}_(0[1-9]|1[0-2])') THEN make_date(CAST(substr(period,1,4) AS INT), CAST(substr(period,6,2) AS INT), 1) ELSE DATE '1970-01-01' END AS month_start FROM ({MONTH_KEY_OR_RAW}) m"


def fn_parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv(spark, data_dir).select(
        "file_path", "line_no", F.col("ts").alias("ts_text"), parse_timestamp("ts").alias("ts")
    )


FN_PARSE_TIMESTAMP_SQL = f"SELECT file_path, line_no, ts AS ts_text, {parse_ts('ts')} AS ts FROM ({SCAN_CSV}) s"


def fn_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_csv(spark, data_dir).select(
        "file_path", "line_no", F.col("carbon_direct").alias("carbon_text"),
        parse_double("carbon_direct").alias("carbon_direct"),
    )


FN_TO_DOUBLE_SQL = f"SELECT file_path, line_no, carbon_direct AS carbon_text, {parse_num('carbon_direct')} AS carbon_direct FROM ({SCAN_CSV}) s"


# ---- Reports written as files ----------------------------------------------------



def _csv_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_source.csv_readings(_lines(spark, data_dir))


def yearly_report_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.yearly_report_job(spark, _csv_readings(spark, data_dir), new_work_dir(spark, "yearly-csv"))


YEARLY_REPORT_CSV_JOB_SQL = f"SELECT country, year, zone_id, {SIX_STATS} FROM ({CSV_READINGS}) c WHERE {YEARLY_VALID} GROUP BY 1, 2, 3"


def yearly_report_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.yearly_report_job(spark, _readings(spark, data_dir), new_work_dir(spark, "yearly-parquet"))


YEARLY_REPORT_PARQUET_JOB_SQL = YEARLY_BY_COUNTRY


def monthly_report_csv_job(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    return jobs.monthly_report_job(spark, _csv_readings(spark, data_dir), new_work_dir(spark, "monthly-csv"), countries)


MONTHLY_REPORT_CSV_JOB_SQL = MONTHLY_CSV_IT


def monthly_report_parquet_job(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    return jobs.monthly_report_job(spark, _readings(spark, data_dir), new_work_dir(spark, "monthly-parquet"), countries)


MONTHLY_REPORT_PARQUET_JOB_SQL = MONTHLY_IT


def extremes_report_csv_job(spark: SparkSession, data_dir: str, countries=("IT",), k: int = 5) -> DataFrame:
    return jobs.extremes_report_job(spark, _csv_readings(spark, data_dir), new_work_dir(spark, "extremes-csv"),
                                    countries, k)


EXTREMES_REPORT_CSV_JOB_SQL = extremes(MONTHLY_CSV_IT, "")


def extremes_report_parquet_job(spark: SparkSession, data_dir: str, countries=("IT",), k: int = 5) -> DataFrame:
    return jobs.extremes_report_job(spark, _readings(spark, data_dir), new_work_dir(spark, "extremes-parquet"),
                                    countries, k)


EXTREMES_REPORT_PARQUET_JOB_SQL = extremes(MONTHLY_IT, "")


def yearly_points_job(spark: SparkSession, data_dir: str, year_offset: int = 0) -> DataFrame:
    store = PointStore(spark, new_work_dir(spark, "point-store"))
    return jobs.yearly_points_job(spark, _csv_readings(spark, data_dir), store, year_offset)


YEARLY_POINTS_JOB_SQL = f"SELECT 'carbon_data' AS measurement, zone_id, epoch_ns(make_date(year, 1, 1)::TIMESTAMP) AS time_ns, {SIX_STATS} FROM ({CSV_READINGS}) c WHERE {YEARLY_VALID} GROUP BY zone_id, year"


def monthly_points_job(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    store = PointStore(spark, new_work_dir(spark, "point-store"))
    return jobs.monthly_points_job(spark, _csv_readings(spark, data_dir), store, countries)


MONTHLY_POINTS_JOB_SQL = f"SELECT 'monthly_carbon_stats' AS measurement, epoch_ns(strptime(period || '_01', '%Y_%m_%d')) AS time_ns, carbon_mean, cfe_mean FROM ({MONTHLY_CSV_IT}) m"


def publish_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports of the CSV folder, and their points merged into the store that holds the logged ones."""
    out = new_work_dir(spark, "publish")
    store = PointStore(spark, f"{out}/store")
    store.merge(datasets.point_log(spark, data_dir))
    return jobs.publish_points_job(spark, _csv_readings(spark, data_dir), store, out)


_FIELD_NAMES = ", ".join(point_ops.FIELDS)
PUBLISH_POINTS_JOB_SQL = f"""
WITH run AS (SELECT 'Q1' AS bucket, zone_id, * EXCLUDE (zone_id) FROM ({YEARLY_POINTS_JOB_SQL}) y
             UNION ALL BY NAME SELECT 'Q2' AS bucket, * FROM ({MONTHLY_POINTS_JOB_SQL}) m)
SELECT bucket, measurement, zone_id, time_ns, {_FIELD_NAMES}, true AS from_run FROM run
UNION ALL
SELECT bucket, measurement, zone_id, time_ns, {_FIELD_NAMES}, false FROM ({UPSERT_POINTS}) p
WHERE NOT EXISTS (SELECT 1 FROM run r WHERE r.bucket = p.bucket AND r.measurement = p.measurement AND r.time_ns = p.time_ns
                  AND r.zone_id IS NOT DISTINCT FROM p.zone_id)
"""


def ingest_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_work_dir(spark, "ingest")
    return jobs.ingest_csv_to_parquet(spark, _lines(spark, data_dir), f"{out}/readings", f"{out}/quarantine",
                                      f"{out}/skipped")


INGEST_CSV_TO_PARQUET_SQL = f"SELECT {INGEST_COLUMNS} FROM ({CSV_READINGS}) c"


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridstats.schema import READINGS_COLUMNS

    csv_rows = _csv_readings(spark, data_dir).select(F.lit("csv").alias("source"), *READINGS_COLUMNS)
    pq_rows = _readings(spark, data_dir).select(F.lit("parquet").alias("source"), *READINGS_COLUMNS)
    return csv_rows.unionByName(pq_rows)


UNION_INPUTS_SQL = f"""SELECT 'csv' AS source, file_path, country, ts, country_name, zone_name, zone_id, carbon_direct, carbon_lca, cfe_pct, re_pct, data_source, data_estimated, estimation_method FROM ({CSV_READINGS}) c
 UNION ALL SELECT 'parquet', * FROM ({READINGS}) r"""


def write_single_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    yearly = yearly_stats_by_id(spark, data_dir)
    lines = yearly.select("year", "zone_id", csv_files.yearly_line(yearly).alias("line"))
    path = f"{new_work_dir(spark, 'single-csv')}/query1.csv"
    return csv_files.write_single_csv(spark, lines, path, csv_files.YEARLY_HEADER, ["year", "zone_id"])


WRITE_SINGLE_CSV_SQL = f"""
SELECT CAST(1 AS BIGINT) AS line_no, '{YEARLY_FILE_HEADER}' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY year, zone_id), {yearly_file_line()} FROM ({YEARLY_STATS_BY_ID_SQL}) y
"""


def write_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.yearly_report(_readings(spark, data_dir), "zone_id", per_country=True)
    lines = report.select("country", "year", "zone_id", csv_files.yearly_line(report).alias("line"))
    return csv_files.write_per_country(spark, lines, new_work_dir(spark, "per-country"), csv_files.YEARLY_HEADER,
                                       ["year", "zone_id"])


WRITE_PER_COUNTRY_SQL = f"""
SELECT 'query1_' || country || '.csv' AS file_name, CAST(1 AS BIGINT) AS line_no, '{YEARLY_FILE_HEADER}' AS line
FROM (SELECT DISTINCT country FROM ({YEARLY_BY_COUNTRY}) c) c
UNION ALL
SELECT 'query1_' || country || '.csv', 1 + row_number() OVER (PARTITION BY country ORDER BY year, zone_id),
       {yearly_file_line()}
FROM ({YEARLY_BY_COUNTRY}) y
"""


# ---- Ordered views of the reports ------------------------------------------------

def sort_year_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly zone statistics numbered in report order.

    The input is an aggregate, bounded by zones times years, so numbering
    it in one ordered window is cheap.
    """
    yearly = yearly_stats_by_id(spark, data_dir)
    pos = F.row_number().over(Window.orderBy("year", "zone_id")).cast("int")
    return yearly.select(pos.alias("position"), *YEARLY_COLUMNS)


SORT_YEAR_ZONE_SQL = f"SELECT CAST(row_number() OVER (ORDER BY year, zone_id) AS INT) AS position, * FROM ({YEARLY_STATS_BY_ID_SQL}) y"


def sort_month(spark: SparkSession, data_dir: str, countries=("IT",)) -> DataFrame:
    monthly = monthly_report_parquet(spark, data_dir, countries)
    pos = F.row_number().over(Window.orderBy("period")).cast("int")
    return monthly.select(pos.alias("position"), "period", "carbon_mean", "cfe_mean")


SORT_MONTH_SQL = f"SELECT CAST(row_number() OVER (ORDER BY period) AS INT) AS position, * FROM ({MONTHLY_IT}) m"


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    report = reports.yearly_report(_readings(spark, data_dir), "zone_id", per_country=True)
    ranked = top_k(report, "year", n, per=("country",), tie="zone_id")
    return ranked.select("country", F.col("rank").cast("int").alias("position"), *YEARLY_COLUMNS)


PREVIEW_SQL = f"SELECT country, position, year, zone_id, carbon_mean, carbon_min, carbon_max, cfe_mean, cfe_min, cfe_max FROM (SELECT CAST(row_number() OVER (PARTITION BY country ORDER BY year, zone_id) AS INT) AS position, * FROM ({YEARLY_BY_COUNTRY}) y) x WHERE position <= 10"


# ---- Points ------------------------------------------------------------------------

def yearly_points(spark: SparkSession, data_dir: str, year_offset: int = 0) -> DataFrame:
    return point_ops.yearly_points(yearly_stats_by_id(spark, data_dir), year_offset)


YEARLY_POINTS_SQL = f"SELECT 'carbon_data' AS measurement, zone_id, epoch_ns(make_date(year, 1, 1)::TIMESTAMP) AS time_ns, carbon_mean, carbon_min, carbon_max, cfe_mean, cfe_min, cfe_max FROM ({YEARLY_STATS_BY_ID_SQL}) y"


def monthly_points(spark: SparkSession, data_dir: str, countries=("IT",), tagged: bool = False) -> DataFrame:
    return point_ops.monthly_points(monthly_means(spark, data_dir), countries, tagged)


MONTHLY_POINTS_SQL = f"SELECT 'monthly_carbon_stats' AS measurement, CAST(NULL AS VARCHAR) AS country, epoch_ns(strptime(period || '_01', '%Y_%m_%d')) AS time_ns, carbon_mean, cfe_mean FROM ({MONTHLY_MEANS_SQL}) m WHERE country IN ('IT')"


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    store = PointStore(spark, new_work_dir(spark, "point-store"))
    store.merge(datasets.point_log(spark, data_dir))
    return store.read()


UPSERT_POINTS_SQL = UPSERT_POINTS


def retain_points(spark: SparkSession, data_dir: str, as_of=None, days: int = 0) -> DataFrame:
    store = PointStore(spark, new_work_dir(spark, "point-store"))
    store.merge(datasets.point_log(spark, data_dir))
    store.expire(F.current_timestamp() if as_of is None else as_of, days)
    return store.read()


RETAIN_POINTS_SQL = UPSERT_POINTS


def expire_points_per_bucket(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01 00:00:00",
                             retention_days: dict[str, int] | None = None) -> DataFrame:
    """The stored points that each bucket's own retention keeps; by default Q1 keeps all and Q2 three years."""
    store = PointStore(spark, new_work_dir(spark, "point-store"))
    for bucket, days in (retention_days or {"Q1": 0, "Q2": 1096}).items():
        store.ensure_bucket(bucket, days)
    store.merge(datasets.point_log(spark, data_dir))
    store.expire_by_bucket(as_of)
    return store.read()


EXPIRE_POINTS_PER_BUCKET_SQL = (
    f"SELECT * FROM ({UPSERT_POINTS}) p WHERE bucket <> 'Q2' "
    "OR time_ns >= (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - 1096 * 86400000000) * 1000"
)


def export_points(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = upsert_points(spark, data_dir)
    folder = f"{new_work_dir(spark, 'export')}/lines"
    return export_lines(stored, folder=folder)


def _lp_field(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL AND NOT isnan({name}) THEN '{name}=' || CAST({name} AS VARCHAR) END"


def _lp_escape(x: str) -> str:
    return f"regexp_replace({x}, '([, =])', '\\\\\\1', 'g')"


_LP_FIELDS = ", ".join(_lp_field(f) for f in point_ops.FIELDS)

EXPORT_POINTS_SQL = f"""
SELECT bucket, measurement, zone_id, time_ns,
       {_lp_escape('measurement')}
       || CASE WHEN zone_id IS NULL THEN '' ELSE ',zone_id=' || {_lp_escape('zone_id')} END
       || ' ' || concat_ws(',', {_LP_FIELDS}) || ' ' || CAST(time_ns AS VARCHAR) AS line
FROM ({UPSERT_POINTS_SQL}) p
WHERE concat_ws(',', {_LP_FIELDS}) <> ''
"""


def point_overwrites_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_ops.overwrites_per_batch(datasets.point_log(spark, data_dir))


POINT_OVERWRITES_PER_BATCH_SQL = """WITH o AS (SELECT batch_id, row_number() OVER (PARTITION BY bucket, measurement, zone_id, time_ns ORDER BY written_at, write_id) = 1 AS is_new FROM point_log)
SELECT batch_id, count(*) AS writes, count(*) FILTER (WHERE is_new) AS new_points, count(*) FILTER (WHERE NOT is_new) AS replaced FROM o GROUP BY 1"""


# ---- Delivery quality --------------------------------------------------------------

def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.reading_quality_report(_lines(spark, data_dir))


READING_QUALITY_REPORT_SQL = f"""WITH l AS (SELECT * FROM ({LINES}) l0 WHERE {in_folder('file_path', CSV_FOLDER)} AND suffix(file_path, '.csv')),
 h AS (SELECT file_path, header = '{HEADER}' AS ok FROM ({HEADERS}) h0),
 k AS (SELECT l.file_path, l.line_no, CASE WHEN l.line_no = 1 OR l.t = '{HEADER}' THEN 'header' WHEN l.t = '' THEN 'blank' ELSE 'data' END AS kind,
       {fields('l.t')} AS f FROM l),
 d AS (SELECT file_path, kind, {parse_ts("nullif(f[1], '')")} IS NULL AS bt, nullif(f[4], '') IS NULL AS nz,
       {parse_num("nullif(f[5], '')")} IS NULL AS bc, {parse_num("nullif(f[7], '')")} IS NULL AS bf FROM k),
 a AS (SELECT file_path, count(*) AS line_count, count(*) FILTER (WHERE kind = 'header') AS header_lines, count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'data') AS data_lines, count(*) FILTER (WHERE kind = 'data' AND bt) AS bad_time, count(*) FILTER (WHERE kind = 'data' AND nz) AS no_zone,
       count(*) FILTER (WHERE kind = 'data' AND bc) AS bad_carbon, count(*) FILTER (WHERE kind = 'data' AND bf) AS bad_cfe,
       count(*) FILTER (WHERE kind = 'data' AND NOT (bt OR nz OR bc OR bf)) AS valid FROM d GROUP BY 1),
 s AS (SELECT a.*, CASE WHEN {file_name('a.file_path')} LIKE '%result%' THEN 'result' WHEN NOT coalesce(h.ok, false) THEN 'wrong_header' ELSE 'accepted' END AS status FROM a LEFT JOIN h USING (file_path))
 SELECT file_path, status, line_count,
   CASE WHEN status = 'accepted' THEN header_lines ELSE 0 END AS header_lines, CASE WHEN status = 'accepted' THEN blank_lines ELSE 0 END AS blank_lines,
   CASE WHEN status = 'accepted' THEN data_lines ELSE 0 END AS data_lines, CASE WHEN status = 'accepted' THEN bad_time ELSE 0 END AS bad_time,
   CASE WHEN status = 'accepted' THEN no_zone ELSE 0 END AS no_zone, CASE WHEN status = 'accepted' THEN bad_carbon ELSE 0 END AS bad_carbon,
   CASE WHEN status = 'accepted' THEN bad_cfe ELSE 0 END AS bad_cfe, CASE WHEN status = 'accepted' THEN valid ELSE 0 END AS valid FROM s"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    table = f"{new_work_dir(spark, 'quarantine')}/lines"
    return jobs.quarantine_job(spark, _lines(spark, data_dir), table)


QUARANTINE_BAD_LINES_SQL = f"""SELECT file_path, line_no, line, CASE WHEN ts IS NULL THEN 'time' WHEN zone_id IS NULL THEN 'zone_id' WHEN carbon_direct IS NULL THEN 'carbon' WHEN cfe_pct IS NULL THEN 'cfe' END AS reason
 FROM ({PARSED_CSV}) p WHERE ts IS NULL OR zone_id IS NULL OR carbon_direct IS NULL OR cfe_pct IS NULL"""


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_readings(datasets.parquet_landing(spark, data_dir))


DUPLICATE_READINGS_SQL = """SELECT *, count(*) AS copies FROM parquet_readings GROUP BY ALL HAVING count(*) > 1"""


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.conflicting_readings(_readings(spark, data_dir))


CONFLICTING_READINGS_SQL = f"""SELECT zone_id, ts, count(*) AS row_count, count(DISTINCT (carbon_direct, cfe_pct)) AS distinct_values, min(carbon_direct) AS carbon_min, max(carbon_direct) AS carbon_max, min(cfe_pct) AS cfe_min, max(cfe_pct) AS cfe_max
FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2 HAVING count(DISTINCT (carbon_direct, cfe_pct)) > 1"""


def zone_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_hour_coverage(_readings(spark, data_dir))


ZONE_HOUR_COVERAGE_SQL = f"""SELECT zone_id, CAST(year(ts) AS INT) AS year, count(DISTINCT date_trunc('hour', ts)) AS hours_covered,
 CAST(CASE WHEN (year(ts) % 4 = 0 AND year(ts) % 100 <> 0) OR year(ts) % 400 = 0 THEN 8784 ELSE 8760 END AS INT) AS hours_in_year,
 count(DISTINCT date_trunc('hour', ts)) / CASE WHEN (year(ts) % 4 = 0 AND year(ts) % 100 <> 0) OR year(ts) % 400 = 0 THEN 8784 ELSE 8760 END AS coverage
 FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2, year(ts)"""


def backfilled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.backfilled_readings(datasets.parquet_landing(spark, data_dir))


BACKFILLED_READINGS_SQL = f"""SELECT file_path, CAST(substr({file_name()}, 4, 4) AS INT) AS file_year, count(*) AS row_count,
 count(*) FILTER (WHERE datetime__utc_ IS NULL) AS no_time,
 count(*) FILTER (WHERE year(datetime__utc_) < CAST(substr({file_name()}, 4, 4) AS INT)) AS earlier,
 count(*) FILTER (WHERE year(datetime__utc_) > CAST(substr({file_name()}, 4, 4) AS INT)) AS later
 FROM parquet_readings WHERE regexp_matches({file_name()}, '^[A-Za-z]{{2}}_[0-9]{{4}}_') GROUP BY 1, 2"""


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_arrival_lag(datasets.parquet_landing(spark, data_dir), datasets.landing_files(spark, data_dir))


FILE_ARRIVAL_LAG_SQL = """SELECT p.file_path, min(datetime__utc_) AS first_ts, max(datetime__utc_) AS last_ts, l.modified_at,
 (epoch_us(l.modified_at) - epoch_us(max(datetime__utc_))) / 86400e6 AS lag_days
 FROM parquet_readings p JOIN landing_files l USING (file_path) WHERE datetime__utc_ IS NOT NULL GROUP BY p.file_path, l.modified_at"""


def zone_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.zone_id_variants(_readings(spark, data_dir))


ZONE_ID_VARIANTS_SQL = f"""
SELECT zone_key, zone_id, row_count, spellings FROM (
  SELECT upper(trim(zone_id)) AS zone_key, zone_id, count(*) AS row_count,
         CAST(count(*) OVER (PARTITION BY upper(trim(zone_id))) AS INT) AS spellings
  FROM ({READINGS}) r WHERE zone_id IS NOT NULL GROUP BY zone_id
) v WHERE spellings > 1
"""


def estimated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.estimated_share(_readings(spark, data_dir))


ESTIMATED_SHARE_SQL = f"""
SELECT zone_id, CAST(year(ts) AS INT) AS year, count(*) AS row_count,
       CAST(count(*) FILTER (WHERE coalesce(data_estimated, false)) AS BIGINT) AS estimated_rows,
       count(*) FILTER (WHERE coalesce(data_estimated, false)) / count(*) AS estimated_share,
       CAST(count(DISTINCT estimation_method) FILTER (WHERE coalesce(data_estimated, false)) AS INT) AS methods
FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2
"""


def csv_parquet_yearly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly reports of both landing folders side by side, per country, year and zone."""
    keys = ["country", "year", "zone_id"]
    c = reports.yearly_report(_csv_readings(spark, data_dir)).select(
        *keys, F.lit(True).alias("in_csv"), F.col("carbon_mean").alias("csv_carbon_mean"),
        F.col("cfe_mean").alias("csv_cfe_mean"))
    p = reports.yearly_report(_readings(spark, data_dir)).select(
        *keys, F.lit(True).alias("in_parquet"), F.col("carbon_mean").alias("parquet_carbon_mean"),
        F.col("cfe_mean").alias("parquet_cfe_mean"))
    j = c.join(p, keys, "full_outer")
    return j.select(
        *keys,
        F.coalesce("in_csv", F.lit(False)).alias("in_csv"),
        F.coalesce("in_parquet", F.lit(False)).alias("in_parquet"),
        "csv_carbon_mean", "parquet_carbon_mean", "csv_cfe_mean", "parquet_cfe_mean",
    )



CSV_PARQUET_YEARLY_DIFF_SQL = f"""SELECT coalesce(c.country, p.country) AS country, coalesce(c.year, p.year) AS year, coalesce(c.zone_id, p.zone_id) AS zone_id,
 c.zone_id IS NOT NULL AS in_csv, p.zone_id IS NOT NULL AS in_parquet, c.carbon_mean AS csv_carbon_mean, p.carbon_mean AS parquet_carbon_mean, c.cfe_mean AS csv_cfe_mean, p.cfe_mean AS parquet_cfe_mean
 FROM ({YEARLY_REPORT_CSV_JOB_SQL}) c FULL OUTER JOIN ({YEARLY_BY_COUNTRY}) p ON c.country = p.country AND c.year = p.year AND c.zone_id = p.zone_id"""