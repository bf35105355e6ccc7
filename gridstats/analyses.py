"""Entry points of the analyses: typical days, gaps, clean hours, outliers, clusters, corrections and metered use.

As in `gridstats.batch`, each function takes (spark, data_dir) and returns its result over the
whole tables; a NAME_SQL constant beside it states the same result as DuckDB SQL.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstats import datasets
from gridstats.operators import series
from gridstats.operators.clusters import cluster_line
from gridstats.operators.corrections import report_changes
from gridstats.operators.emissions import usage_emissions
from gridstats.operators.filters import filter_monthly, filter_yearly_by_id
from gridstats.operators.outliers import unusual_values
from gridstats.plans import jobs, reports
from gridstats.session import materialise, new_work_dir
from gridstats.sources import csv as csv_source
from gridstats.sources.parquet import readings
from gridstats.schema import SOURCE_HEADERS
from gridstats.sql_fragments import (
    CSV_FOLDER,
    CSV_READINGS,
    HEADER,
    HEADERS,
    INGEST_COLUMNS,
    LINES,
    MONTHLY_VALID,
    READINGS,
    SHORT,
    YEARLY_VALID,
    country,
    fields,
    file_name,
    in_folder,
    parse_num,
    parse_ts,
)

MEASURES = ("carbon_direct", "cfe_pct")


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(datasets.parquet_landing(spark, data_dir))


def current_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable reading per zone and time, the one delivered last."""
    rows = csv_source.csv_readings(datasets.csv_lines(spark, data_dir))
    return jobs.current_readings_job(spark, rows, datasets.landing_files(spark, data_dir), f"{new_work_dir(spark, 'current')}/readings")


CURRENT_READINGS_JOB_SQL = f"""
WITH r AS (SELECT c.*, l.modified_at FROM ({CSV_READINGS}) c JOIN landing_files l USING (file_path) WHERE {YEARLY_VALID}),
 o AS (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY modified_at DESC, file_path DESC, line_no DESC) AS place FROM r),
 v AS (SELECT zone_id, ts, count(*) AS versions, count(DISTINCT (carbon_direct, cfe_pct)) > 1 AS changed FROM r GROUP BY 1, 2)
SELECT zone_id, ts, country, country_name, zone_name, carbon_direct, carbon_lca, cfe_pct, re_pct, data_source, data_estimated,
       estimation_method, file_path, line_no, modified_at, versions, changed
FROM o JOIN v USING (zone_id, ts) WHERE place = 1
"""


def report_changes_job(spark: SparkSession, data_dir: str, as_of: str = "2024-02-01 00:00:00") -> DataFrame:
    """Yearly figures before and after the files that landed later than `as_of` (UTC)."""
    return report_changes(_readings(spark, data_dir), datasets.landing_files(spark, data_dir), as_of)


REPORT_CHANGES_JOB_SQL = f"""
WITH r AS (SELECT s.*, l.modified_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00' AS old FROM ({READINGS}) s JOIN landing_files l USING (file_path) WHERE {YEARLY_VALID})
SELECT country, CAST(year(ts) AS INT) AS year, zone_id, count(*) FILTER (WHERE old) AS rows_before, count(*) FILTER (WHERE NOT old) AS rows_added,
       avg(carbon_direct) FILTER (WHERE old) AS carbon_before, avg(carbon_direct) AS carbon_after,
       avg(cfe_pct) FILTER (WHERE old) AS cfe_before, avg(cfe_pct) AS cfe_after
FROM r GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE NOT old) > 0
"""


def fill_hourly_gaps_job(spark: SparkSession, data_dir: str, max_gap: int = 6) -> DataFrame:
    """Each zone's hourly means, with gaps of up to `max_gap` hours filled along a straight line."""
    hourly = series.hourly_means(filter_yearly_by_id(_readings(spark, data_dir)), "zone_id", *MEASURES)
    return series.fill_gaps(hourly, "zone_id", MEASURES, max_gap).select("zone_id", series.hour_start().alias("hour"), *MEASURES, "filled")


_ZONE_HOURS = f"SELECT zone_id, date_trunc('hour', ts) AS hour, avg(carbon_direct) AS c, avg(cfe_pct) AS f FROM ({READINGS}) r WHERE {YEARLY_VALID} GROUP BY 1, 2"
FILL_HOURLY_GAPS_JOB_SQL = f"""
WITH h AS ({_ZONE_HOURS}),
 every AS (SELECT zone_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY 1),
 missing AS (SELECT * FROM every ANTI JOIN h USING (zone_id, hour)),
 a AS (SELECT m.*, h.hour AS h0, h.c AS c0, h.f AS f0 FROM missing m ASOF JOIN h ON m.zone_id = h.zone_id AND m.hour >= h.hour),
 b AS (SELECT a.*, h.hour AS h1, h.c AS c1, h.f AS f1 FROM a ASOF JOIN h ON a.zone_id = h.zone_id AND a.hour <= h.hour)
SELECT zone_id, hour, c AS carbon_direct, f AS cfe_pct, false AS filled FROM h
UNION ALL
SELECT zone_id, hour, c0 + (c1 - c0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1),
       f0 + (f1 - f0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1), true
FROM b WHERE date_diff('hour', h0, h1) <= 7
"""


def daily_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How both measures are spread at each hour of the day, per country."""
    return jobs.daily_profile_job(spark, _readings(spark, data_dir), new_work_dir(spark, "profile"))


def _ranked(measure: str) -> str:
    return f"row_number() OVER (PARTITION BY country, hour ORDER BY {measure}) AS {measure}_at"


def _profile(prefix: str, measure: str) -> str:
    percentiles = ", ".join(f"min({measure}) FILTER (WHERE 100 * {measure}_at >= {p} * n) AS {prefix}_p{p}" for p in (25, 50, 75))
    return f"avg({measure}) AS {prefix}_mean, min({measure}) AS {prefix}_min, {percentiles}, max({measure}) AS {prefix}_max"


DAILY_PROFILE_JOB_SQL = f"""
WITH r AS (SELECT country, CAST(hour(ts) AS INT) AS hour, carbon_direct, cfe_pct FROM ({READINGS}) s WHERE {MONTHLY_VALID}),
 o AS (SELECT *, count(*) OVER (PARTITION BY country, hour) AS n, {_ranked('carbon_direct')}, {_ranked('cfe_pct')} FROM r)
SELECT country, hour, count(*) AS row_count, {_profile('carbon', 'carbon_direct')}, {_profile('cfe', 'cfe_pct')} FROM o GROUP BY 1, 2
"""


def cleanest_hours_job(spark: SparkSession, data_dir: str, hours: int = 4) -> DataFrame:
    """Each country's and day's stretch of `hours` hours with the lowest mean carbon intensity."""
    hourly = series.hourly_means(filter_monthly(_readings(spark, data_dir)), "country", "carbon_direct")
    return series.cleanest_stretches(hourly, "country", hours).select("country", "day", "start_hour", "carbon_mean", "day_mean")


CLEANEST_HOURS_JOB_SQL = f"""
WITH h AS (SELECT country, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INT) AS hour, avg(carbon_direct) AS c FROM ({READINGS}) r WHERE {MONTHLY_VALID} GROUP BY 1, 2, 3),
 w AS (SELECT a.country, a.day, a.hour, avg(b.c) AS m FROM h a JOIN h b ON a.country = b.country AND a.day = b.day AND b.hour BETWEEN a.hour AND a.hour + 3 GROUP BY 1, 2, 3 HAVING count(*) = 4),
 t AS (SELECT country, day, min(hour) AS hour FROM w JOIN (SELECT country, day, min(m) AS least FROM w GROUP BY 1, 2) l USING (country, day) WHERE m - least < 1e-9 GROUP BY 1, 2)
SELECT country, day, hour AS start_hour, m AS carbon_mean, day_mean
FROM t JOIN w USING (country, day, hour) JOIN (SELECT country, day, avg(c) AS day_mean FROM h GROUP BY 1, 2) d USING (country, day)
"""


def cluster_zones_job(spark: SparkSession, data_dir: str, year: int = 2024, k: int = 4) -> DataFrame:
    """Zones in k groups of similar mean carbon intensity in a year."""
    yearly = reports.yearly_report(_readings(spark, data_dir), "zone_id", per_country=False).where(F.col("year") == year)
    zones = materialise(yearly.select("zone_id", "carbon_mean"))
    return cluster_line(zones, "carbon_mean", k).select("zone_id", "carbon_mean", "cluster", "center")


def unusual_readings_job(spark: SparkSession, data_dir: str, factor: float = 5, min_rows: int = 30) -> DataFrame:
    """Readings more than `factor` times the usual distance from the median of their zone and year."""
    return unusual_values(_readings(spark, data_dir), factor, min_rows)


def _spread_sql(measure: str) -> str:
    return f"""SELECT v.file_path, v.zone_id, v.ts, '{measure}' AS measure, v.{measure} AS value, median, spread FROM v JOIN (
  SELECT year, zone_id, median, min(d) FILTER (WHERE 2 * place >= n) AS spread, any_value(n) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY year, zone_id ORDER BY d) AS place FROM (
      SELECT v.year, v.zone_id, median, n, abs({measure} - median) AS d FROM v JOIN (
        SELECT year, zone_id, min({measure}) FILTER (WHERE 2 * place >= n) AS median, any_value(n) AS n FROM (
          SELECT *, row_number() OVER (PARTITION BY year, zone_id ORDER BY {measure}) AS place, count(*) OVER (PARTITION BY year, zone_id) AS n FROM v) a
        GROUP BY 1, 2) m USING (year, zone_id)) b) c GROUP BY 1, 2, 3) s USING (year, zone_id)
 WHERE n >= 30 AND spread > 0 AND abs(v.{measure} - median) > 5 * spread + 1e-9"""


UNUSUAL_READINGS_JOB_SQL = (f"WITH v AS (SELECT *, year(ts) AS year FROM ({READINGS}) r WHERE {YEARLY_VALID}) "
                            f"{_spread_sql('carbon_direct')} UNION ALL {_spread_sql('cfe_pct')}")


def usage_emissions_job(spark: SparkSession, data_dir: str, max_age: int = 24) -> DataFrame:
    """Emissions of metered use per site and month, by the intensity of its zone at that time."""
    meters = datasets.load(spark, data_dir, "events").select("event_id", F.col("user_id").alias("site_id"), "ts", F.col("value").alias("kwh"))
    return usage_emissions(meters, filter_yearly_by_id(_readings(spark, data_dir)), max_age)


USAGE_EMISSIONS_JOB_SQL = f"""
WITH h AS ({_ZONE_HOURS}),
 z AS (SELECT zone_id, row_number() OVER (ORDER BY zone_id) - 1 AS number FROM (SELECT DISTINCT zone_id FROM h) d),
 e AS (SELECT DISTINCT event_id, user_id, ts, value FROM events WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND value >= 0),
 m AS (SELECT e.*, z.zone_id, date_trunc('hour', ts) AS hour FROM e JOIN z ON z.number = ((e.user_id % (SELECT count(*) FROM z)) + (SELECT count(*) FROM z)) % (SELECT count(*) FROM z)),
 j AS (SELECT m.*, CASE WHEN date_diff('hour', h.hour, m.hour) <= 24 THEN c END AS c FROM m ASOF LEFT JOIN h ON m.zone_id = h.zone_id AND m.hour >= h.hour)
SELECT CAST(user_id AS BIGINT) AS site_id, strftime(ts, '%Y_%m') AS period, zone_id, sum(value) AS kwh,
       coalesce(sum(value) FILTER (WHERE c IS NOT NULL), 0) AS matched_kwh, coalesce(sum(value * c / 1000), 0) AS emissions_kg
FROM j GROUP BY 1, 2, 3
"""


def forecast_carbon_job(spark: SparkSession, data_dir: str, start: str = "2024-01-01 00:00:00", days: int = 28) -> DataFrame:
    """Each zone's hourly carbon intensity to expect from `start` (UTC, a whole hour) on."""
    hourly = series.hourly_means(filter_yearly_by_id(_readings(spark, data_dir)), "zone_id", "carbon_direct")
    first = (datetime.fromisoformat(start) - datetime(1970, 1, 1)) // timedelta(hours=1)
    return series.forecast(hourly, "zone_id", "carbon_direct", first, days).select(
        "zone_id", series.hour_start().alias("hour"), F.col("carbon_direct_forecast").alias("carbon_forecast"))


def recover_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of reordered files and with ISO times, added to the table of the CSV ingest."""
    lines, out = datasets.csv_lines(spark, data_dir), new_work_dir(spark, "recover")
    jobs.ingest_csv_to_parquet(spark, lines, f"{out}/readings", f"{out}/quarantine")
    return jobs.recover_readings_job(spark, lines, f"{out}/readings", f"{out}/quarantine")


_BY_NAME = ", ".join(f"nullif(f[list_position(h, '{name}')], '') AS {short}" for name, short in zip(SOURCE_HEADERS, SHORT))
RECOVER_READINGS_JOB_SQL = f"""
WITH heads AS (SELECT file_path, header, {fields('header')} AS h FROM ({HEADERS}) a),
 t AS (SELECT file_path, line_no, header <> '{HEADER}' AS moved, {_BY_NAME}
       FROM (SELECT l.file_path, line_no, header, h, {fields('l.t')} AS f FROM ({LINES}) l JOIN heads USING (file_path)
             WHERE {in_folder('l.file_path', CSV_FOLDER)} AND suffix(l.file_path, '.csv') AND {file_name('l.file_path')} NOT LIKE '%result%'
               AND line_no > 1 AND list_sort(h) = list_sort({list(SOURCE_HEADERS)})) b),
 r AS (SELECT * REPLACE ({parse_ts("replace(ts, 'T', ' ')")} AS ts), ts LIKE '%T%' AS iso, {country()} AS country,
         {parse_num('carbon_direct')} AS n1, {parse_num('carbon_lca')} AS n2, {parse_num('cfe_pct')} AS n3, {parse_num('re_pct')} AS n4 FROM t)
SELECT {INGEST_COLUMNS}, concat_ws(',', CASE WHEN moved THEN 'columns' END, CASE WHEN iso THEN 'time' END) AS repair
FROM (SELECT * REPLACE (n1 AS carbon_direct, n2 AS carbon_lca, n3 AS cfe_pct, n4 AS re_pct, CASE lower(data_estimated) WHEN 'true' THEN true WHEN 'false' THEN false END AS data_estimated),
             CAST(year(ts) AS INT) AS year FROM r) x
WHERE ts IS NOT NULL AND (moved OR iso)
"""
