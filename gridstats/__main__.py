"""Run a report job from the command line, e.g. with spark-submit.

    python -m gridstats yearly   --csv hdfs:///landing/csv/hourly     --out hdfs:///reports
    python -m gridstats monthly  --parquet hdfs:///landing/parquet/hourly --out hdfs:///reports --countries IT
    python -m gridstats extremes --csv hdfs:///landing/csv/hourly     --out hdfs:///reports
    python -m gridstats publish  --csv hdfs:///landing/csv/hourly     --out hdfs:///reports --store hdfs:///points
    python -m gridstats ingest   --csv hdfs:///landing/csv/hourly     --out hdfs:///readings

Reports are written as query1_{country}.csv, query2_{countries}_full.csv and
query2_{countries}_rk.csv in the output folder; publish writes the first two and merges
their points into the point store; ingest writes the typed
readings table (partitioned by country and year), quarantined lines and
skipped files under the output folder.
"""

from __future__ import annotations

import argparse

from gridstats.plans import jobs
from gridstats.session import build_session
from gridstats.sinks.point_store import PointStore
from gridstats.sources.csv import csv_readings_from_folder
from gridstats.sources.parquet import readings_from_folder
from gridstats.sources.text import read_text_lines


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="gridstats", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=["yearly", "monthly", "extremes", "publish", "ingest"])
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--csv", help="CSV landing folder")
    src.add_argument("--parquet", help="Parquet landing folder")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--countries", nargs="+", default=["IT"], help="countries of the monthly reports")
    p.add_argument("--store", help="folder of the point store, for publish")
    a = p.parse_args(argv)
    if a.job == "publish" and not a.store:
        p.error("publish needs the folder of the point store")

    spark = build_session()
    if a.job == "ingest":
        if not a.csv:
            p.error("ingest reads a CSV landing folder")
        from gridstats.sinks.fs import qualified

        lines = read_text_lines(spark, a.csv)
        jobs.ingest_csv_to_parquet(spark, lines, f"{a.out}/readings", f"{a.out}/quarantine", f"{a.out}/skipped",
                                   folder=qualified(spark, a.csv))
        return
    readings = csv_readings_from_folder(spark, a.csv) if a.csv else readings_from_folder(spark, a.parquet)
    if a.job == "yearly":
        jobs.yearly_report_job(spark, readings, a.out)
    elif a.job == "monthly":
        jobs.monthly_report_job(spark, readings, a.out, tuple(a.countries))
    elif a.job == "publish":
        jobs.publish_points_job(spark, readings, PointStore(spark, a.store), a.out, tuple(a.countries))
    else:
        jobs.extremes_report_job(spark, readings, a.out, tuple(a.countries))


if __name__ == "__main__":
    main()
