"""Reading real landing folders: typed and all-text Parquet, and CSV text files.

The files are made up for the test.
"""

import os
import tempfile

import pandas as pd

from gridstats.plans import reports
from gridstats.schema import HEADER_LINE
from gridstats.sources.csv import csv_readings_from_folder
from gridstats.sources.parquet import readings_from_folder


def stats(df):
    return sorted((r["country"], r["year"], r["zone_id"], r["carbon_mean"], r["cfe_max"]) for r in df.collect())


def test_parquet_folder_any_spelling_and_types(spark):
    root = tempfile.mkdtemp(prefix="gridstats-pq-")
    folder = os.path.join(root, "hourly")
    text_folder = os.path.join(root, "text")
    os.makedirs(os.path.join(folder, "archive"))
    os.makedirs(text_folder)
    typed = pd.DataFrame({
        "Datetime__UTC_": pd.to_datetime(["2021-01-01 00:00:00", "2021-01-01 01:00:00"]).astype("datetime64[us]"),
        "Zone_id": ["IT", "IT"],
        "Carbon_intensity_gCO_eq_kWh__direct_": [100.0, float("nan")],
        "Carbon_free_energy_percentage__CFE__": [40.0, 50.0],
    })
    text = pd.DataFrame({
        "Datetime (UTC)": ["2021-05-01 00:00:00", "bad"],
        "Zone id": ["SE", "SE"],
        "Carbon intensity gCO₂eq/kWh (direct)": ["10.5", "11"],
        "Carbon-free energy percentage (CFE%)": ["99", "98"],
    })
    typed.to_parquet(os.path.join(folder, "IT_2021_1.parquet"))
    text.to_parquet(os.path.join(text_folder, "SE_2021_2.parquet"))
    typed.to_parquet(os.path.join(folder, "archive", "IT_2021_9.parquet"))
    assert stats(reports.yearly_report(readings_from_folder(spark, folder))) == [("IT", 2021, "IT", 100.0, 40.0)]
    assert stats(reports.yearly_report(readings_from_folder(spark, text_folder))) == [("SE", 2021, "SE", 10.5, 99.0)]


def test_csv_folder_end_to_end(spark):
    root = tempfile.mkdtemp(prefix="gridstats-csv-")
    folder = os.path.join(root, "hourly")
    os.makedirs(folder)
    with open(os.path.join(folder, "IT_2021_1.csv"), "w", newline="") as f:
        f.write("\ufeff" + HEADER_LINE + "\r\n")
        f.write('2021-01-01 00:00:00,Italy,"Italy, north",IT,100,1,40,1,src,false,\r\n')
        f.write("\r\n")
        f.write(HEADER_LINE + "\r\n")
        f.write("2021-01-01 01:00:00,Italy,Italy,IT, 200 ,1,60,1,src,false,\r\n")
    with open(os.path.join(folder, "IT_result_2.csv"), "w") as f:
        f.write("date,zone_id,carbon_mean\n2021,IT,1.0\n")
    got = stats(reports.yearly_report(csv_readings_from_folder(spark, folder)))
    assert got == [("IT", 2021, "IT", 150.0, 60.0)]
