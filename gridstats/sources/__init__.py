"""Readers for the two landing folders and their file listing."""

DEFAULT_CSV_FOLDER = "/data/csv/hourly/"
DEFAULT_PARQUET_FOLDER = "/data/parquet/hourly/"
