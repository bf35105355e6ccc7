"""gridstats: Spark-native statistics over hourly electricity-grid readings.

Readings of direct carbon intensity and carbon-free energy share (CFE) land
as CSV and Parquet files, one folder per format.  The package turns those
folders into typed readings, computes yearly and monthly statistics, ranks
the best and worst months, checks delivery quality, and publishes reports
as CSV files or as time-series points.  Every step is a DataFrame
transformation that Catalyst plans and Spark distributes.
"""

__all__ = ["schema"]
