"""Structured Streaming jobs that keep the reports current as files land.

Every job keeps its progress in a checkpoint and can be stopped after any
micro-batch and restarted without losing or double counting a file:

* `yearly.start_yearly_stats` aggregates Parquet landing files in Spark's
  state store and publishes updated rows after each batch;
* `ingest.start_incremental_ingest` converts landed CSV files (raw text
  files, or tables of numbered lines) into the typed readings table,
  partitioned by country and year, with quarantine;
* `monthly.start_monthly_means` keeps monthly means of the ingested
  readings current;
* `watermark.start_monthly_watermark` closes each month once event time
  has moved a set lateness past its end and drops later arrivals;
* `points.start_point_upsert` merges logged point writes into the store.
"""
