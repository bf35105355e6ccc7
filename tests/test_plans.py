"""Physical plans of the reports: pushed filters, pruned columns, no Python."""

from gridstats import batch, datasets
from gridstats.plans import reports
from gridstats.sources.csv import csv_readings
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_yearly_report_plan(spark):
    d = f"{data_root()}/sf0.01"
    p = plan(batch.yearly_stats_by_id(spark, d))
    assert "PushedFilters: [IsNotNull(file_path), StringStartsWith(file_path,/data/parquet/hourly/)" in p
    assert "ReadSchema: struct<file_path:string,datetime__utc_:timestamp_ntz,zone_id:string," in p
    assert "data_source" not in p
    assert "partial_avg" in p
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in p


def test_csv_report_plan_stays_in_the_jvm(spark):
    d = f"{data_root()}/sf0.01"
    lines = datasets.csv_lines(spark, d)
    p = plan(reports.monthly_report(csv_readings(lines)))
    for python_node in ("BatchEvalPython", "ArrowEvalPython"):
        assert python_node not in p
    assert "BroadcastNestedLoopJoin" not in p


PURE_QUERIES = [
    "scan_parquet", "project_measures", "filter_yearly_by_name", "filter_monthly", "filter_monthly_strict",
    "filter_country", "yearly_stats_by_id", "yearly_stats_by_name", "yearly_report_by_zone_name", "monthly_means",
    "partial_stats", "merge_partial_stats", "monthly_report_strict", "reconcile_monthly_yearly",
    "extremes_per_country", "highest_carbon", "lowest_cfe", "preview", "sort_year_zone", "sort_month",
    "yearly_points", "monthly_points", "discover_files", "tag_country", "exclude_result_files", "drop_header_rows",
    "scan_text_rows", "scan_csv", "filter_yearly_by_id", "fn_split_fields", "fn_month_start", "fn_to_double",
    "union_inputs", "reading_quality_report", "duplicate_readings", "conflicting_readings", "zone_hour_coverage",
    "backfilled_readings", "file_arrival_lag", "csv_parquet_yearly_diff", "point_overwrites_per_batch",
    "zone_id_variants", "estimated_share",
]


def test_no_pairwise_joins_or_python_in_queries(spark):
    d = f"{data_root()}/sf0.01"
    for name in PURE_QUERIES:
        p = plan(getattr(batch, name)(spark, d))
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in p, (name, node)
