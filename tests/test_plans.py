"""Plan checks: every job stays on Spark's own operators, never plans a Python
evaluation, a cartesian product or a single-partition exchange, and its filters
reach the Parquet scan."""

import pytest

from folioscope import jobs

# Jobs that only build a lazy plan (the others write tables when called).
LAZY_JOBS = [
    "parse_percents", "drop_subtotals", "holdings_clean", "holding_status", "stock_selection",
    "attribution_matrix", "attribution_matrix_domestic", "asset_rollup", "top_ten", "bottom_ten",
    "industry_attribution", "style_attribution", "country_attribution", "risk_summary",
    "month_end_sample", "select_measures", "return_decomposition", "fytd_contribution",
    "risk_decomposition", "latest_risk", "return_series", "month_end_calendar", "portfolio_kpis",
    "total_portfolio_kpis", "kpi_union", "beta_summary", "style_snapshot", "asset_exposures",
    "sector_positioning", "country_dimension", "hierarchy_regions", "country_lookup",
    "country_exposure", "benchmark_assignment", "benchmark_matrix", "exposure_change",
    "region_subtotals", "region_display_order", "country_comparison", "style_history_upsert",
    "sector_history_upsert", "snapshot_scan", "sector_history_backfill", "style_history_backfill",
    "history_patch", "winning_exports", "landed_gaps", "clean_headers", "report_catalog",
    "report_discovery", "missing_reports", "report_scan", "report_subtables", "rename_headers",
]
FORBIDDEN = (
    "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
    "BroadcastNestedLoopJoin", "SinglePartition",
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_stays_on_spark_operators(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


def test_report_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.stock_selection(spark, sf001))
    assert "PushedFilters: [IsNotNull(report), EqualTo(report,specific)" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan_text(jobs.stock_selection(spark, sf001))
    assert "avg_portfolio_weight" not in text and "cum_world" not in text


@pytest.mark.parametrize("name", ["report_scan", "report_subtables", "rename_headers"])
def test_each_export_is_parsed_once(spark, sf001, name):
    # The parse starts by removing a leading byte-order mark from the content;
    # a second copy in the plan would mean the whole parse runs twice.
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(content") == 1


def test_country_lines_are_scanned_once(spark, sf001):
    assert plan_text(jobs.hierarchy_regions(spark, sf001)).count("FileScan parquet") == 1
