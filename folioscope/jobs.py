"""Named report jobs: each reads the tables it needs from ``tables_dir`` (a folder of
``<table>.parquet``) and returns the lazy result.

These are the entry points a scheduler or notebook calls; the operators they
compose live in ``folioscope.operators`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.operators import (
    attribution,
    audit,
    comparisons,
    geography,
    history,
    holdings,
    records,
    summary,
    timeseries,
    unreadable,
)
from folioscope.plans import drop_folder, publication, published, reports, run
from folioscope.sources import dimensions, exports, landing, sinks
from folioscope.sources.landed import latest_export, report_lines
from folioscope.sources.tables import dealt, fresh_folder, read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Holdings ------------------------------------------------------------------


def parse_percents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.parse_percents(_t(spark, tables_dir, "holding_rows"))


def drop_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.drop_subtotals(_t(spark, tables_dir, "holding_rows"))


def holdings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.holdings_clean(_t(spark, tables_dir, "holding_rows"))


def holding_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.holding_status(_t(spark, tables_dir, "holding_rows"))


def stock_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.stock_selection(_t(spark, tables_dir, "holding_rows"))


def shared_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.shared_positions(_t(spark, tables_dir, "holding_rows"))


def period_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.period_contribution(_t(spark, tables_dir, "holding_rows"))


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.restatement_impact(_t(spark, tables_dir, "holding_rows"))


def subtotal_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.subtotal_check(_t(spark, tables_dir, "holding_rows"))


def portfolio_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.portfolio_overlap(
        *(_t(spark, tables_dir, n) for n in ("holding_rows", "portfolio_catalog", "benchmark_groups"))
    )


def active_return_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comparisons.active_return_check(
        *(_t(spark, tables_dir, n) for n in ("holding_rows", "factor_rows", "report_cells"))
    )


def specific_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stock-specific report of the non-excluded standard portfolios, with
    a check copy of its lines as loaded; returns the published rows."""
    root = fresh_folder(spark, "specific_report")
    catalog = _t(spark, tables_dir, "portfolio_catalog").filter("kind = 'standard' AND NOT excluded")
    rows = _t(spark, tables_dir, "holding_rows").join(catalog, "portfolio_code", "left_semi")
    loaded = latest_export(report_lines(rows, holdings.SPECIFIC))
    dealt(loaded, ["portfolio_code"]).write.partitionBy("portfolio_code").parquet(f"{root}/loaded")
    report = holdings.specific_report(rows)
    schema = StructType(sorted(report.schema.fields, key=lambda f: f.name == "portfolio_code"))
    return sinks.report_sink(report, f"{root}/report", schema).select(*report.columns)


def attribution_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.attribution_matrix(
        _t(spark, tables_dir, "holding_rows"), _t(spark, tables_dir, "portfolio_catalog")
    )


def attribution_matrix_domestic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.attribution_matrix(
        _t(spark, tables_dir, "holding_rows"),
        _t(spark, tables_dir, "portfolio_catalog"),
        domestic=True,
    )


def asset_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.asset_rollup(_t(spark, tables_dir, "holding_rows"))


def top_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.top_ten(_t(spark, tables_dir, "holding_rows"))


def bottom_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdings.bottom_ten(_t(spark, tables_dir, "holding_rows"))


# Factor attribution -----------------------------------------------------------


def industry_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.industry_attribution(_t(spark, tables_dir, "factor_rows"))


def style_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.style_attribution(_t(spark, tables_dir, "factor_rows"))


def country_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.country_attribution(
        _t(spark, tables_dir, "factor_rows"), _t(spark, tables_dir, "portfolio_catalog")
    )


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution.risk_summary(_t(spark, tables_dir, "report_cells"))


# Time series ---------------------------------------------------------------------


def month_end_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.month_end_sample(_t(spark, tables_dir, "report_cells"))


def select_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.select_measures(_t(spark, tables_dir, "report_cells"))


def return_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.return_decomposition(_t(spark, tables_dir, "report_cells"))


def fytd_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.fytd_contribution(_t(spark, tables_dir, "report_cells"))


def risk_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.risk_decomposition(_t(spark, tables_dir, "report_cells"))


def latest_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.latest_risk(_t(spark, tables_dir, "report_cells"))


def return_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.return_series(_t(spark, tables_dir, "report_cells"))


def return_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.return_track_record(_t(spark, tables_dir, "report_cells"))


def month_end_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.month_end_calendar(_t(spark, tables_dir, "history_points"))


# Summary sheets and exposures ---------------------------------------------------


def portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.portfolio_kpis(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )


def total_portfolio_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.total_portfolio_kpis(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )


def kpi_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.kpi_union(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )


def kpi_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.kpi_versions(_t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog"))


def exposure_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.exposure_standing(
        *(_t(spark, tables_dir, n) for n in ("report_cells", "history_points", "portfolio_catalog"))
    )


def beta_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.beta_summary(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )


def beta_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each date's beta table, one column per portfolio."""
    betas, catalog = beta_summary(spark, tables_dir), _t(spark, tables_dir, "portfolio_catalog")
    return published.beta_table(betas, catalog, fresh_folder(spark, "beta_table"))


def port_sum_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the risk summary sheets unchanged, with a check copy of the loaded lines."""
    tables = _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    return published.risk_sheets(*tables, fresh_folder(spark, "port_sum_report"))


def style_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.style_snapshot(_t(spark, tables_dir, "report_cells"))


def asset_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.asset_exposures(_t(spark, tables_dir, "report_cells"))


def sector_positioning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.sector_positioning(_t(spark, tables_dir, "report_cells"))


# Geography -------------------------------------------------------------------------


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.country_dimension(_t(spark, tables_dir, "country_codes"))


def hierarchy_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.hierarchy_regions(_t(spark, tables_dir, "country_nodes"))


def country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.country_lookup(
        _t(spark, tables_dir, "country_nodes"), _t(spark, tables_dir, "country_codes")
    )


def country_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.country_exposure(
        _t(spark, tables_dir, "country_nodes"), _t(spark, tables_dir, "country_codes")
    )


def benchmark_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.benchmark_assignment(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "benchmark_groups")
    )


def _geo(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    return tuple(
        _t(spark, tables_dir, n)
        for n in ("portfolio_catalog", "benchmark_groups", "country_nodes", "country_codes")
    )


def benchmark_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.benchmark_matrix(*_geo(spark, tables_dir))


def exposure_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.exposure_change(*_geo(spark, tables_dir))


def region_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.region_subtotals(*_geo(spark, tables_dir))


def region_display_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography.region_display_order(
        *_geo(spark, tables_dir), _t(spark, tables_dir, "region_order")
    )


def _compared(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, ...]:
    """What the comparison of the default dates reads. The two dates' exports are
    picked from the landed lines once and kept under ``root``."""
    catalog, groups, nodes, codes = _geo(spark, tables_dir)
    exports = geography.country_exports(nodes.filter(F.col("as_of").isin(*geography.default_dates())))
    exports.write.parquet(f"{root}/country_exports")
    return catalog, groups, spark.read.schema(exports.schema).parquet(f"{root}/country_exports"), codes


def country_table_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the comparison tables of the default reporting date, one per benchmark, and
    return their rows with the name of each table."""
    root = fresh_folder(spark, "country_tables")
    comparison = geography.country_comparison(*_compared(spark, tables_dir, root), _t(spark, tables_dir, "region_order"))
    day = geography.DEFAULT_CURRENT
    written = sinks.country_tables(comparison, f"{root}/as_of={day}")
    sinks.record_run(spark, root, day)
    return written.select("name", F.lit(day).cast("date").alias("as_of"), *comparison.columns)


def country_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one comparison table per benchmark, the members left out for want of an
    export, and the reporting date; returns the written rows."""
    root = fresh_folder(spark, "country_comparison")
    tables = _compared(spark, tables_dir, root)
    geography.missing_members(*tables[:3]).write.options(**sinks.CSV_OPTIONS).csv(f"{root}/missing")
    comparison = geography.country_comparison(*tables, _t(spark, tables_dir, "region_order"))
    written = sinks.country_tables(comparison, f"{root}/country")
    sinks.record_run(spark, root, geography.DEFAULT_CURRENT)
    return written.select(*comparison.columns)


def country_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the comparison as one sheet per benchmark, with the columns of its members."""
    root = fresh_folder(spark, "country_sheets")
    tables = _compared(spark, tables_dir, root)
    comparison = geography.country_comparison(*tables, _t(spark, tables_dir, "region_order"))
    return published.country_sheets(comparison, tables[0], f"{root}/sheets")


# Histories ------------------------------------------------------------------------------


def style_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each landed style snapshot in place of its date; returns the full history."""
    stored = history.stored_points(_t(spark, tables_dir, "history_points"), history.STYLE)
    incoming = history.incoming_style(_t(spark, tables_dir, "report_cells"))
    result = history.store_upsert(stored, incoming, fresh_folder(spark, "style_history"))
    return result.select("portfolio_code", "as_of", "series", "value")


def sector_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each landed sector snapshot in place of its date and export the history
    wide; returns the full history."""
    root = fresh_folder(spark, "sector_history")
    stored = history.stored_points(_t(spark, tables_dir, "history_points"), history.SECTOR)
    incoming = history.incoming_sector(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )
    result = history.store_upsert(stored, incoming, f"{root}/replaced")
    published.wide_histories(result, f"{root}/wide")
    return result.select("portfolio_code", "as_of", "series", "value")


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.snapshot_scan(_t(spark, tables_dir, "report_cells"))


def sector_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rebuilt sector histories and the month-ends without an export;
    returns the stored histories."""
    root = fresh_folder(spark, "sector_backfill")
    tables = _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    history.backfill_gaps(*tables).write.parquet(f"{root}/missing")
    return history.store_rebuilt(history.sector_history_backfill(*tables), history.SECTOR, f"{root}/store")


def style_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rebuilt style histories and return them."""
    points = history.style_history_backfill(_t(spark, tables_dir, "report_cells"))
    return history.store_rebuilt(points, history.STYLE, fresh_folder(spark, "style_backfill"))


def history_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_patch(
        _t(spark, tables_dir, "history_points"), _t(spark, tables_dir, "holding_rows")
    )


def history_refresh_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.refresh_preview(
        _t(spark, tables_dir, "report_cells"),
        _t(spark, tables_dir, "history_points"),
        _t(spark, tables_dir, "portfolio_catalog"),
    )


# Landing audits ----------------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landed_lines(
        *(_t(spark, tables_dir, n) for n in ("holding_rows", "factor_rows", "report_cells", "country_nodes"))
    )


def winning_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.winning_exports(_landed(spark, tables_dir))


def landed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.landed_gaps(_landed(spark, tables_dir), _t(spark, tables_dir, "portfolio_catalog"))


def unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed values that the reports can't read as a table of their own."""
    path = fresh_folder(spark, "unreadable")
    names = ("holding_rows", "factor_rows", "country_nodes", "report_cells")
    found = unreadable.unreadable_values(*(_t(spark, tables_dir, n) for n in names))
    found.write.partitionBy("report").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.clean_headers(_t(spark, tables_dir, "report_cells"))


# Raw exports, landing and sinks -------------------------------------------------------------

DROP_ROOT = exports.DEFAULT_ROOT


def report_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.report_catalog(_t(spark, tables_dir, "portfolio_catalog"))


def report_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.report_discovery(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.missing_reports(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def drop_folder_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.file_outcomes(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.report_scan(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def report_subtables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.report_subtables(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def rename_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    cat, files = _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files")
    dates = exports.folder_dates(files, DROP_ROOT)
    scanned = exports.scanned_headers(cat, files, dates, DROP_ROOT)
    return audit.rename_headers(scanned)


def export_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole drop folder into a fresh landing folder and return its lines."""
    folder = landing.LandingFolder(fresh_folder(spark, "landing"))
    landing.land_exports(
        spark, _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), folder, DROP_ROOT
    )
    return landing.read_lines(spark, folder)


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the whole drop folder and return the malformed lines that it sets aside."""
    folder = landing.LandingFolder(fresh_folder(spark, "quarantine"))
    landing.land_exports(
        spark, _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), folder, DROP_ROOT
    )
    return landing.malformed_lines(spark, folder)


def drop_folder_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_folder.drop_folder_dashboard(
        _t(spark, tables_dir, "portfolio_catalog"), _t(spark, tables_dir, "export_files"), DROP_ROOT
    )


def history_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history points partitioned by portfolio and date and read them back."""
    path = fresh_folder(spark, "history_store")
    sinks.write_history(_t(spark, tables_dir, "history_points"), path)
    return sinks.read_history(spark, path).select(
        "portfolio_code", "history", "as_of", "series", "value", "written_at"
    )


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stock-selection report as CSV per portfolio and read it back."""
    path = fresh_folder(spark, "report_sink")
    back = sinks.report_sink(stock_selection(spark, tables_dir), path, sinks.STOCK_SELECTION_SCHEMA)
    return back.select(
        "portfolio_code", "as_of", "gics_sector_name", "bmk_stock_held", "bmk_stock_not_held",
        "out_of_bmk_stock", "grand_total",
    )


def audit_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write check copies of the detail and summary sub-tables and read them back."""
    path = fresh_folder(spark, "audit_sink")
    back = sinks.audit_sink(report_subtables(spark, tables_dir), path)
    return back.select("portfolio_key", "report", "as_of", "sub_table", "row_no", "headers", "cells")


def summary_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard tables of the default reporting date."""
    path = fresh_folder(spark, "dashboard")
    return sinks.summary_sink(
        kpi_union(spark, tables_dir),
        beta_summary(spark, tables_dir),
        geography.country_comparison(*_compared(spark, tables_dir, path), _t(spark, tables_dir, "region_order")),
        path,
        geography.DEFAULT_CURRENT,
    )


def history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all landed snapshots to the stored histories, writing only the replaced
    partitions, export both histories wide, and return the result."""
    root = fresh_folder(spark, "history_refresh")
    incoming = history.refresh_incoming(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )
    result = history.store_upsert(_t(spark, tables_dir, "history_points"), incoming, f"{root}/replaced")
    published.wide_histories(result, f"{root}/wide")
    return result


def history_wide_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the refreshed histories and publish each in wide layout."""
    root = fresh_folder(spark, "history_wide")
    incoming = history.refresh_incoming(
        _t(spark, tables_dir, "report_cells"), _t(spark, tables_dir, "portfolio_catalog")
    )
    points = history.store_upsert(_t(spark, tables_dir, "history_points"), incoming, f"{root}/replaced")
    return published.wide_histories(points, f"{root}/wide")


# End-to-end builds ----------------------------------------------------------------------------------


def _landed_tables(spark: SparkSession, tables_dir: str) -> reports.LandedTables:
    return reports.LandedTables(
        *(
            _t(spark, tables_dir, n)
            for n in (
                "portfolio_catalog",
                "holding_rows",
                "factor_rows",
                "report_cells",
                "country_nodes",
                "history_points",
            )
        )
    )


def portfolio_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every report of the standard portfolios and update their histories;
    returns ``(report, portfolio_code, n_rows)`` of the written reports."""
    return reports.build_reports(_landed_tables(spark, tables_dir), "standard", fresh_folder(spark, "portfolio_reports"))


def total_portfolio_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reduced report set of the total portfolios and update their histories."""
    return reports.build_reports(_landed_tables(spark, tables_dir), "total", fresh_folder(spark, "total_portfolio_reports"))


def dashboard_compile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compile the dashboard tables of the default reporting date."""
    return run.compile_dashboard(
        _landed_tables(spark, tables_dir),
        _t(spark, tables_dir, "benchmark_groups"),
        _t(spark, tables_dir, "country_codes"),
        _t(spark, tables_dir, "region_order"),
        fresh_folder(spark, "dashboard_compile"),
    )


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the default reporting date for every portfolio and list the written tables."""
    return publication.publish_date(
        _landed_tables(spark, tables_dir),
        *(_t(spark, tables_dir, n) for n in ("export_files", "benchmark_groups", "country_codes", "region_order")),
        fresh_folder(spark, "publication"),
    )


def reporting_date_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, build, update and publish the default reporting date from the drop folder."""
    return run.reporting_date_run(
        spark,
        *(
            _t(spark, tables_dir, n)
            for n in (
                "portfolio_catalog",
                "export_files",
                "history_points",
                "benchmark_groups",
                "country_codes",
                "region_order",
            )
        ),
        fresh_folder(spark, "reporting_date_run"),
    )
