"""Round trips through the sinks and consistency of the end-to-end builds with
the single queries they are made of."""

import datetime as dt

from pyspark.sql import functions as F

from folioscope import jobs
from folioscope.operators import geography
from folioscope.sources import sinks
from folioscope.sources.tables import fresh_folder


def same_rows(a, b) -> None:
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_audit_copies_equal_the_loaded_subtables(spark, sf001):
    loaded = jobs.report_subtables(spark, sf001).filter(F.col("sub_table").isin("detail", "summary"))
    back = jobs.audit_sink(spark, sf001)
    same_rows(back, loaded.select(*back.columns))


def test_report_files_read_back_unchanged(spark, sf001):
    back = jobs.report_sink(spark, sf001)
    same_rows(back, jobs.stock_selection(spark, sf001).select(*back.columns))


def test_history_store_round_trip(spark, sf001):
    points = spark.read.parquet(f"{sf001}/history_points.parquet")
    back = jobs.history_store(spark, sf001)
    same_rows(back, points.select(*back.columns))


def test_dashboard_tables_count_what_they_were_given(spark, sf001):
    written = {r.name: (r.as_of, r.n_rows) for r in jobs.summary_sink(spark, sf001).collect()}
    day = dt.date.fromisoformat(geography.DEFAULT_CURRENT)
    kpis = jobs.kpi_union(spark, sf001).filter(F.col("as_of") == day).count()
    beta = jobs.beta_summary(spark, sf001).filter(F.col("as_of") == day).count()
    assert written.pop("fill_in") == (day, kpis)
    assert written.pop("beta") == (day, beta)
    per_group = {
        "Country_" + r.benchmark.replace("/", "_"): r["count"]
        for r in jobs.country_comparison(spark, sf001).groupBy("benchmark").count().collect()
    }
    assert {k: v[1] for k, v in written.items()} == per_group
    assert all(v[0] == day for v in written.values())


def test_table_names_replace_slashes(spark):
    df = spark.createDataFrame([("MSCI/ACWI",), ("Plain",)], "benchmark string")
    names = [r.n for r in df.select(sinks.table_name_for(F.col("benchmark")).alias("n")).collect()]
    assert names == ["Country_MSCI_ACWI", "Country_Plain"]


def test_standard_build_writes_each_report_of_each_portfolio(spark, sf001):
    counts = jobs.portfolio_reports(spark, sf001)
    got = {(r.report, r.portfolio_code): r.n_rows for r in counts.collect()}
    catalog = spark.read.parquet(f"{sf001}/portfolio_catalog.parquet")
    standard = catalog.filter((F.col("kind") == "standard") & ~F.col("excluded")).select("portfolio_code")
    for name in ("stock_selection", "top_ten", "risk_summary"):
        expected = (
            getattr(jobs, name)(spark, sf001)
            .join(standard, "portfolio_code", "left_semi")
            .groupBy("portfolio_code")
            .count()
            .collect()
        )
        assert {p: n for (r, p), n in got.items() if r == name} == {
            r.portfolio_code: r["count"] for r in expected
        }, name
    excluded = {r.portfolio_code for r in catalog.filter(F.col("excluded")).collect()}
    assert not excluded & {p for _, p in got}


def test_total_build_covers_only_total_portfolios(spark, sf001):
    counts = jobs.total_portfolio_reports(spark, sf001)
    catalog = spark.read.parquet(f"{sf001}/portfolio_catalog.parquet")
    total = {r.portfolio_code for r in catalog.filter((F.col("kind") == "total") & ~F.col("excluded")).collect()}
    got = {(r.report, r.portfolio_code) for r in counts.collect()}
    assert {p for _, p in got} <= total
    kpis = jobs.total_portfolio_kpis(spark, sf001).join(
        spark.createDataFrame([(p,) for p in total] or [("",)], "portfolio_code string"), "portfolio_code", "left_semi"
    )
    assert {p for r, p in got if r == "fill_in"} == {r.portfolio_code for r in kpis.collect()}


def test_factor_headers_get_display_names(spark):
    from folioscope.operators import audit

    scanned = spark.createDataFrame(
        [
            ("f1", "industry_factor", [" Source of Return", "Total Contribution [Net]", "Average active exposure"]),
            ("f2", "style_factor", ["Source of Return", "Cumulative Total Contribution"]),
            ("f3", "country_factor", ["Source of Return"]),
            ("f4", "specific", ["Source of Return"]),
        ],
        "path string, report string, headers array<string>",
    )
    got = sorted((r.path, r.col_no, r.header) for r in audit.rename_headers(scanned).collect())
    assert got == [
        ("f1", 0, " GICS Sector"),
        # '] ' needs the space after the bracket, so a trailing ']' stays.
        ("f1", 1, "Active Return Contribution ]"),
        ("f1", 2, "Average Active Exposure (Z-Sc)"),
        ("f2", 0, "Factor"),
        ("f2", 1, " Active Return Contribution"),
        ("f3", 0, "Country"),
    ]
