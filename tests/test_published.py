"""Published sheets and the drop-folder dashboard, on small made-up rows and against
the queries that they publish."""

import datetime as dt

from pyspark.sql import functions as F

from folioscope import jobs
from folioscope.plans import drop_folder

DAY = dt.date(2025, 3, 31)


def test_wide_export_holds_the_refreshed_history(spark, sf001):
    wide = jobs.history_wide_export(spark, sf001)
    pairs = wide.select("portfolio_code", "history", "as_of", F.explode(F.arrays_zip("series", "values")).alias("p"))
    got = {tuple(r) for r in pairs.select("portfolio_code", "history", "as_of", "p.*").filter("values IS NOT NULL").collect()}
    points = jobs.history_refresh(spark, sf001).filter("series IS NOT NULL AND value IS NOT NULL")
    want = points.groupBy("portfolio_code", "history", "as_of", "series").agg(F.max("value"))
    assert got and got == {tuple(r) for r in want.collect()}


def test_risk_sheets_pass_lines_through(spark, odd):
    back = {(r.portfolio_code, r.as_of, r.row_no): r for r in jobs.port_sum_report(spark, odd).collect()}
    cells = spark.read.parquet(f"{odd}/report_cells.parquet").filter("report = 'port_sum'").collect()
    active = {
        r.portfolio_code for r in spark.read.parquet(f"{odd}/portfolio_catalog.parquet").filter("NOT excluded").collect()
    }
    newest = {}
    for r in cells:
        key = r.portfolio_code, r.as_of
        newest[key] = max(newest.get(key, ""), r.source_file)
    want = {
        (r.portfolio_code, r.as_of, r.row_no): (r.headers, r.cells + [None] * (len(r.headers) - len(r.cells)))
        for r in cells
        if r.portfolio_code in active
        and r.source_file == newest[r.portfolio_code, r.as_of]
        and len(r.cells) <= len(r.headers)
    }
    assert want and {k: (r.headers, r.cells) for k, r in back.items()} == want


def test_country_tables_hold_the_comparison(spark, sf001):
    written = jobs.country_table_files(spark, sf001)
    assert all(r.name == "Country_" + r.benchmark.replace("/", "_") for r in written.select("name", "benchmark").collect())
    comparison = jobs.country_comparison(spark, sf001)
    rows = written.select(*comparison.columns)
    assert rows.exceptAll(comparison).count() == 0 and comparison.exceptAll(rows).count() == 0


def test_country_sheets_show_every_number_of_the_comparison(spark, odd):
    sheets = jobs.country_sheets(spark, odd)
    cells = sheets.select("benchmark", "row_order", F.explode(F.arrays_zip("portfolio_codes", "headers", "values")).alias("c"))
    got = sorted((r.benchmark, r.row_order, r.c.portfolio_codes, r.c["values"]) for r in cells.collect())
    comparison = jobs.country_comparison(spark, odd).collect()
    assert got == sorted((r.benchmark, r.row_order, r.portfolio_code, v) for r in comparison for v in (r.active_weight, r.change))


def test_malformed_lines_stand_in_their_files(spark, sf001):
    found = jobs.quarantine_lines(spark, sf001).collect()
    files = {r.path: r.content for r in spark.read.parquet(f"{sf001}/export_files.parquet").collect()}
    assert found
    for r in found:
        assert files[r.path].replace("\r\n", "\n").split("\n")[r.line_no - 1] == r.text
        assert r.n_fields > r.n_headers


def test_drop_folder_dashboard_reads_raw_exports(spark):
    texts = ("report", "settings", "trailing_name", "prefix_name", "filename_prefix", "filename", "folder_name")
    report = ", ".join(f"{name}: string" for name in texts) + ", sub_tables: array<struct<name: string, skiprows: int>>"
    catalog = spark.createDataFrame(
        [
            ("k", "P1", False, [(n, "S", None, None, None, n, None, None) for n in ("port_sum", "specific", "beta")]),
            ("gone", "P2", False, [("beta", "S", None, None, None, "beta", None, None)]),
        ],
        f"portfolio_key string, portfolio_code string, excluded boolean, reports array<struct<{report}>>",
    )
    folder = "/drop/exports/20250710/20250710_P1 S/20250710_P1_"
    summary = "Label,Value\nActive Share,50%\nActive Share,70%\nPredicted Beta,1.5\nActive Risk,1,over\n"
    holdings = (
        "Asset Name,Periods In Portfolio,Periods In Benchmark,Cumulative Net Specific Contribution\n"
        "a,1,1,0.1%\nb,1,1,0.2%\nc,0,1,N/A\nAll Total,1,1,9%\n,1,1,9%\n"
    )
    files = spark.createDataFrame(
        [(folder + "port_sum#1.csv", summary), (folder + "specific#1.csv", holdings)], "path string, content string"
    )
    rows = drop_folder.drop_folder_dashboard(catalog, files).collect()
    assert [tuple(r) for r in rows] == [
        ("k", "P1", dt.date(2025, 7, 10), ["beta"], 1, 0.5, None, 1.5, 0.003, 0.0, 0.0)
    ]
