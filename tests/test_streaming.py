"""Replays of a micro-batch (after a failure the same batch id runs again) leave
the staged rows unchanged, and later batches add to them."""

import datetime as dt

from pyspark.sql import functions as F

from folioscope.sources.exports import report_scan
from folioscope.sources.tables import fresh_folder, read_table
from folioscope.streaming.history import current_history, start_history_stream
from folioscope.streaming.incremental import append_bronze, read_bronze, replace_dates, touched_dates
from folioscope.streaming.landing import current_lines, start_export_stream
from folioscope.streaming.selection import current_stock_selection, start_stock_selection_stream

SCHEMA = "portfolio_code string, as_of date, row_no long, value double"
D1, D2 = dt.date(2025, 1, 31), dt.date(2025, 2, 28)


def test_replayed_batch_is_staged_once(spark):
    path = fresh_folder(spark, "test-bronze")
    first = spark.createDataFrame([("P1", D1, 0, 1.0), ("P1", D1, 1, None), ("P2", D2, 0, 2.0)], SCHEMA)
    append_bronze(first, 0, path)
    append_bronze(first, 0, path)
    second = spark.createDataFrame([("P1", D1, 0, 1.0)], SCHEMA)
    append_bronze(second, 1, path)
    append_bronze(second, 1, path)
    staged = read_bronze(spark, path, first.schema)
    assert staged.count() == 4
    assert sorted((r.batch_id, r.portfolio_code, r.row_no) for r in staged.collect()) == [
        (0, "P1", 0), (0, "P1", 1), (0, "P2", 0), (1, "P1", 0),
    ]
    assert sorted(touched_dates(second)) == [D1]


def test_result_dates_are_replaced_not_appended(spark):
    path = fresh_folder(spark, "test-result")
    both = spark.createDataFrame([("P1", D1, 0, 1.0), ("P1", D2, 0, 2.0)], SCHEMA)
    replace_dates(both, path, ("as_of",))
    again = spark.createDataFrame([("P1", D1, 0, 5.0)], SCHEMA)
    replace_dates(again, path, ("as_of",))
    replace_dates(again, path, ("as_of",))
    rows = sorted((r.as_of, r.value) for r in spark.read.parquet(path).collect())
    assert rows == [(D1, 5.0), (D2, 2.0)]


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)


def test_greater_export_without_holdings_empties_its_date(spark, sf001):
    work = fresh_folder(spark, "test-selection")
    schema = read_table(spark, sf001, "holding_rows").schema
    # Made-up holdings: the second export has only a line without a name.
    line = {"portfolio_code": "P1", "as_of": D1, "report": "specific", "row_no": 0, "cum_specific": "1%"}
    for row in ({**line, "source_file": "a", "asset_name": "Asset"}, {**line, "source_file": "b"}):
        arrive(spark, [row], schema, f"{work}/in")
        start_stock_selection_stream(spark, f"{work}/in", schema, f"{work}/job").awaitTermination()
        found = current_stock_selection(spark, f"{work}/job").count()
        assert found == (1 if row["source_file"] == "a" else 0)


def test_greater_export_without_portfolio_line_restores_the_stored_date(spark, sf001):
    work = fresh_folder(spark, "test-history-stream")
    schema = read_table(spark, sf001, "report_cells").schema
    catalog = spark.createDataFrame(
        [("P1", False, False)], "portfolio_code string, excluded boolean, keeps_sector_history boolean"
    )
    # Made-up history and exports: the second export has an asset line only.
    stored = spark.createDataFrame(
        [("P1", "style", D1, "Size", 0.5), ("P1", "style", D2, "Size", 0.7)],
        "portfolio_code string, history string, as_of date, series string, value double",
    )
    line = {"portfolio_code": "P1", "as_of": D1, "report": "facs", "row_no": 0, "headers": ["Asset Name", "FaCS Size - Active"]}
    expected = {"a": [0.7, 2.0], "b": [0.5, 0.7]}
    for name, cells in (("a", [None, "2.0"]), ("b", ["Asset", "3.0"])):
        arrive(spark, [{**line, "source_file": name, "cells": cells}], schema, f"{work}/in")
        start_history_stream(spark, catalog, stored, f"{work}/in", schema, f"{work}/job").awaitTermination()
        assert sorted(r.value for r in current_history(spark, f"{work}/job").collect()) == expected[name]


def scanned_path(catalog, files) -> str:
    return report_scan(catalog, files).agg(F.min("path")).first()[0]


def test_greater_file_without_lines_replaces_the_smaller_one(spark, sf001):
    work = fresh_folder(spark, "test-landing-stream")
    catalog = read_table(spark, sf001, "portfolio_catalog")
    files = read_table(spark, sf001, "export_files")
    first = scanned_path(catalog, files)
    kept = files.filter(files.path == first)
    later = kept.withColumn("path", F.replace("path", F.lit(".csv"), F.lit("z.csv"))).withColumn("content", F.lit(""))
    for arriving, has_lines in ((kept, True), (later, False)):
        arriving.write.mode("append").parquet(f"{work}/in")
        start_export_stream(spark, catalog, f"{work}/in", files.schema, f"{work}/job").awaitTermination()
        assert (current_lines(spark, f"{work}/job").count() > 0) == has_lines
