"""Tables in very many small folders: few files, written by many tasks."""

import datetime as dt

from pyspark.sql import functions as F

from folioscope.sources import sinks
from folioscope.sources.tables import dealt, fresh_folder, read_folders


def files_by(df, *folders) -> list[int]:
    files = df.select(*folders, F.input_file_name().alias("file")).distinct()
    return [row["count"] for row in files.groupBy(*folders).count().collect()]


def test_a_portfolio_gets_one_report_file_from_any_number_of_tasks(spark):
    report = spark.range(400).select(F.lit(dt.date(2025, 3, 31)).alias("as_of"), *[F.col("id").cast(f.dataType).alias(f.name) for f in sinks.STOCK_SELECTION_SCHEMA.fields[1:-1]], F.concat(F.lit("P"), F.col("id") % 5).alias("portfolio_code"))
    back = sinks.report_sink(report.repartition(4), fresh_folder(spark, "report"), sinks.STOCK_SELECTION_SCHEMA)
    assert back.count() == 400
    assert files_by(back, "portfolio_code") == [1] * 5


def test_check_copies_of_a_report_and_portfolio_are_one_file(spark):
    values = {"as_of": F.lit(dt.date(2025, 3, 31)), "sub_table": F.lit("detail"), "row_no": F.col("id"), "headers": F.array(F.lit("a")), "cells": F.array(F.lit("1"))}
    copies = spark.range(300).withColumns(values | {"report": F.concat(F.lit("r"), F.col("id") % 3), "portfolio_key": F.lit("p")})
    back = sinks.audit_sink(copies.repartition(4), fresh_folder(spark, "copies"))
    assert back.count() == 300
    assert files_by(back, "report", "portfolio_key") == [1] * 3


def test_small_folders_are_spread_over_tasks(spark):
    sheets = spark.range(200).groupBy((F.col("id") % 100).alias("key")).count()
    assert dealt(sheets, ["key"]).select(F.spark_partition_id()).distinct().count() > 1


def test_a_table_without_rows_reads_back_empty(spark):
    path = fresh_folder(spark, "empty")
    spark.range(0).selectExpr("id", "id AS a", "id AS b").write.partitionBy("a", "b").parquet(path)
    assert read_folders(spark.read.schema("id long, a long, b long"), "parquet", path).count() == 0
