"""Histories: whole-date replacement, idempotence, partition-scoped writes, and the
month-end calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folioscope.operators import history, timeseries
from folioscope.sources.sinks import read_history, write_history
from folioscope.sources.tables import fresh_folder

POINTS = "portfolio_code string, history string, as_of date, series string, value double, written_at timestamp"
T = dt.datetime(2025, 1, 1)
D1, D2, D3 = dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)


def stored(spark):
    # Made-up stored history for the test, with a repeated point.
    return spark.createDataFrame(
        [
            ("P1", "sector", D1, "Tech", 0.1, T),
            ("P1", "sector", D1, "Tech", 0.1, T),
            ("P1", "sector", D2, "Tech", 0.2, T),
            ("P1", "sector", D2, "Energy", 0.3, T),
            ("P2", "sector", D2, "Tech", 0.4, T),
        ],
        POINTS,
    )


def test_upsert_replaces_whole_date_and_is_idempotent(spark):
    incoming = spark.createDataFrame([("P1", "sector", D2, "Tech", 0.9, T)], POINTS)
    once = history.upsert(stored(spark), incoming)
    got = sorted((r.portfolio_code, r.as_of, r.series, r.value) for r in once.collect())
    assert got == [
        ("P1", D1, "Tech", 0.1),
        ("P1", D1, "Tech", 0.1),
        ("P1", D2, "Tech", 0.9),
        ("P2", D2, "Tech", 0.4),
    ]
    twice = history.upsert(once.withColumn("written_at", F.lit(T)), incoming)
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_store_replaces_only_incoming_partitions(spark):
    path = fresh_folder(spark, "test-history")
    write_history(stored(spark), path)
    assert read_history(spark, path).count() == 5
    batch = spark.createDataFrame([("P1", "sector", D2, "Tech", 0.9, T), ("P3", "style", D3, "Size", 1.0, T)], POINTS)
    write_history(batch, path)
    got = sorted((r.portfolio_code, r.as_of, r.series, r.value) for r in read_history(spark, path).collect())
    assert got == [
        ("P1", D1, "Tech", 0.1),
        ("P1", D1, "Tech", 0.1),
        ("P1", D2, "Tech", 0.9),
        ("P2", D2, "Tech", 0.4),
        ("P3", D3, "Size", 1.0),
    ]


def test_history_refresh_rerun_is_unchanged(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/report_cells.parquet")
    cat = spark.read.parquet(f"{sf001}/portfolio_catalog.parquet")
    hp = spark.read.parquet(f"{sf001}/history_points.parquet")
    once = history.history_refresh(cells, hp, cat)
    again = history.history_refresh(cells, once.withColumn("written_at", F.lit(T)), cat)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert history.refresh_preview(cells, hp, cat).count() > 0
    assert history.refresh_preview(cells, once, cat).count() == 0


def test_month_end_calendar_leap_year_and_single_month(spark):
    hp = spark.createDataFrame(
        [
            ("P1", "style", dt.date(2024, 1, 15), "Size", 1.0, T),
            ("P1", "sector", dt.date(2024, 3, 10), "Tech", 1.0, T),
            ("P2", "style", dt.date(2024, 6, 30), "Size", 1.0, T),
        ],
        POINTS,
    )
    got = sorted((r.portfolio_code, r.month_end) for r in timeseries.month_end_calendar(hp).collect())
    assert got == [
        ("P1", dt.date(2024, 1, 31)),
        ("P1", dt.date(2024, 2, 29)),
        ("P1", dt.date(2024, 3, 31)),
        ("P2", dt.date(2024, 6, 30)),
    ]
