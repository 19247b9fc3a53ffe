"""Style and sector exposure histories.

A history is a long table ``(portfolio_code, history, as_of, series, value)``:
``style`` holds the eight style exposures of the portfolio line of the style
export, ``sector`` the active exposure per sector of the sector-positioning
export (only for portfolios that keep one). An incoming snapshot replaces its
whole date: stored points of a (portfolio, history, date) that has incoming
points are all removed, even series the snapshot lacks, so rerunning the same
snapshot gives the same history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.dates import month_ends_between
from folioscope.functions.percent import pct_decimal, to_double
from folioscope.operators.holdings import _clean_specific
from folioscope.operators.summary import (
    SECTOR_POSITIONING,
    sector_active_exposure,
    style_snapshot,
)
from folioscope.sources.landed import latest_export, report_lines
from folioscope.sources.sinks import read_history, write_history

STYLE = "style"
SECTOR = "sector"
SNAPSHOT_KEYS = ("portfolio_code", "history", "as_of")
POINT_COLUMNS = ("portfolio_code", "history", "as_of", "series", "value")

DEFAULT_START = "2023-01-31"
DEFAULT_END = "2025-06-30"


def _date(d: str | dt.date):
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def incoming_style(report_cells: DataFrame) -> DataFrame:
    """Style points from each winning style export's portfolio line."""
    return style_snapshot(report_cells).select(
        "portfolio_code",
        F.lit(STYLE).alias("history"),
        "as_of",
        F.col("style").alias("series"),
        "value",
    )


def incoming_sector(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Sector points of portfolios that keep a sector history."""
    keeps = portfolio_catalog.filter(F.col("keeps_sector_history")).select("portfolio_code")
    return (
        sector_active_exposure(report_cells.join(keeps, "portfolio_code", "left_semi"))
        .select("portfolio_code", F.lit(SECTOR).alias("history"), "as_of", "series", "value")
    )


def upsert(stored: DataFrame, incoming: DataFrame, keys=SNAPSHOT_KEYS) -> DataFrame:
    """Stored points of untouched dates, unchanged with their repeats, plus every
    incoming point. The anti-join is on the whole date, never on the series."""
    keys = list(keys)
    kept = stored.select(*POINT_COLUMNS).join(
        incoming.select(*keys).distinct(), keys, "left_anti"
    )
    return kept.unionByName(incoming.select(*POINT_COLUMNS))


def store_upsert(stored: DataFrame, incoming: DataFrame, path: str) -> DataFrame:
    """Write the incoming points under ``path`` and return the stored history with them applied.

    Stored points are not copied: ``path`` holds replaced dates only, in a folder per date. A later
    snapshot replaces a portfolio's date alone, and all replaced dates change at once.
    """
    write_history(incoming.withColumn("written_at", F.current_timestamp()), path, SNAPSHOT_KEYS, ("as_of",))
    return upsert(stored, read_history(stored.sparkSession, path, SNAPSHOT_KEYS))


def store_rebuilt(points: DataFrame, history: str, path: str) -> DataFrame:
    """Replace the whole stored history of every portfolio in ``points`` under ``path``
    and return what is stored."""
    points = points.select("*", F.lit(history).alias("history"), F.current_timestamp().alias("written_at"))
    keys = ("history", "portfolio_code")
    write_history(points, path, keys, ("history",))
    stored = read_history(points.sparkSession, path, keys).filter(F.col("history") == history)
    return stored.select("portfolio_code", "as_of", "series", "value")


def stored_points(history_points: DataFrame, history: str) -> DataFrame:
    return history_points.filter(F.col("history") == history).select(*POINT_COLUMNS)


def style_history_upsert(report_cells: DataFrame, history_points: DataFrame) -> DataFrame:
    """Stored style history with each landed style snapshot replacing its date."""
    out = upsert(stored_points(history_points, STYLE), incoming_style(report_cells))
    return out.select("portfolio_code", "as_of", "series", "value")


def sector_history_upsert(
    report_cells: DataFrame, history_points: DataFrame, portfolio_catalog: DataFrame
) -> DataFrame:
    """Stored sector history with each landed sector snapshot replacing its date."""
    out = upsert(
        stored_points(history_points, SECTOR), incoming_sector(report_cells, portfolio_catalog)
    )
    return out.select("portfolio_code", "as_of", "series", "value")


def refresh_incoming(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """All incoming points of non-excluded catalog portfolios."""
    active = portfolio_catalog.filter(~F.col("excluded"))
    codes = active.select("portfolio_code")
    style = incoming_style(report_cells.join(codes, "portfolio_code", "left_semi"))
    sector = incoming_sector(report_cells, active)
    return style.unionByName(sector)


def history_refresh(
    report_cells: DataFrame, history_points: DataFrame, portfolio_catalog: DataFrame
) -> DataFrame:
    """Both histories after applying every landed snapshot, replacing whole dates."""
    return upsert(history_points, refresh_incoming(report_cells, portfolio_catalog))


# Values closer than this count as unchanged.
SAME_VALUE = 1e-9


def refresh_preview(
    report_cells: DataFrame, history_points: DataFrame, portfolio_catalog: DataFrame
) -> DataFrame:
    """Stored points that a refresh would add, remove or change; nothing is written.
    Of several values for one series and date the greatest counts."""
    key = ["portfolio_code", "history", "as_of"]
    incoming = refresh_incoming(report_cells, portfolio_catalog).select(*POINT_COLUMNS)
    stored = history_points.select(*POINT_COLUMNS).join(incoming.select(*key), key, "left_semi")
    both = incoming.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
    sides = both.groupBy(*key, "series").agg(
        F.bool_or("is_new").alias("in_new"),
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("stored_value"),
        F.max(F.when(F.col("is_new"), F.col("value"))).alias("incoming_value"),
    )
    old, new = F.col("stored_value"), F.col("incoming_value")
    differs = (old.isNull() != new.isNull()) | F.coalesce(F.abs(old - new) > SAME_VALUE, F.lit(False))
    change = F.when(~F.col("in_old"), "added").when(~F.col("in_new"), "removed").when(differs, "changed")
    changes = sides.withColumn("change", change).filter(F.col("change").isNotNull())
    return changes.select(*key, "series", "change", "stored_value", "incoming_value")


def month_end_frame(spark: SparkSession, start, end) -> DataFrame:
    """One row per month-end of the range; bounded by the range, so it broadcasts."""
    one = spark.range(1).select(F.explode(month_ends_between(_date(start), _date(end))).alias("as_of"))
    return F.broadcast(one)


def snapshot_scan(
    report_cells: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Winning sector-positioning lines at every month-end of the range, tagged with it."""
    spark = report_cells.sparkSession
    lines = report_lines(report_cells, SECTOR_POSITIONING).join(
        month_end_frame(spark, start, end), "as_of", "left_semi"
    )
    return latest_export(lines).select("portfolio_code", "as_of", "row_no", "headers", "cells")


def sector_history_backfill(
    report_cells: DataFrame, portfolio_catalog: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Date-by-sector active exposure rebuilt from the month-end snapshots of
    portfolios that keep a sector history."""
    spark = report_cells.sparkSession
    keeps = portfolio_catalog.filter(F.col("keeps_sector_history")).select("portfolio_code")
    cells = report_cells.join(keeps, "portfolio_code", "left_semi").join(
        month_end_frame(spark, start, end), "as_of", "left_semi"
    )
    return sector_active_exposure(cells).select("portfolio_code", "as_of", "series", "value")


def backfill_gaps(
    report_cells: DataFrame, portfolio_catalog: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Month-ends of the range without a sector-positioning export, per portfolio
    that keeps a sector history."""
    keeps = portfolio_catalog.filter(F.col("keeps_sector_history"))
    expected = keeps.select(
        "portfolio_code", F.explode(month_ends_between(_date(start), _date(end))).alias("as_of")
    )
    present = report_lines(report_cells, SECTOR_POSITIONING).select("portfolio_code", "as_of")
    return expected.join(present, ["portfolio_code", "as_of"], "left_anti")


def style_history_backfill(report_cells: DataFrame) -> DataFrame:
    """Style history rebuilt from every landed style export."""
    return incoming_style(report_cells).select("portfolio_code", "as_of", "series", "value")


def history_patch(
    history_points: DataFrame,
    holding_rows: DataFrame,
    portfolio_code: str | None = None,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """One portfolio's sector history with one date replaced by the sector active
    weights summed from its stock-specific export. Nothing is written.

    Without arguments the first portfolio and date of the stock-specific
    export (by code, then date) is patched. That target is looked up once as a
    single-row aggregate (partial minimum per task) and then applied as literal
    filters, so both scans below prune row groups instead of joining.
    """
    specific = report_lines(holding_rows, "specific")
    if portfolio_code is None or as_of is None:
        first = specific.agg(F.min(F.struct("portfolio_code", "as_of")).alias("t")).first()
        if first is None or first["t"] is None:
            portfolio_code, as_of = None, None
        else:
            portfolio_code, as_of = first["t"]["portfolio_code"], first["t"]["as_of"]
    is_code = F.col("portfolio_code") == F.lit(portfolio_code)
    is_day = F.col("as_of") == _date(as_of).cast("date")
    rows = _clean_specific(specific.filter(is_code & is_day))
    patch = rows.groupBy("portfolio_code", "as_of", F.col("gics_sector_name").alias("series")).agg(
        to_double(F.coalesce(F.sum(pct_decimal("avg_active_weight")), F.lit(0))).alias("value")
    )
    kept = stored_points(history_points, SECTOR).filter(is_code & ~is_day)
    return kept.select("portfolio_code", "as_of", "series", "value").unionByName(patch)
