"""Daily factor series: return decomposition, forecast risk and the return time series.

These exports are variable-width (``report_cells``): the first column holds a
``yyyy-MM-dd`` date, the first four lines are statistics (Mean, Std Dev, Min,
Max), and each further column is one factor measure in percent text. Monthly
figures are **sampled** on each month's latest observed date, never summed or
compounded, so the months need not add up to the year-to-date total.

Per-line work uses array functions on the line itself (no shuffle); the few
per-export choices (a month's latest date, an export's last line) aggregate
the keys alone and join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.cells import well_formed
from folioscope.functions.dates import month_ends_between, parse_iso_date
from folioscope.functions.percent import pct
from folioscope.functions.text import delete_substrings
from folioscope.sources.landed import distinct_lines, report_lines, winning_lines

RETURN_DECOMP = "factors_return_decomp_by_factor"
FACTOR_RISK = "factors_risk"
RETURN_SERIES = "time_series_return_attr"

# Lines before this position are the export's statistics lines.
FIRST_DATA_ROW = 4

# Substrings deleted from headers, in order, per report.
RETURN_DECOMP_PATTERNS = (" Net Contribution ", "Return", "% ", "(", ")")
FACTOR_RISK_PATTERNS = ("Net Period Forecast ", " Active Risk Contribution", " Risk")
RETURN_SERIES_PATTERNS = ("Net", "Period", "[", "] ")

PERIOD_SUFFIX = " Period"
CUMULATIVE_SUFFIX = " Period Cumulative"
ACTIVE = "Active"
TOTAL_PERIOD = "Total FYTD"
# Labels of the statistics lines of the return time series.
STATISTICS = ("Mean", "Std Dev", "Min", "Max")
BENCHMARK = "Benchmark"


def clean_header_array(patterns: tuple[str, ...], headers: str = "headers") -> Column:
    return F.transform(F.col(headers), lambda h: delete_substrings(h, patterns))


def _data_lines(report_cells: DataFrame, report: str) -> DataFrame:
    """Winning export's lines after the statistics lines, malformed lines dropped;
    repeated landings of a line are still there."""
    lines = winning_lines(report_lines(report_cells, report))
    return well_formed(lines.filter(F.col("row_no") >= FIRST_DATA_ROW))


def _month_end_lines(report_cells: DataFrame, report: str) -> DataFrame:
    """Lines on each month's latest observed date; ties all kept. Sampling comes before
    the de-duplication, which then shuffles about one line in twenty."""
    lines = _data_lines(report_cells, report).withColumn(
        "date", parse_iso_date(F.get(F.col("cells"), 0))
    )
    lines = lines.filter(F.col("date").isNotNull()).withColumn(
        "period", F.trunc("date", "month")
    )
    latest = lines.groupBy("portfolio_code", "as_of", "period").agg(F.max("date").alias("date"))
    return distinct_lines(lines.join(latest, ["portfolio_code", "as_of", "period", "date"], "left_semi"))


def _last_line(lines: DataFrame) -> DataFrame:
    """The kept line with the greatest row_no of every export."""
    last = lines.groupBy("portfolio_code", "as_of").agg(F.max("row_no").alias("row_no"))
    return lines.join(last, ["portfolio_code", "as_of", "row_no"], "left_semi")


def month_end_sample(report_cells: DataFrame) -> DataFrame:
    """Return-decomposition lines kept by monthly sampling, with the month's first day."""
    return _month_end_lines(report_cells, RETURN_DECOMP).select(
        "portfolio_code", "as_of", "row_no", "date", "period"
    )


def _strip_suffix(h: Column, n: int) -> Column:
    return h.substr(F.lit(1), F.length(h) - F.lit(n))


def _measure_columns(lines: DataFrame) -> DataFrame:
    """One row per line and column whose cleaned header ends in a period measure."""
    cleaned = clean_header_array(RETURN_DECOMP_PATTERNS)
    cols = F.transform(
        cleaned,
        lambda h, i: F.struct(h.alias("header"), F.get(F.col("cells"), i).alias("cell")),
    )
    exploded = lines.select("*", F.explode(cols).alias("c")).select(
        "*", F.col("c.header").alias("header"), F.col("c.cell").alias("cell")
    )
    h = F.col("header")
    is_cum, is_period = h.endswith(CUMULATIVE_SUFFIX), h.endswith(PERIOD_SUFFIX)
    return exploded.select(
        "*",
        F.when(is_cum, F.lit("Cumulative")).when(is_period, F.lit("Period")).alias("measure"),
        F.when(is_cum, _strip_suffix(h, len(CUMULATIVE_SUFFIX)))
        .when(is_period, _strip_suffix(h, len(PERIOD_SUFFIX)))
        .alias("factor"),
    ).filter(F.col("measure").isNotNull())


def select_measures(report_cells: DataFrame) -> DataFrame:
    """Per line and factor column, the period or cumulative cell text, by header suffix."""
    m = _measure_columns(distinct_lines(_data_lines(report_cells, RETURN_DECOMP)))
    return m.select("portfolio_code", "as_of", "row_no", "factor", "measure", "cell")


def return_decomposition(report_cells: DataFrame) -> DataFrame:
    """Sampled monthly period contribution per factor with the line's active
    cumulative return, plus a ``Total FYTD`` row per factor holding its cumulative
    value on the export's last kept line."""
    lines = _month_end_lines(report_cells, RETURN_DECOMP)
    cleaned = clean_header_array(RETURN_DECOMP_PATTERNS)
    lines = lines.withColumn("ch", cleaned)
    lines = lines.withColumn(
        "active_cum",
        F.get(F.col("cells"), F.array_position("ch", ACTIVE + CUMULATIVE_SUFFIX).cast("int") - 1),
    )
    factors = F.filter(
        F.transform(
            F.col("ch"),
            lambda h, i: F.when(
                h.endswith(PERIOD_SUFFIX),
                F.struct(
                    _strip_suffix(h, len(PERIOD_SUFFIX)).alias("factor"),
                    F.get(F.col("cells"), i).alias("period_cell"),
                ),
            ),
        ),
        lambda s: s.isNotNull(),
    )
    rows = lines.select(
        "portfolio_code", "as_of", "row_no", "period", "ch", "cells", "active_cum",
        F.explode(factors).alias("f"),
    ).withColumn("factor", F.col("f.factor"))
    monthly = rows.select(
        "portfolio_code",
        "as_of",
        F.date_format("period", "yyyy-MM-dd").alias("period"),
        F.lit(False).alias("is_total"),
        "factor",
        pct("f.period_cell").alias("value"),
        pct("active_cum").alias("active_cumulative"),
    )
    last = _last_line(rows)
    cum_cell = F.get(
        F.col("cells"),
        F.array_position("ch", F.concat(F.col("factor"), F.lit(CUMULATIVE_SUFFIX))).cast("int") - 1,
    )
    total = last.select(
        "portfolio_code",
        "as_of",
        F.lit(TOTAL_PERIOD).alias("period"),
        F.lit(True).alias("is_total"),
        "factor",
        pct(cum_cell).alias("value"),
        pct("active_cum").alias("active_cumulative"),
    )
    return monthly.unionByName(total)


def fytd_cells(report_cells: DataFrame) -> DataFrame:
    """Each factor's cumulative ``cell`` on the last kept line."""
    last = _last_line(_month_end_lines(report_cells, RETURN_DECOMP))
    m = _measure_columns(last).filter(F.col("measure") == "Cumulative")
    return m.select("portfolio_code", "as_of", "factor", "cell")


def fytd_contribution(report_cells: DataFrame) -> DataFrame:
    """Each factor's year-to-date contribution: its cumulative cell on the last kept line."""
    return fytd_cells(report_cells).select("portfolio_code", "as_of", "factor", pct("cell").alias("contribution"))


def _risk_columns(lines: DataFrame) -> DataFrame:
    cleaned = clean_header_array(FACTOR_RISK_PATTERNS)
    cols = F.transform(
        cleaned,
        lambda h, i: F.struct(i.alias("col_no"), h.alias("factor"), F.get(F.col("cells"), i).alias("cell")),
    )
    return (
        lines.select("*", F.explode(cols).alias("c"))
        .filter(F.col("c.col_no") > 0)
        .select("*", F.col("c.factor").alias("factor"), F.col("c.cell").alias("cell"))
    )


def risk_decomposition(report_cells: DataFrame) -> DataFrame:
    """Sampled monthly forecast active risk contribution per factor."""
    lines = _month_end_lines(report_cells, FACTOR_RISK)
    return _risk_columns(lines).select(
        "portfolio_code",
        "as_of",
        F.col("period").alias("month"),
        "row_no",
        "factor",
        pct("cell").alias("value"),
    )


def latest_risk(report_cells: DataFrame) -> DataFrame:
    """Each factor's contribution on the last monthly sample, 'Active' included."""
    last = _last_line(_month_end_lines(report_cells, FACTOR_RISK))
    return _risk_columns(last).select(
        "portfolio_code", "as_of", "factor", pct("cell").alias("contribution")
    )


def return_series(report_cells: DataFrame) -> DataFrame:
    """The daily return series without statistics lines; columns from 'Benchmark'
    rightwards parsed as percent text."""
    lines = distinct_lines(well_formed(winning_lines(report_lines(report_cells, RETURN_SERIES))))
    label = F.get(F.col("cells"), 0)
    stats = F.lit(False)
    for s in STATISTICS:
        stats = stats | label.contains(s)
    lines = lines.withColumn("date", parse_iso_date(label)).filter(
        F.col("date").isNotNull() & ~stats
    )
    cleaned = clean_header_array(RETURN_SERIES_PATTERNS)
    lines = lines.withColumn("ch", cleaned).withColumn(
        "bmk", F.array_position("ch", BENCHMARK).cast("int") - 1
    )
    cols = F.transform(
        F.col("ch"),
        lambda h, i: F.struct(i.alias("col_no"), h.alias("series"), F.get(F.col("cells"), i).alias("text")),
    )
    ex = lines.select("*", F.explode(cols).alias("c")).filter(F.col("c.col_no") > 0)
    parsed = (F.col("bmk") >= 0) & (F.col("c.col_no") >= F.col("bmk"))
    return ex.select(
        "portfolio_code",
        "as_of",
        "date",
        "row_no",
        F.col("c.series").alias("series"),
        F.col("c.text").alias("text"),
        F.when(parsed, pct(F.col("c.text"))).alias("value"),
    )


def month_end_calendar(history_points: DataFrame) -> DataFrame:
    """Month-ends per portfolio over the span of its stored history."""
    span = history_points.groupBy("portfolio_code").agg(
        F.min("as_of").alias("start"), F.max("as_of").alias("end")
    )
    return span.select(
        "portfolio_code", F.explode(month_ends_between("start", "end")).alias("month_end")
    )
