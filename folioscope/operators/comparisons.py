"""Comparisons across portfolios, report dates, restated files and stated subtotals.

All sums are exact decimals, so equal figures differ by exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.percent import pct_decimal, to_double
from folioscope.operators.geography import benchmark_assignment
from folioscope.operators.holdings import (
    CASH_SECTOR,
    PCT_COLUMNS,
    SPECIFIC,
    TOP_BOTTOM,
    _asset_rollup_exact,
    _named_lines,
    _zero_sum,
    asset_lines,
)
from folioscope.operators.timeseries import ACTIVE, RETURN_DECOMP, fytd_cells
from folioscope.sources.landed import distinct_lines, latest_export, report_lines, winning_lines

EXPORT_DATE = ("portfolio_code", "as_of")
# Months from the calendar year's start to the fiscal year's start on 1 April.
FISCAL_SHIFT = 3
# Factor reports whose total line states the active return.
FACTOR_REPORTS = ("industry_factor", "style_factor", "country_factor")
TOTAL_LINE = "Total"
ROOT = "/"


def _asset_figures(holding_rows: DataFrame) -> DataFrame:
    """Figures per portfolio, date and asset, whatever the asset's name or sector."""
    return _asset_rollup_exact(holding_rows).groupBy(*EXPORT_DATE, "asset_id").agg(
        F.sum("average_active_weight").alias("active_weight"),
        F.sum("selection").alias("selection"),
        F.sum("total").alias("total"),
    )


def shared_positions(holding_rows: DataFrame) -> DataFrame:
    """Per date and asset, how many portfolios hold it and how many are over- or underweight."""
    weight = F.col("active_weight")
    return _asset_figures(holding_rows).groupBy("as_of", "asset_id").agg(
        F.count("*").alias("n_portfolios"),
        F.count_if(weight > 0).alias("n_overweight"),
        F.count_if(weight < 0).alias("n_underweight"),
        (to_double(F.sum(weight)) / F.count("*")).alias("mean_active_weight"),
    )


def period_contribution(holding_rows: DataFrame) -> DataFrame:
    """What each asset contributed since the portfolio's previous report date of the
    fiscal year, from year-to-date figures.

    Each figure counts at its own date and, negated, at the next one, so the
    difference is one sum per asset instead of a join of two dates.
    """
    figures = _asset_figures(holding_rows)
    year = F.year(F.add_months("as_of", -FISCAL_SHIFT))
    w = Window.partitionBy("portfolio_code", year).orderBy("as_of")
    dates = figures.select(*EXPORT_DATE).distinct().select(
        *EXPORT_DATE, F.lag("as_of").over(w).alias("previous"), F.lead("as_of").over(w).alias("next")
    )
    own = F.struct("as_of", F.col("previous").alias("previous_as_of"), "selection", "total")
    carried = F.struct(
        F.col("next").alias("as_of"),
        F.col("as_of").alias("previous_as_of"),
        (-F.col("selection")).alias("selection"),
        (-F.col("total")).alias("total"),
    )
    parts = figures.join(dates, list(EXPORT_DATE)).select(
        "portfolio_code", "asset_id", F.inline(F.array(own, carried))
    )
    return parts.filter(F.col("as_of").isNotNull()).groupBy(*EXPORT_DATE, "asset_id", "previous_as_of").agg(
        to_double(F.sum("selection")).alias("selection"), to_double(F.sum("total")).alias("total")
    ).select(*EXPORT_DATE, "asset_id", "previous_as_of", "selection", "total")


def restatement_impact(holding_rows: DataFrame) -> DataFrame:
    """Sector figures of each restated stock-specific export and their change from the
    file that it displaced."""
    rows = report_lines(holding_rows, SPECIFIC)
    w = Window.partitionBy(*EXPORT_DATE).orderBy(F.desc("source_file"))
    files = rows.select(*EXPORT_DATE, "source_file").distinct().withColumn("place", F.row_number().over(w))
    pairs = files.filter("place <= 2").groupBy(*EXPORT_DATE).agg(
        F.max("source_file").alias("current_file"), F.min("source_file").alias("displaced_file")
    ).filter("current_file <> displaced_file")
    lines = rows.join(pairs, list(EXPORT_DATE)).filter("source_file IN (current_file, displaced_file)")
    is_current = F.col("source_file") == F.col("current_file")

    def figures(name: str, column: str) -> list[Column]:
        value = pct_decimal(column)
        change = F.when(is_current, value).otherwise(-value)
        return [
            to_double(_zero_sum(F.when(is_current, value))).alias(name),
            to_double(_zero_sum(change)).alias(f"{name}_change"),
        ]

    sector = F.coalesce("gics_sector_name", F.lit(CASH_SECTOR)).alias("gics_sector_name")
    return distinct_lines(_named_lines(lines)).groupBy(*EXPORT_DATE, sector, "current_file", "displaced_file").agg(
        *figures("active_weight", "avg_active_weight"),
        *figures("specific", "cum_specific"),
        *figures("total_active", "cum_active_return"),
    )


def subtotal_check(holding_rows: DataFrame) -> DataFrame:
    """Each stated sector subtotal beside the sum of its export's own lines."""
    lines = latest_export(holding_rows).filter("asset_name IS NOT NULL AND gics_sector_name IS NOT NULL")
    is_subtotal = F.col("asset_name") == F.concat("gics_sector_name", F.lit(" Total"))
    group = [*EXPORT_DATE, "report", "gics_sector_name"]
    sums = lines.filter(~is_subtotal).groupBy(*group).agg(
        *[F.sum(pct_decimal(c)).alias(f"sum_{c}") for c in PCT_COLUMNS]
    )

    def exact(c: Column) -> Column:
        return c.cast("decimal(36,14)")

    measures = F.array(*[
        F.struct(
            F.lit(c).alias("measure"),
            exact(pct_decimal(c)).alias("stated"),
            exact(F.coalesce(F.col(f"sum_{c}"), F.lit(0))).alias("summed"),
        )
        for c in PCT_COLUMNS
    ])
    found = lines.filter(is_subtotal).join(sums, group, "left").select(*group, "row_no", F.inline(measures))
    return found.select(
        *EXPORT_DATE,
        "report",
        "row_no",
        "measure",
        "gics_sector_name",
        to_double("stated").alias("stated"),
        to_double("summed").alias("summed"),
        to_double(F.col("stated") - F.col("summed")).alias("difference"),
    )


def portfolio_overlap(
    holding_rows: DataFrame, portfolio_catalog: DataFrame, benchmark_groups: DataFrame
) -> DataFrame:
    """Per date, the assets that two portfolios of one benchmark group both hold, and the
    weight they have in common: the smaller of both weights, added up over those assets.

    Holdings meet on date, benchmark and asset, so the work spreads over all assets. The
    pairs of an asset are added up in the task that finds them before they are exchanged.
    """
    groups = benchmark_assignment(portfolio_catalog, benchmark_groups).select("portfolio_code", "benchmark").distinct()
    held = asset_lines(holding_rows).groupBy(*EXPORT_DATE, "asset_id").agg(
        F.sum(pct_decimal("avg_portfolio_weight")).alias("weight")
    ).filter("weight > 0").join(groups, "portfolio_code")

    def side(name: str) -> DataFrame:
        return held.select(
            "as_of", "benchmark", "asset_id",
            F.col("portfolio_code").alias(f"portfolio_{name}"), F.col("weight").alias(f"weight_{name}"),
        )

    shared = side("a").join(side("b"), ["as_of", "benchmark", "asset_id"]).filter("portfolio_a < portfolio_b")
    return shared.groupBy("as_of", "benchmark", "portfolio_a", "portfolio_b").agg(
        F.count("*").alias("n_shared"), to_double(F.sum(F.least("weight_a", "weight_b"))).alias("overlap")
    )


def active_return_check(holding_rows: DataFrame, factor_rows: DataFrame, report_cells: DataFrame) -> DataFrame:
    """The fiscal-year active return that each of six exports states for a portfolio and
    date, and its difference from the return decomposition's figure.

    A figure stands on one line of its export, so only those lines are exchanged.
    """
    key = [*EXPORT_DATE, "report"]

    def stated(lines: DataFrame, is_stated: Column, text: str) -> DataFrame:
        found = winning_lines(lines).filter(is_stated)
        return found.groupBy(*key).agg(F.max_by(text, "row_no").alias("text"))

    holdings = stated(
        report_lines(holding_rows, [SPECIFIC, TOP_BOTTOM]), F.col("asset_name").isNull(), "cum_active_return"
    )
    is_total = (F.col("source_of_return") == TOTAL_LINE) & (F.col("parent_node") == ROOT)
    factors = stated(report_lines(factor_rows, FACTOR_REPORTS), is_total, "contribution")
    decomposition = fytd_cells(report_cells).filter(F.col("factor") == ACTIVE).groupBy(*EXPORT_DATE).agg(
        F.max("cell").alias("text")
    ).select(*EXPORT_DATE, F.lit(RETURN_DECOMP).alias("report"), "text")
    figures = holdings.unionByName(factors).unionByName(decomposition).select(
        *key, pct_decimal("text").alias("figure")
    )
    export_date = Window.partitionBy(*EXPORT_DATE)
    base = F.max(F.when(F.col("report") == RETURN_DECOMP, F.col("figure"))).over(export_date)
    return figures.select(
        *key, to_double("figure").alias("active_return"), to_double(F.col("figure") - base).alias("difference")
    )
