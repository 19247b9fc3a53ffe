"""Holdings reports: the stock-specific export (``specific``) and the top and
bottom contributor export (``factors_top_bottom_by_factor``).

Both arrive as ``holding_rows``: one line per asset with period counts and
percent-text measures, plus sector subtotal lines (``<Sector> Total``) and a
portfolio line with no name. Cleaning drops those lines; the breakdowns then
sum exact decimals per portfolio, date and sector or asset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.percent import pct, pct_decimal, to_double
from folioscope.sources.landed import latest_export, report_lines

SPECIFIC = "specific"
TOP_BOTTOM = "factors_top_bottom_by_factor"

# Percent-text measures of the holdings exports, in export order.
PCT_COLUMNS = (
    "avg_portfolio_weight",
    "avg_active_weight",
    "cum_active_return",
    "cum_country",
    "cum_industry",
    "cum_risk_indices",
    "cum_specific",
    "cum_currency",
    "cum_world",
)

# Label for holdings without a sector.
CASH_SECTOR = "Cash & Others"
# Sector of cash lines in the top and bottom contributor export.
CASH = "Cash"
# Marker of subtotal lines; a case-sensitive substring of the asset name.
SUBTOTAL_MARK = "Total"

# Holding status labels.
BMK_HELD = "Bmk Stock Held"
BMK_NOT_HELD = "Bmk Stock Not Held"
OUT_OF_BMK = "Out of Bmk Stock"


def parse_percents(holding_rows: DataFrame) -> DataFrame:
    """Every holdings line with its nine percent measures as fractions.

    All lines are kept, repeats and restated exports included.
    """
    return holding_rows.select(
        "portfolio_code",
        "as_of",
        "report",
        "source_file",
        "row_no",
        *[pct(c).alias(c) for c in PCT_COLUMNS],
    )


def _named_lines(df: DataFrame, subtotal_mark: str = SUBTOTAL_MARK) -> DataFrame:
    name = F.col("asset_name")
    return df.filter(name.isNotNull() & ~name.contains(subtotal_mark))


def drop_subtotals(holding_rows: DataFrame, subtotal_mark: str = SUBTOTAL_MARK) -> DataFrame:
    """Ranking input: the winning top-bottom export without subtotal or unnamed lines."""
    rows = _named_lines(latest_export(report_lines(holding_rows, TOP_BOTTOM)), subtotal_mark)
    return rows.select(
        "portfolio_code",
        "as_of",
        "row_no",
        "asset_id",
        "asset_name",
        "gics_sector_name",
        "periods_in_portfolio",
        "periods_in_benchmark",
        pct("avg_active_weight").alias("avg_active_weight"),
        pct("cum_specific").alias("cum_specific"),
        pct("cum_active_return").alias("cum_active_return"),
    )


def _clean_specific(holding_rows: DataFrame, subtotal_mark: str = SUBTOTAL_MARK) -> DataFrame:
    rows = _named_lines(latest_export(report_lines(holding_rows, SPECIFIC)), subtotal_mark)
    return rows.withColumn(
        "gics_sector_name", F.coalesce(F.col("gics_sector_name"), F.lit(CASH_SECTOR))
    )


def holdings_clean(holding_rows: DataFrame, subtotal_mark: str = SUBTOTAL_MARK) -> DataFrame:
    """The winning stock-specific export: named lines only, percents parsed,
    a missing sector labelled as cash."""
    return _clean_specific(holding_rows, subtotal_mark).select(
        "portfolio_code",
        "as_of",
        "row_no",
        "asset_name",
        "gics_sector_name",
        "periods_in_portfolio",
        "periods_in_benchmark",
        *[pct(c).alias(c) for c in PCT_COLUMNS],
    )


def status_of(periods_in_portfolio: Column, periods_in_benchmark: Column) -> Column:
    """Holding status from the period counts; a null count is not zero."""
    return (
        F.when(periods_in_benchmark == 0, F.lit(OUT_OF_BMK))
        .when(periods_in_portfolio == 0, F.lit(BMK_NOT_HELD))
        .otherwise(F.lit(BMK_HELD))
    )


def holding_status(holding_rows: DataFrame) -> DataFrame:
    """Each cleaned holding classified as held, not held, or outside the benchmark."""
    return _clean_specific(holding_rows).select(
        "portfolio_code",
        "as_of",
        "row_no",
        "asset_name",
        "gics_sector_name",
        status_of(F.col("periods_in_portfolio"), F.col("periods_in_benchmark")).alias("status"),
    )


def specific_report(holding_rows: DataFrame) -> DataFrame:
    """Each cleaned holding with all its measures and its status."""
    status = status_of(F.col("periods_in_portfolio"), F.col("periods_in_benchmark"))
    return holdings_clean(holding_rows).withColumn("status", status)


def _zero_sum(c: Column) -> Column:
    """Sum that is 0, not null, when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0))


def stock_selection(holding_rows: DataFrame) -> DataFrame:
    """Stock-specific return per portfolio, date and sector, split by holding status."""
    lines = _clean_specific(holding_rows).select(
        "portfolio_code",
        "as_of",
        "gics_sector_name",
        status_of(F.col("periods_in_portfolio"), F.col("periods_in_benchmark")).alias("status"),
        pct_decimal("cum_specific").alias("x"),
    )
    sums = lines.groupBy("portfolio_code", "as_of", "gics_sector_name").agg(
        *[
            _zero_sum(F.when(F.col("status") == s, F.col("x"))).alias(n)
            for s, n in (
                (BMK_HELD, "bmk_stock_held"),
                (BMK_NOT_HELD, "bmk_stock_not_held"),
                (OUT_OF_BMK, "out_of_bmk_stock"),
            )
        ]
    )
    return sums.select(
        "portfolio_code",
        "as_of",
        "gics_sector_name",
        to_double("bmk_stock_held").alias("bmk_stock_held"),
        to_double("bmk_stock_not_held").alias("bmk_stock_not_held"),
        to_double("out_of_bmk_stock").alias("out_of_bmk_stock"),
        to_double(
            F.col("bmk_stock_held") + F.col("bmk_stock_not_held") + F.col("out_of_bmk_stock")
        ).alias("grand_total"),
    )


# Sector attribution measures: output name and the holdings column summed.
MATRIX_MEASURES = (
    ("avg_act_weight", "avg_active_weight"),
    ("country", "cum_country"),
    ("industry", "cum_industry"),
    ("style", "cum_risk_indices"),
    ("specific", "cum_specific"),
    ("currency", "cum_currency"),
    ("world", "cum_world"),
    ("total_active", "cum_active_return"),
)
# Domestic portfolios carry no currency or world contribution.
DOMESTIC_DROPPED = ("currency", "world")


def attribution_matrix(
    holding_rows: DataFrame, portfolio_catalog: DataFrame, domestic: bool = False
) -> DataFrame:
    """Per portfolio, date and sector: active weight and each source's contribution.

    ``total_active`` is the supplied active return, not the sum of the parts.
    ``domestic`` selects the domestic portfolios and drops currency and world.
    """
    measures = [
        (n, c) for n, c in MATRIX_MEASURES if not (domestic and n in DOMESTIC_DROPPED)
    ]
    chosen = portfolio_catalog.filter(F.col("domestic") == F.lit(domestic)).select("portfolio_code")
    rows = _clean_specific(holding_rows.join(chosen, "portfolio_code", "left_semi"))
    sums = rows.groupBy("portfolio_code", "as_of", "gics_sector_name").agg(
        *[_zero_sum(pct_decimal(c)).alias(n) for n, c in measures]
    )
    return sums.select(
        "portfolio_code",
        "as_of",
        "gics_sector_name",
        *[to_double(n).alias(n) for n, _ in measures],
    )


def asset_lines(holding_rows: DataFrame) -> DataFrame:
    """Asset lines of the winning top-bottom export, without cash and subtotals."""
    rows = _named_lines(latest_export(report_lines(holding_rows, TOP_BOTTOM)))
    return rows.filter(
        F.col("asset_id").isNotNull()
        & F.col("gics_sector_name").isNotNull()
        & (F.col("gics_sector_name") != F.lit(CASH))
    )


def _asset_rollup_exact(holding_rows: DataFrame) -> DataFrame:
    """Asset rollup with exact decimal sums, for ranking on the exact value."""
    return asset_lines(holding_rows).groupBy(
        "portfolio_code",
        "as_of",
        "asset_id",
        "asset_name",
        F.col("gics_sector_name").alias("gics_sector"),
    ).agg(
        _zero_sum(F.col("periods_in_portfolio")).cast("long").alias("periods_in_portfolio"),
        _zero_sum(F.col("periods_in_benchmark")).cast("long").alias("periods_in_benchmark"),
        _zero_sum(pct_decimal("avg_active_weight")).alias("average_active_weight"),
        _zero_sum(pct_decimal("cum_specific")).alias("selection"),
        _zero_sum(pct_decimal("cum_active_return")).alias("total"),
    )


ROLLUP_COLUMNS = (
    "asset_id",
    "asset_name",
    "gics_sector",
    "periods_in_portfolio",
    "periods_in_benchmark",
)


def _rollup_out(df: DataFrame, *lead: str) -> DataFrame:
    return df.select(
        "portfolio_code",
        "as_of",
        *lead,
        *ROLLUP_COLUMNS,
        to_double("average_active_weight").alias("average_active_weight"),
        to_double("selection").alias("selection"),
        to_double("total").alias("total"),
    )


def asset_rollup(holding_rows: DataFrame) -> DataFrame:
    """One row per asset of the winning top-bottom export, cash excluded, with
    summed period counts, active weight, selection and total contribution."""
    return _rollup_out(_asset_rollup_exact(holding_rows))


def _ranked(holding_rows: DataFrame, largest: bool, n: int) -> DataFrame:
    order = F.col("total").desc() if largest else F.col("total").asc()
    w = Window.partitionBy("portfolio_code", "as_of").orderBy(
        order, F.col("asset_id"), F.col("asset_name"), F.col("gics_sector")
    )
    ranked = _asset_rollup_exact(holding_rows).withColumn("rank", F.row_number().over(w))
    # A rank filter plans as a per-partition group limit before the shuffle,
    # so a large portfolio sends only its top rows.
    return _rollup_out(ranked.filter(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")), "rank")


def top_ten(holding_rows: DataFrame, n: int = 10) -> DataFrame:
    """The assets with the largest total contribution, whatever its sign."""
    return _ranked(holding_rows, largest=True, n=n)


def bottom_ten(holding_rows: DataFrame, n: int = 10) -> DataFrame:
    """The assets with the smallest total contribution, ascending."""
    return _ranked(holding_rows, largest=False, n=n)
