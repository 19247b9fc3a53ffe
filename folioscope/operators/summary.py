"""Headline indicators, beta, style exposures and sector positioning.

Summary sheets are label/value exports: ``cells[0]`` is the label and
``cells[1]`` the value. A value is taken from the first line carrying its
label and is parsed only after it has been picked, because the other lines of
a sheet hold free text. A picked plain number that does not parse (an export
with the wrong layout) reads as null rather than failing every portfolio's
dashboard row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.cells import cell_under, well_formed
from folioscope.functions.percent import number_or_null, pct, plain_number
from folioscope.functions.text import delete_substrings
from folioscope.sources.landed import distinct_lines, latest_export, report_lines, winning_lines

PORT_SUM = "port_sum"
RETURN_TABLE = "as_return_table"
BETA = "beta"
FACS = "facs"
FACS_ACTIVE = "facs_activeExp"
SECTOR_POSITIONING = "sector_positioning"

# Header substrings deleted from the style-exposure export, in order.
FACS_PATTERNS = ("FaCS ", " - Active")
# The eight style factors of the risk model, in display order.
STYLES = ("Growth", "Liquidity", "Momentum", "Quality", "Size", "Value", "Volatility", "Yield")
ASSET_ID = "Asset ID"
ASSET_NAME = "Asset Name"
ACTIVE_EXPOSURE = "Active Exposure"
MEAN = "Mean"
# A plain decimal number; any other non-null text marks a percent column.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"

# Summary-sheet labels: output column, label, percent text or plain number.
SUMMARY_METRICS = (
    ("active_share", "Active Share", True),
    ("active_risk", "Active Risk", True),
    ("predicted_beta", "Predicted Beta", False),
)
# Return-table labels of the three return effects (percent text).
RETURN_EFFECTS = (
    ("allocation", "Allocation"),
    ("selection", "Selection"),
    ("currency", "Currency"),
)


def _first_value(label: str) -> Column:
    """Struct holding ``cells[1]`` of the first line labelled ``label``; null if none."""
    ordering = F.when(F.get(F.col("cells"), 0) == label, F.col("row_no"))
    return F.min_by(F.struct(F.get(F.col("cells"), 1).alias("v")), ordering)


def _sheet(report_cells: DataFrame, report: str) -> DataFrame:
    return well_formed(latest_export(report_lines(report_cells, report)))


def summary_figures() -> list[Column]:
    """The figures of a summary sheet from the picked lines, structs with the text in ``v``."""
    return [
        (pct(F.col(f"{name}.v")) if is_pct else number_or_null(F.col(f"{name}.v"))).alias(name)
        for name, _, is_pct in SUMMARY_METRICS
    ]


def return_effects() -> list[Column]:
    """The three return effects from the picked lines of a return table: 0 if the table
    lacks the label, null if there is no table (``has_table`` isn't true)."""
    return [
        F.when(
            F.col("has_table"),
            F.coalesce(pct(F.col(f"{name}.v")), F.when(F.col(name).isNull(), F.lit(0.0))),
        ).alias(name)
        for name, _ in RETURN_EFFECTS
    ]


def _summary_values(report_cells: DataFrame) -> DataFrame:
    firsts = _sheet(report_cells, PORT_SUM).groupBy("portfolio_code", "as_of").agg(
        *[_first_value(label).alias(name) for name, label, _ in SUMMARY_METRICS]
    )
    return firsts.select("portfolio_code", "as_of", *summary_figures())


def _catalog_names(portfolio_catalog: DataFrame, kind: str | None) -> DataFrame:
    cat = portfolio_catalog
    if kind is not None:
        cat = cat.filter(F.col("kind") == kind)
    return cat.select("portfolio_code", "portfolio_name")


def total_portfolio_kpis(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Active share, active risk and predicted beta of each total portfolio and date."""
    values = _summary_values(report_cells).join(
        _catalog_names(portfolio_catalog, "total"), "portfolio_code"
    )
    return values.select(
        "portfolio_code",
        "as_of",
        "portfolio_name",
        *[name for name, _, _ in SUMMARY_METRICS],
    )


def portfolio_kpis(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Headline indicators of each standard portfolio and date.

    The return effects are 0 when the return table lacks the label and null
    when the portfolio has no return table for the date.
    """
    values = _summary_values(report_cells).join(
        _catalog_names(portfolio_catalog, "standard"), "portfolio_code"
    )
    effects = _sheet(report_cells, RETURN_TABLE).groupBy("portfolio_code", "as_of").agg(
        F.lit(True).alias("has_table"),
        *[_first_value(label).alias(name) for name, label in RETURN_EFFECTS],
    )
    out = values.join(effects, ["portfolio_code", "as_of"], "left")
    return out.select(
        "portfolio_code",
        "as_of",
        "portfolio_name",
        *[name for name, _, _ in SUMMARY_METRICS],
        *return_effects(),
    )


def kpi_union(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Standard and total portfolio indicators in one table; totals have no effects."""
    return portfolio_kpis(report_cells, portfolio_catalog).unionByName(
        total_portfolio_kpis(report_cells, portfolio_catalog), allowMissingColumns=True
    )


def beta_summary(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Each portfolio's supplied mean predicted beta per date (no mean is computed)."""
    firsts = _sheet(report_cells, BETA).groupBy("portfolio_code", "as_of").agg(
        _first_value(MEAN).alias("mean")
    )
    out = firsts.join(_catalog_names(portfolio_catalog, None), "portfolio_code", "left")
    return out.select(
        "portfolio_code", "as_of", "portfolio_name", number_or_null(F.col("mean.v")).alias("beta")
    )


def _facs_headers() -> Column:
    return F.transform(F.col("headers"), lambda h: delete_substrings(h, FACS_PATTERNS))


def _display_headers() -> Column:
    """Cleaned header names of the style-exposure export, raw names of the active-exposure export."""
    return F.when(F.col("report") == FACS, _facs_headers()).otherwise(F.col("headers"))


def _columns(lines: DataFrame, headers: Column) -> DataFrame:
    """One row per line and header position: ``col_no``, ``header``, ``cell``."""
    cols = F.transform(
        headers,
        lambda h, i: F.struct(i.alias("col_no"), h.alias("header"), F.get(F.col("cells"), i).alias("cell")),
    )
    return lines.select("*", F.explode(cols).alias("c")).select(
        "*",
        F.col("c.col_no").alias("col_no"),
        F.col("c.header").alias("header"),
        F.col("c.cell").alias("cell"),
    )


def style_snapshot(report_cells: DataFrame) -> DataFrame:
    """The portfolio's own style exposure line (null asset name) of each style export."""
    lines = well_formed(winning_lines(report_lines(report_cells, FACS))).withColumn("ch", _facs_headers())
    own = distinct_lines(lines.filter(cell_under(ASSET_NAME, "ch").isNull()))
    cols = _columns(own, F.col("ch")).filter(F.col("header").isin(list(STYLES)))
    return cols.select(
        "portfolio_code",
        "as_of",
        "row_no",
        F.col("header").alias("style"),
        plain_number("cell").alias("value"),
    )


def asset_exposures(report_cells: DataFrame) -> DataFrame:
    """Per-asset style exposures keyed by asset name from both style exports.

    The style-exposure export's headers are cleaned; the active-exposure
    export keeps its raw headers. The asset ID column is dropped. Exposures
    are numbers; a cell that is not a number (an export with the wrong
    layout) reads as null instead of failing the whole build.
    """
    lines = well_formed(latest_export(report_lines(report_cells, [FACS, FACS_ACTIVE])))
    lines = lines.withColumn("ch", _display_headers()).withColumn("asset_name", cell_under(ASSET_NAME, "ch"))
    cols = _columns(lines, F.col("ch")).filter(~F.col("header").isin(ASSET_ID, ASSET_NAME))
    return cols.select(
        "portfolio_code",
        "as_of",
        "report",
        "row_no",
        "asset_name",
        F.col("header").alias("exposure"),
        number_or_null("cell").alias("value"),
    )


def sector_positioning(report_cells: DataFrame) -> DataFrame:
    """Sector positioning keyed by sector name, every measure column parsed.

    A column is percent text when any of its non-null cells in that export is
    not a plain decimal number; the decision is made per export and column on
    the small per-column aggregate, then joined back.
    """
    lines = well_formed(latest_export(report_lines(report_cells, SECTOR_POSITIONING)))
    cols = _columns(lines, F.col("headers")).filter(F.col("col_no") > 0)
    kinds = cols.groupBy("portfolio_code", "as_of", "col_no").agg(
        F.bool_or(F.col("cell").isNotNull() & ~F.col("cell").rlike(PLAIN_NUMBER)).alias("is_pct")
    )
    typed = cols.join(kinds, ["portfolio_code", "as_of", "col_no"])
    return typed.select(
        "portfolio_code",
        "as_of",
        "row_no",
        F.get(F.col("cells"), 0).alias("name"),
        F.col("header").alias("measure"),
        F.when(F.col("is_pct"), pct("cell")).otherwise(plain_number("cell")).alias("value"),
    )


def sector_active_exposure(report_cells: DataFrame) -> DataFrame:
    """One point per line of each winning sector-positioning export: the sector
    (``cells[0]``) and its active exposure as a fraction."""
    lines = well_formed(latest_export(report_lines(report_cells, SECTOR_POSITIONING)))
    return lines.select(
        "portfolio_code",
        "as_of",
        F.get(F.col("cells"), 0).alias("series"),
        pct(cell_under(ACTIVE_EXPOSURE)).alias("value"),
    )
