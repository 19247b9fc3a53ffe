"""Report builds: every report of every portfolio and date as named lazy frames,
written in one job per report (not per portfolio), plus the history updates.

Standard portfolios get the full set; total portfolios a reduced one (style
history, asset exposures, sector positioning and their indicator row).
Excluded portfolios are left out of the portfolio reports but not of the
country comparison, which has its own membership rule.

All reports read one shared layer: the landed lines that count, chosen and freed of
repeats once and written by report, so that a report scans its own lines only.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators import attribution, geography, history, holdings, summary, timeseries
from folioscope.plans import published
from folioscope.plans.steps import Steps
from folioscope.sources.landed import settled
from folioscope.sources.sheets import sheet_sizes
from folioscope.sources.sinks import write_csv_by, written_lines
from folioscope.sources.tables import LANDED_TABLES, dealt


@dataclass(frozen=True)
class LandedTables:
    """The landed report tables and dimensions a build reads."""

    portfolio_catalog: DataFrame
    holding_rows: DataFrame
    factor_rows: DataFrame
    report_cells: DataFrame
    country_nodes: DataFrame
    history_points: DataFrame

    def scoped(self, portfolios: DataFrame) -> "LandedTables":
        """The same tables restricted to the given portfolio codes (a semi-join
        against the catalog slice)."""
        codes = portfolios.select("portfolio_code")

        def keep(df: DataFrame) -> DataFrame:
            return df.join(codes, "portfolio_code", "left_semi")

        return LandedTables(
            self.portfolio_catalog.join(codes, "portfolio_code", "left_semi"),
            keep(self.holding_rows),
            keep(self.factor_rows),
            keep(self.report_cells),
            keep(self.country_nodes),
            keep(self.history_points),
        )

    def on(self, as_of) -> "LandedTables":
        """The report tables of one reporting date (the stored history is kept whole)."""
        day = F.lit(as_of).cast("date")

        def keep(df: DataFrame) -> DataFrame:
            return df.filter(F.col("as_of") == day)

        return LandedTables(
            self.portfolio_catalog,
            keep(self.holding_rows),
            keep(self.factor_rows),
            keep(self.report_cells),
            keep(self.country_nodes),
            self.history_points,
        )


    def settled(self, path: str, steps: Steps) -> "LandedTables":
        """The same tables with the lines that count only, written under ``path`` once for
        all reports. A build that goes on after a stop reads what is there."""
        tables = {name: getattr(self, name) for name in LANDED_TABLES}

        def write(name: str) -> None:
            lines = settled(tables[name])
            by_report = ["report"] if "report" in lines.columns else []
            clustered = lines.hint("rebalance", *map(F.col, by_report))
            clustered.write.mode("overwrite").partitionBy(*by_report).parquet(f"{path}/{name}")

        steps.run({f"settle {name}": partial(write, name) for name in tables})
        spark = self.report_cells.sparkSession
        read = {name: spark.read.schema(settled(df).schema).parquet(f"{path}/{name}") for name, df in tables.items()}
        return replace(self, **read)


def _portfolios(catalog: DataFrame, kind: str) -> DataFrame:
    return catalog.filter((F.col("kind") == kind) & ~F.col("excluded"))


def standard_reports(t: LandedTables) -> dict[str, DataFrame]:
    """Every report of the non-excluded standard portfolios, by output name."""
    s = t.scoped(_portfolios(t.portfolio_catalog, "standard"))
    cat = s.portfolio_catalog
    return {
        "facs_final": history.style_history_upsert(s.report_cells, s.history_points),
        "facs": summary.asset_exposures(s.report_cells.filter(F.col("report") == summary.FACS)),
        "factors_return_decomp_by_factor": timeseries.return_decomposition(s.report_cells),
        "factors_return_decomp_by_factor_single": timeseries.fytd_contribution(s.report_cells),
        "factors_risk": timeseries.risk_decomposition(s.report_cells),
        "factors_risk_single": timeseries.latest_risk(s.report_cells),
        "risk_summary": attribution.risk_summary(s.report_cells),
        "industry_attribution": attribution.industry_attribution(s.factor_rows),
        "style_attribution": attribution.style_attribution(s.factor_rows),
        "country_attribution": attribution.country_attribution(s.factor_rows, cat),
        "specific": holdings.specific_report(s.holding_rows),
        "stock_selection": holdings.stock_selection(s.holding_rows),
        "attribution_matrix": holdings.attribution_matrix(s.holding_rows, cat),
        "attribution_matrix_domestic": holdings.attribution_matrix(s.holding_rows, cat, domestic=True),
        "top_ten": holdings.top_ten(s.holding_rows),
        "bottom_ten": holdings.bottom_ten(s.holding_rows),
        "sector_positioning": summary.sector_positioning(s.report_cells),
        "sector_active_weight": history.sector_history_upsert(s.report_cells, s.history_points, cat),
        "facs_activeExp": summary.asset_exposures(
            s.report_cells.filter(F.col("report") == summary.FACS_ACTIVE)
        ),
        "time_series_return_attr": timeseries.return_series(s.report_cells),
        "fill_in": summary.portfolio_kpis(s.report_cells, cat),
        "beta": summary.beta_summary(s.report_cells, cat),
    }


def total_reports(t: LandedTables) -> dict[str, DataFrame]:
    """The reduced report set of the non-excluded total portfolios."""
    s = t.scoped(_portfolios(t.portfolio_catalog, "total"))
    return {
        "facs_final": history.style_history_upsert(s.report_cells, s.history_points),
        "facs": summary.asset_exposures(s.report_cells.filter(F.col("report") == summary.FACS)),
        "sector_positioning": summary.sector_positioning(s.report_cells),
        "fill_in": summary.total_portfolio_kpis(s.report_cells, s.portfolio_catalog),
    }


def write_reports(reports: dict[str, DataFrame], path: str, steps: Steps) -> DataFrame:
    """Write each report as CSV with a header line under ``<path>/report=<report>/``, one
    folder per portfolio, and return ``(report, portfolio_code, n_rows)`` read back."""

    def write(name: str) -> None:
        write_csv_by(dealt(reports[name], ["portfolio_code"]), f"{path}/report={name}", ["portfolio_code"])

    steps.run({f"write {name}": partial(write, name) for name in reports})
    return written_lines(next(iter(reports.values())).sparkSession, path, ["report", "portfolio_code"])


def update_histories(t: LandedTables, store: str) -> DataFrame:
    """Apply every landed snapshot of the non-excluded catalog portfolios to the stored
    histories, writing only the touched (portfolio, history, date) partitions under
    ``store``; returns the full histories."""
    incoming = history.refresh_incoming(t.report_cells, t.portfolio_catalog)
    return history.store_upsert(t.history_points, incoming, store)


def build_reports(t: LandedTables, kind: str, root: str) -> DataFrame:
    """Write all reports of the portfolios of one kind and update their histories under ``root``.

    Called again with the ``root`` of a build that stopped, it goes on with the steps that are missing.
    Returns ``(report, portfolio_code, n_rows)`` of all written reports.
    """
    steps = Steps(t.report_cells.sparkSession, root)
    lines = t.scoped(t.portfolio_catalog.filter(F.col("kind") == kind)).settled(f"{root}/lines", steps)
    reports = standard_reports(lines) if kind == "standard" else total_reports(lines)
    counts = write_reports(reports, f"{root}/reports", steps)
    steps.run(
        {
            "update histories": partial(update_histories, lines, f"{root}/history"),
            "publish risk sheets": partial(published.risk_sheets, lines.report_cells, t.portfolio_catalog, f"{root}/port_sum"),
        }
    )
    sheets = sheet_sizes(steps.spark, f"{root}/port_sum/sheets", ["portfolio_code"])
    return counts.unionByName(sheets.withColumn("report", F.lit("port_sum")))


def country_tables(t: LandedTables, benchmark_groups, country_codes, region_order, current, prior) -> DataFrame:
    """The country comparison of every benchmark group for two dates."""
    return geography.country_comparison(
        t.portfolio_catalog, benchmark_groups, t.country_nodes, country_codes, region_order, current, prior
    )
