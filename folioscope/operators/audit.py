"""Landing audits and header naming.

``winning_exports`` and ``landed_gaps`` look across all four landed tables:
which file of each export counts, how many arrived, and which catalog reports
never landed for a portfolio and date. ``clean_headers`` lists the short
measure name of every raw header of the variable-width reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.text import delete_substrings
from folioscope.operators.summary import FACS_PATTERNS
from folioscope.operators.timeseries import (
    FACTOR_RISK_PATTERNS,
    RETURN_DECOMP_PATTERNS,
    RETURN_SERIES_PATTERNS,
)

# The country-exposure export lands in its own table without a report column.
COUNTRY_REPORT = "country_exposure"
# Catalog reports that are only archived as check copies and never landed.
NEVER_LANDED = ("as_return_decomp", "as_return_attribution")

# Header substrings deleted per report, in order.
HEADER_PATTERNS = {
    "facs": FACS_PATTERNS,
    "factors_return_decomp_by_factor": RETURN_DECOMP_PATTERNS,
    "factors_risk": FACTOR_RISK_PATTERNS,
    "time_series_return_attr": RETURN_SERIES_PATTERNS,
}


def landed_lines(
    holding_rows: DataFrame, factor_rows: DataFrame, report_cells: DataFrame, country_nodes: DataFrame
) -> DataFrame:
    """Line keys of all four landed tables in one frame."""
    cols = ["portfolio_code", "as_of", "report", "source_file", "row_no", "loaded_at"]
    country = country_nodes.withColumn("report", F.lit(COUNTRY_REPORT))
    out = holding_rows.select(*cols)
    for t in (factor_rows, report_cells, country):
        out = out.unionByName(t.select(*cols))
    return out


def winning_exports(landed: DataFrame) -> DataFrame:
    """Per portfolio, date and report: files arrived, the winner and its line count,
    the latest-landed file, and the first landing time.

    Three aggregation levels (line, file, export), each with map-side partial
    aggregation, so the data shrinks at every shuffle.
    """
    keys = ["portfolio_code", "as_of", "report"]
    lines = landed.groupBy(*keys, "source_file", "row_no").agg(
        F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at")
    )
    files = lines.groupBy(*keys, "source_file").agg(
        F.count("*").alias("n_lines"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    exports = files.groupBy(*keys).agg(
        F.count("*").alias("n_exports"),
        F.max("source_file").alias("winning_file"),
        F.max_by("n_lines", "source_file").alias("n_lines"),
        F.max_by("source_file", F.struct("last_at", "source_file")).alias("latest_file"),
        F.min("first_at").alias("first_loaded_at"),
    )
    return exports.select(
        *keys,
        F.col("n_exports").cast("long").alias("n_exports"),
        "winning_file",
        F.col("n_lines").cast("long").alias("n_lines"),
        "latest_file",
        (F.col("winning_file") == F.col("latest_file")).alias("winner_is_latest"),
        "first_loaded_at",
    )


def landed_gaps(landed: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """For every portfolio and date that landed anything, the catalog reports that
    did not land. Portfolios outside the catalog give no rows."""
    present = landed.select("portfolio_code", "as_of", "report").distinct()
    pairs = present.select("portfolio_code", "as_of").distinct()
    expected = portfolio_catalog.select(
        "portfolio_code", F.explode("reports.report").alias("report")
    ).filter(~F.col("report").isin(list(NEVER_LANDED))).distinct()
    grid = pairs.join(expected, "portfolio_code")
    return grid.join(present, ["portfolio_code", "as_of", "report"], "left_anti").select(
        "portfolio_code", "as_of", "report"
    )


def clean_headers(report_cells: DataFrame) -> DataFrame:
    """Every distinct raw header of the variable-width reports with its short name.

    All lines of a file share its header line, so header arrays are made
    distinct (with partial aggregation) before they are exploded.
    """
    cells = report_cells.filter(F.col("report").isin(list(HEADER_PATTERNS)))
    raw = (
        cells.select("report", "headers")
        .distinct()
        .select("report", F.explode("headers").alias("raw_header"))
        .distinct()
    )
    cleaned = None
    for report, patterns in HEADER_PATTERNS.items():
        branch = delete_substrings(F.col("raw_header"), patterns)
        cleaned = (
            F.when(F.col("report") == report, branch)
            if cleaned is None
            else cleaned.when(F.col("report") == report, branch)
        )
    return raw.select("report", "raw_header", cleaned.alias("header"))


# Header edits of the factor-attribution exports: deletions, then renames.
FACTOR_HEADER_DELETIONS = ("Net", "Cumulative", "[", "] ")
FACTOR_DIMENSION_NAMES = {
    "industry_factor": "GICS Sector",
    "style_factor": "Factor",
    "country_factor": "Country",
}


def rename_headers(scanned: DataFrame) -> DataFrame:
    """Display names of the factor-attribution export headers.

    ``scanned`` holds one row per parsed winning file with ``path``, ``report``
    and ``headers``.
    """
    # Outer explode, then drop the empty results: the filter Spark infers from a
    # plain generator would be pushed below the parse of ``scanned`` and repeat it.
    rows = (
        scanned.filter(F.col("report").isin(list(FACTOR_DIMENSION_NAMES)))
        .select("path", "report", F.posexplode_outer("headers").alias("col_no", "raw_header"))
        .filter(F.col("col_no").isNotNull())
    )
    dim = None
    for report, name in FACTOR_DIMENSION_NAMES.items():
        cond = F.col("report") == report
        dim = F.when(cond, F.lit(name)) if dim is None else dim.when(cond, F.lit(name))
    h = delete_substrings(F.col("raw_header"), FACTOR_HEADER_DELETIONS)
    h = F.replace(h, F.lit("Source of Return"), dim)
    h = F.replace(h, F.lit("Total Contribution"), F.lit("Active Return Contribution"))
    h = F.replace(h, F.lit("Average active exposure"), F.lit("Average Active Exposure (Z-Sc)"))
    return rows.select(
        "path", "report", F.col("col_no").cast("int").alias("col_no"), "raw_header", h.alias("header")
    )
