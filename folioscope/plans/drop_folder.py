"""A dashboard straight from the drop folder: one row per portfolio and report date,
from one parse of each raw export and without landing anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.percent import number_or_null, pct, pct_decimal
from folioscope.operators.holdings import BMK_HELD, BMK_NOT_HELD, OUT_OF_BMK, SPECIFIC, SUBTOTAL_MARK, status_of
from folioscope.operators.summary import PORT_SUM, SUMMARY_METRICS
from folioscope.sources.exports import DEFAULT_ROOT, folder_dates
from folioscope.sources.landing import parsed_exports

SUMS = (("bmk_stock_held", BMK_HELD), ("bmk_stock_not_held", BMK_NOT_HELD), ("out_of_bmk_stock", OUT_OF_BMK))
SUM_TYPE = "decimal(38,14)"


def _labelled(label: str) -> Column:
    """The second field of the first line labelled ``label``."""
    return F.get(F.get(F.filter("p.lines", lambda line: F.get(line, 0) == label), 0), 1)


def _holdings() -> Column:
    """``(status, value)`` of each named holding of a parsed stock-specific export."""

    def field(line: Column, header: str) -> Column:
        return F.get(line, F.array_position("p.headers", F.lit(header)).cast("int") - 1)

    named = F.filter("p.lines", lambda line: ~field(line, "Asset Name").contains(SUBTOTAL_MARK))
    return F.transform(
        named,
        lambda line: F.struct(
            status_of(
                field(line, "Periods In Portfolio").cast("long"), field(line, "Periods In Benchmark").cast("long")
            ).alias("status"),
            pct_decimal(field(line, "Cumulative Net Specific Contribution")).cast(SUM_TYPE).alias("value"),
        ),
    )


def _status_sum(status: str) -> Column:
    """Exact sum of one status; 0 with nothing to add, null without any holding."""
    total = F.aggregate(
        "holdings",
        F.lit(0).cast(SUM_TYPE),
        lambda acc, h: F.when((h["status"] == status) & h["value"].isNotNull(), (acc + h["value"]).cast(SUM_TYPE)).otherwise(acc),
    )
    return F.when(F.size("holdings") > 0, total.cast("double"))


def drop_folder_dashboard(portfolio_catalog: DataFrame, export_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Headline indicators, stock selection, missing exports and malformed lines of every
    non-excluded portfolio at each report date with at least one of its exports."""
    key = ["portfolio_key", "portfolio_code", "as_of"]
    # Report dates are bounded by the calendar.
    dates = [r.as_of for r in folder_dates(export_files, root).collect()]
    files, missing = parsed_exports(portfolio_catalog.filter(~F.col("excluded")), export_files, dates, root)
    per_file = files.select(
        *key,
        F.coalesce(F.size("p.long_lines"), F.lit(0)).alias("n_malformed"),
        *[F.when(F.col("report") == PORT_SUM, _labelled(label)).alias(name) for name, label, _ in SUMMARY_METRICS],
        F.when(F.col("report") == SPECIFIC, _holdings()).alias("holdings"),
    )
    sums = per_file.select("*", *[_status_sum(status).alias(name) for name, status in SUMS]).drop("holdings")
    measures = [name for name, _, _ in SUMMARY_METRICS] + [name for name, _ in SUMS]
    # Each measure comes from one export, so it has at most one value to choose from.
    rows = sums.groupBy(*key).agg(F.sum("n_malformed").alias("n_malformed"), *[F.max(m).alias(m) for m in measures])
    absent = missing.groupBy("portfolio_key", "as_of").agg(F.array_sort(F.collect_set("report")).alias("missing"))
    return rows.join(absent, ["portfolio_key", "as_of"], "left").select(
        *key,
        F.coalesce("missing", F.array().cast("array<string>")).alias("missing"),
        "n_malformed",
        *[(pct(name) if is_pct else number_or_null(name)).alias(name) for name, _, is_pct in SUMMARY_METRICS],
        *[name for name, _ in SUMS],
    )
