"""What was reported when: versions of the headline indicators, one return record out of
overlapping exports, and exposures against a portfolio's own earlier history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.percent import pct_decimal, to_double
from folioscope.operators.history import SAME_VALUE, history_refresh
from folioscope.operators.summary import (
    PORT_SUM,
    RETURN_EFFECTS,
    RETURN_TABLE,
    SUMMARY_METRICS,
    return_effects,
    summary_figures,
)
from folioscope.operators.timeseries import return_series
from folioscope.sources.landed import report_lines

EXPORT_DATE = ("portfolio_code", "as_of")
METRICS = tuple(name for name, _, _ in SUMMARY_METRICS)
EFFECTS = tuple(name for name, _ in RETURN_EFFECTS)


def _sheets_by_run(report_cells: DataFrame) -> DataFrame:
    """``run`` and the picked lines of the summary sheet and the return table that counted
    after it, for every run that landed either sheet of a portfolio and date.

    A sheet shrinks to one row per file and run before anything is exchanged. Each such row
    then counts at its own run and at the later ones of the same portfolio and date.
    """
    readable = F.size("cells") <= F.size("headers")
    labels = {name: label for name, label, _ in SUMMARY_METRICS} | dict(RETURN_EFFECTS)
    line = F.struct("row_no", F.get("cells", F.lit(1)).alias("v"))
    landed = report_lines(report_cells, [PORT_SUM, RETURN_TABLE]).groupBy(
        *EXPORT_DATE, "report", "source_file", "load_id"
    ).agg(
        F.bool_or(readable).alias("has_table"),
        *[
            F.min(F.when(readable & (F.get("cells", F.lit(0)) == label), line)).alias(name)
            for name, label in labels.items()
        ],
    )
    runs = F.collect_set("load_id").over(Window.partitionBy(*EXPORT_DATE))
    later = F.filter("runs", lambda run: run >= F.col("load_id"))
    # A file may have come in over several runs; after each of them its lines so far count.
    files = landed.withColumn("runs", runs).withColumn("run", F.explode(later)).groupBy(
        *EXPORT_DATE, "run", "report", "source_file"
    ).agg(F.bool_or("has_table").alias("has_table"), *[F.min(name).alias(name) for name in labels])

    def winner(report: str, *columns: Column | str) -> Column:
        return F.max_by(F.struct(*columns), F.when(F.col("report") == report, F.col("source_file")))

    return files.groupBy(*EXPORT_DATE, "run").agg(
        winner(PORT_SUM, F.col("has_table").alias("has_summary"), *METRICS).alias("summary"),
        winner(RETURN_TABLE, "has_table", *EFFECTS).alias("returns"),
    ).select(*EXPORT_DATE, "run", "summary.*", "returns.*")


def kpi_versions(report_cells: DataFrame, portfolio_catalog: DataFrame) -> DataFrame:
    """Every version of each portfolio's headline indicators, with the landing run that
    brought it and the one that ended it (null while it counts).

    A run that changes no figure starts no version. If a restated sheet has no readable
    line, the portfolio has no indicators from then on, and its last version ends there.
    """
    catalog = portfolio_catalog.filter(F.col("kind").isin("standard", "total")).select(
        "portfolio_key", "portfolio_code", "portfolio_name", "kind"
    )
    figures = _sheets_by_run(report_cells).select(
        *EXPORT_DATE, "run", F.coalesce("has_summary", F.lit(False)).alias("shown"), *summary_figures(), *return_effects()
    ).join(catalog, "portfolio_code")
    effects = [F.when(F.col("kind") == "standard", F.col(name)).alias(name) for name in EFFECTS]
    # Without a summary sheet there is nothing to show, whatever the return table says.
    state = F.when(F.col("shown"), F.struct(*METRICS, *effects))
    by_run = Window.partitionBy(*EXPORT_DATE, "portfolio_key").orderBy("run")
    states = figures.select(*EXPORT_DATE, "portfolio_key", "portfolio_name", "run", state.alias("state"))
    changed = states.withColumn("before", F.lag("state").over(by_run)).filter(
        ~F.col("state").eqNullSafe(F.col("before"))
    )
    return changed.withColumn("valid_until", F.lead("run").over(by_run)).filter(F.col("state").isNotNull()).select(
        *EXPORT_DATE, F.col("run").alias("valid_from"), "valid_until", "portfolio_name", "state.*"
    )


def return_track_record(report_cells: DataFrame) -> DataFrame:
    """One continuous return record per portfolio out of the exports of all report dates.

    Each export repeats the fiscal year so far. The latest one that states a return counts;
    the first figure stated stands beside it with the revision since. Nothing is compounded.
    """
    key = ["portfolio_code", "date", "series"]
    lines = return_series(report_cells).select(*key, "as_of", "row_no", pct_decimal("text").alias("value"))
    stated = lines.filter(F.col("value").isNotNull()).groupBy(*key, "as_of").agg(
        F.max(F.struct("row_no", "value"))["value"].alias("value")
    )
    record = stated.groupBy(*key).agg(
        F.max_by("value", "as_of").alias("latest"),
        F.max("as_of").alias("reported_as_of"),
        F.min_by("value", "as_of").alias("first"),
        F.count("*").alias("n_reports"),
    )
    return record.select(
        *key,
        to_double("latest").alias("value"),
        "reported_as_of",
        to_double("first").alias("first_value"),
        to_double(F.col("latest") - F.col("first")).alias("revision"),
        "n_reports",
    )


def exposure_standing(
    report_cells: DataFrame, history_points: DataFrame, portfolio_catalog: DataFrame
) -> DataFrame:
    """Where each style and sector exposure stands among the portfolio's own earlier ones,
    and its move since the point before.

    A series has one value per report date, so the earlier values of a point are a short list.
    """
    series = ["portfolio_code", "history", "series"]
    points = history_refresh(report_cells, history_points, portfolio_catalog).filter(
        "series IS NOT NULL AND value IS NOT NULL"
    ).groupBy(*series, "as_of").agg(F.max("value").alias("value"))
    by_date = Window.partitionBy(*series).orderBy("as_of")
    earlier = F.collect_list("value").over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    value, change = F.col("value"), F.col("value") - F.col("previous")
    return points.select(
        "*",
        earlier.alias("earlier"),
        F.lag("as_of").over(by_date).alias("previous_as_of"),
        F.lag("value").over(by_date).alias("previous"),
    ).select(
        *series,
        "as_of",
        "value",
        F.size("earlier").cast("long").alias("n_earlier"),
        F.size(F.filter("earlier", lambda v: value - v > SAME_VALUE)).cast("long").alias("n_below"),
        F.size(F.filter("earlier", lambda v: v - value > SAME_VALUE)).cast("long").alias("n_above"),
        "previous_as_of",
        F.when(F.abs(change) <= SAME_VALUE, 0.0).otherwise(change).alias("change"),
    )
