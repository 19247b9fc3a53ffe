"""Country exposure and the benchmark-group comparison between two dates.

The country-exposure export is a hierarchy: a first line for the whole
portfolio, region lines under ``/``, country lines (alpha-3 codes) under
``/<Region>``, and some lines that do not follow that form. The operators keep
the region and country levels, name the countries, sum active weight per
region and country, and compare the members of each benchmark group between a
current and a prior date, with region subtotals in a configured order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.percent import pct_decimal, to_double
from folioscope.sources.dimensions import country_dimension

# Region paths of the hierarchy: '/' or '/' followed by ASCII letters and spaces.
REGION_PATH = r"^/[A-Za-z ]+$"
# The United States sits at the root as 'U.S.'; its region and country get this name.
US_REGION = "U.S."
US_NAME = "United States of America"
# China is reported inside a wider region but shown as its own region.
CHINA = "China"

DEFAULT_CURRENT = "2025-03-31"
DEFAULT_PRIOR = "2024-12-31"


def default_dates() -> tuple[Column, Column]:
    """The current and the prior date of the comparison unless others are given."""
    return _date(DEFAULT_CURRENT), _date(DEFAULT_PRIOR)


def _date(d: str | dt.date) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


def country_exports(country_nodes: DataFrame) -> DataFrame:
    """``portfolio_code, as_of, lines``: the winning export of every portfolio and date with
    its region and country lines, from one pass over the landed lines.

    The lines of an export at these levels are bounded by the country dimension, so
    they are gathered per file before the winner is known. The export's first line is left out.
    A table that already has ``lines`` is returned as it is.
    """
    if "lines" in country_nodes.columns:
        return country_nodes
    parent = F.col("parent_node")
    line = F.struct("row_no", "parent_node", "asset_id", "weight", "active_weight")
    files = country_nodes.groupBy("portfolio_code", "as_of", "source_file").agg(
        F.min("row_no").alias("first"),
        # A line may be landed twice; its copies are equal.
        F.collect_set(F.when((parent == "/") | parent.rlike(REGION_PATH), line)).alias("lines"),
    )
    won = files.groupBy("portfolio_code", "as_of").agg(F.max_by(F.struct("first", "lines"), "source_file").alias("won"))
    later = F.filter("won.lines", lambda line: line["row_no"] > F.col("won.first"))
    return won.select("portfolio_code", "as_of", later.alias("lines"))


def _hierarchy_exact(country_nodes: DataFrame) -> DataFrame:
    lines = country_exports(country_nodes).select("portfolio_code", "as_of", F.inline("lines"))
    region = F.replace(F.col("parent_node"), F.lit("/"), F.lit(""))
    return lines.select(
        "portfolio_code",
        "as_of",
        "row_no",
        F.when(region == "", F.col("asset_id")).otherwise(region).alias("region"),
        "asset_id",
        pct_decimal("weight").alias("weight"),
        pct_decimal("active_weight").alias("active_weight"),
    )


def hierarchy_regions(country_nodes: DataFrame) -> DataFrame:
    """Region- and country-level nodes of the winning export, each with its region."""
    h = _hierarchy_exact(country_nodes)
    return h.select(
        "portfolio_code",
        "as_of",
        "row_no",
        "region",
        "asset_id",
        to_double("weight").alias("weight"),
        to_double("active_weight").alias("active_weight"),
    )


def _lookup_exact(country_nodes: DataFrame, country_codes: DataFrame) -> DataFrame:
    codes = (
        country_dimension(country_codes).select(
            F.col("alpha3").alias("asset_id"), F.col("country")
        )
    )
    h = _hierarchy_exact(country_nodes).join(codes, "asset_id", "left")
    is_us = F.col("region") == US_REGION
    h = h.select(
        "portfolio_code",
        "as_of",
        "row_no",
        F.when(is_us, F.lit(US_NAME)).otherwise(F.col("region")).alias("region"),
        F.when(is_us, F.lit(US_NAME)).otherwise(F.col("country")).alias("country"),
        "weight",
        "active_weight",
    ).dropna(subset=["region", "country", "weight", "active_weight"])
    return h.withColumn(
        "region", F.when(F.col("country") == CHINA, F.lit(CHINA)).otherwise(F.col("region"))
    )


def country_lookup(country_nodes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Named region- and country-level nodes, with the United States and China fixed."""
    h = _lookup_exact(country_nodes, country_codes)
    return h.select(
        "portfolio_code",
        "as_of",
        "row_no",
        "region",
        "country",
        to_double("weight").alias("weight"),
        to_double("active_weight").alias("active_weight"),
    )


def _exposure_exact(country_nodes: DataFrame, country_codes: DataFrame) -> DataFrame:
    return (
        _lookup_exact(country_nodes, country_codes)
        .groupBy("portfolio_code", "as_of", "region", "country")
        .agg(F.sum("active_weight").alias("active_weight"))
    )


def country_exposure(country_nodes: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Active weight per portfolio, date, region and country; codes sharing a name merge."""
    return _exposure_exact(country_nodes, country_codes).withColumn(
        "active_weight", to_double("active_weight")
    )


def benchmark_assignment(portfolio_catalog: DataFrame, benchmark_groups: DataFrame) -> DataFrame:
    """Each portfolio's first benchmark group by precedence; unlisted portfolios drop out."""
    groups = benchmark_groups.select("benchmark", "ord")
    listed = portfolio_catalog.select(
        "portfolio_key", "portfolio_code", F.explode("member_of").alias("benchmark")
    ).join(groups, "benchmark")
    return listed.groupBy("portfolio_key", "portfolio_code").agg(
        F.min_by("benchmark", "ord").alias("benchmark")
    )


def _members(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    dates: list[Column],
) -> DataFrame:
    """(benchmark, portfolio_code) of assigned portfolios with an export at every date."""
    assigned = benchmark_assignment(portfolio_catalog, benchmark_groups).select(
        "benchmark", "portfolio_code"
    )
    present = (
        country_nodes.filter(F.col("as_of").isin(dates))
        .groupBy("portfolio_code")
        .agg(F.count_distinct("as_of").alias("n_dates"))
        .filter(F.col("n_dates") == len(dates))
    )
    return assigned.join(present.select("portfolio_code"), "portfolio_code", "left_semi")


def missing_members(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    current: str | dt.date = DEFAULT_CURRENT,
    prior: str | dt.date = DEFAULT_PRIOR,
) -> DataFrame:
    """Group portfolios left out of the comparison because an export is missing."""
    assigned = benchmark_assignment(portfolio_catalog, benchmark_groups)
    members = _members(
        portfolio_catalog, benchmark_groups, country_nodes, [_date(current), _date(prior)]
    )
    return assigned.join(members, ["benchmark", "portfolio_code"], "left_anti")


def benchmark_matrix(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    date: str | dt.date = DEFAULT_CURRENT,
) -> DataFrame:
    """Country active weights of all members of each benchmark group at one date,
    aligned on region and country; a member without the country gets null.

    The grid is the group's (region, country) keys times its members. The key
    side is bounded by the country dimension and the region list, so the
    expansion runs locally next to each member row once it is broadcast.
    """
    d = _date(date)
    members = _members(portfolio_catalog, benchmark_groups, country_nodes, [d])
    weights = _exposure_exact(country_nodes.filter(F.col("as_of") == d), country_codes).join(
        members, "portfolio_code"
    )
    keys = weights.select("benchmark", "region", "country").distinct()
    grid = members.join(keys, "benchmark")
    out = grid.join(
        weights.select("benchmark", "portfolio_code", "region", "country", "active_weight"),
        ["benchmark", "portfolio_code", "region", "country"],
        "left",
    )
    return out.select(
        "benchmark",
        "region",
        "country",
        "portfolio_code",
        to_double("active_weight").alias("active_weight"),
    )


def _change_exact(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    current: str | dt.date,
    prior: str | dt.date,
) -> DataFrame:
    c, b = _date(current), _date(prior)
    members = _members(portfolio_catalog, benchmark_groups, country_nodes, [c, b])
    both = _exposure_exact(country_nodes.filter(F.col("as_of").isin([c, b])), country_codes)
    weights = (
        both.join(members, "portfolio_code")
        .groupBy("benchmark", "portfolio_code", "region", "country")
        .agg(
            F.sum(F.when(F.col("as_of") == c, F.col("active_weight"))).alias("w_current"),
            F.sum(F.when(F.col("as_of") == b, F.col("active_weight"))).alias("w_prior"),
        )
    )
    keys = weights.select("benchmark", "region", "country").distinct()
    grid = members.join(keys, "benchmark").join(
        weights, ["benchmark", "portfolio_code", "region", "country"], "left"
    )
    zero = F.lit(0).cast("decimal(38,14)")
    current_w = F.coalesce(F.col("w_current"), zero)
    return grid.select(
        "benchmark",
        "region",
        "country",
        "portfolio_code",
        current_w.alias("active_weight"),
        (current_w - F.coalesce(F.col("w_prior"), zero)).alias("change"),
    )


def exposure_change(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    current: str | dt.date = DEFAULT_CURRENT,
    prior: str | dt.date = DEFAULT_PRIOR,
) -> DataFrame:
    """Each member's active weight at the current date and its change since the prior
    date, over every (region, country) any member of its group has at either date.
    A missing side counts as zero, so a country a member left shows 0 and minus its
    prior weight."""
    ch = _change_exact(
        portfolio_catalog, benchmark_groups, country_nodes, country_codes, current, prior
    )
    return ch.select(
        "benchmark",
        "region",
        "country",
        "portfolio_code",
        to_double("active_weight").alias("active_weight"),
        to_double("change").alias("change"),
    )


def _with_subtotals(change: DataFrame) -> DataFrame:
    keys = ["benchmark", "portfolio_code", "region", "country"]
    g = change.groupingSets([keys, keys[:3]], *keys).agg(
        F.sum("active_weight").alias("active_weight"),
        F.sum("change").alias("change"),
        F.grouping("country").alias("g"),
    )
    is_total = F.col("g") == 1
    return g.select(
        "benchmark",
        "portfolio_code",
        "region",
        F.when(is_total, F.col("region")).otherwise(F.col("country")).alias("country"),
        is_total.alias("is_total"),
        "active_weight",
        "change",
    )


def region_subtotals(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    current: str | dt.date = DEFAULT_CURRENT,
    prior: str | dt.date = DEFAULT_PRIOR,
) -> DataFrame:
    """The exposure comparison plus one subtotal row per member and region, labelled
    with the region's name as its country and told apart by ``is_total``."""
    ch = _change_exact(
        portfolio_catalog, benchmark_groups, country_nodes, country_codes, current, prior
    )
    return _with_subtotals(ch).select(
        "benchmark",
        "portfolio_code",
        "region",
        "country",
        "is_total",
        to_double("active_weight").alias("active_weight"),
        to_double("change").alias("change"),
    )


def display_order(rows: DataFrame, region_order: DataFrame) -> DataFrame:
    """Row order per benchmark over the distinct (region, country, is_total):
    configured region order, subtotal first, then country in code-point order.
    Regions without a configured position are dropped.

    The window runs over the distinct display keys, which are bounded by the
    region and country lists, never over the member rows.
    """
    order = region_order.select("region", F.col("ord").alias("region_ord"))
    keys = rows.select("benchmark", "region", "country", "is_total").distinct().join(order, "region")
    w = Window.partitionBy("benchmark").orderBy(
        "region_ord", "region", F.col("is_total").desc(), "country"
    )
    return keys.select(
        "benchmark",
        "region",
        "country",
        "is_total",
        F.row_number().over(w).cast("int").alias("row_order"),
    )


def region_display_order(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    region_order: DataFrame,
    current: str | dt.date = DEFAULT_CURRENT,
    prior: str | dt.date = DEFAULT_PRIOR,
) -> DataFrame:
    """Display order of the comparison rows of each benchmark."""
    rows = _with_subtotals(
        _change_exact(
            portfolio_catalog, benchmark_groups, country_nodes, country_codes, current, prior
        )
    )
    return display_order(rows, region_order)


def country_comparison(
    portfolio_catalog: DataFrame,
    benchmark_groups: DataFrame,
    country_nodes: DataFrame,
    country_codes: DataFrame,
    region_order: DataFrame,
    current: str | dt.date = DEFAULT_CURRENT,
    prior: str | dt.date = DEFAULT_PRIOR,
) -> DataFrame:
    """Per benchmark group: members' country weights at the current date, their
    change since the prior date, region subtotals, and the display order."""
    order = region_order.select("region")
    ch = _change_exact(
        portfolio_catalog, benchmark_groups, country_nodes, country_codes, current, prior
    ).join(order, "region", "left_semi")
    rows = _with_subtotals(ch)
    ranked = rows.join(
        display_order(rows, region_order), ["benchmark", "region", "country", "is_total"]
    )
    return ranked.select(
        "benchmark",
        "portfolio_code",
        "region",
        "country",
        "is_total",
        "row_order",
        to_double("active_weight").alias("active_weight"),
        to_double("change").alias("change"),
    )
