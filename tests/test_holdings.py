"""Hand-worked cases for the holdings reports: percent text, winners, copies,
status rules, zero sums and ranking ties."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from folioscope.functions.percent import pct
from folioscope.operators import holdings

HOLDING_COLS = (
    "portfolio_code string, as_of date, report string, source_file string, row_no long, "
    "loaded_at timestamp, load_id long, asset_id string, asset_name string, gics_sector_name string, "
    "periods_in_portfolio long, periods_in_benchmark long, avg_portfolio_weight string, "
    "avg_active_weight string, cum_active_return string, cum_country string, cum_industry string, "
    "cum_risk_indices string, cum_specific string, cum_currency string, cum_world string"
)
D = dt.date(2025, 3, 31)
T = dt.datetime(2025, 4, 2)


def line(file, row, name, sector, pp, pb, specific, report="specific", asset_id=None, total=None, aw=None, code="P1"):
    return (
        code, D, report, file, row, T, 1, asset_id, name, sector, pp, pb,
        None, aw, total, None, None, None, specific, None, None,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, HOLDING_COLS)


def test_percent_text(spark):
    df = spark.createDataFrame([("1.5%",), ("1.5",), ("-0.25%",), (None,)], "p string")
    assert [r.v for r in df.select(pct("p").alias("v")).collect()] == [0.015, 0.015, -0.0025, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("abc",)], "p string").select(pct("p")).collect()


def test_status_rules_with_null_counts(spark):
    # Made-up holdings lines for the test.
    rows = [
        line("f1", 0, "A", "Tech", 0, 0, "1%"),
        line("f1", 1, "B", "Tech", 0, 2, "1%"),
        line("f1", 2, "C", "Tech", 2, 2, "1%"),
        line("f1", 3, "D", "Tech", None, None, "1%"),
        line("f1", 4, "E", "Tech", 0, None, "1%"),
    ]
    got = {r.asset_name: r.status for r in holdings.holding_status(frame(spark, rows)).collect()}
    assert got == {
        "A": "Out of Bmk Stock",
        "B": "Bmk Stock Not Held",
        "C": "Bmk Stock Held",
        "D": "Bmk Stock Held",
        "E": "Bmk Stock Not Held",
    }


def test_stock_selection_winner_copies_and_zero_sums(spark):
    # Made-up lines: an older export (f1) and its restatement (f2); f2 has a copied
    # line, a subtotal line, an unnamed line, a null sector and an all-null sector.
    rows = [
        line("f1", 0, "Old", "Tech", 1, 1, "9%"),
        line("f2", 0, "A", "Tech", 1, 1, "1%"),
        line("f2", 0, "A", "Tech", 1, 1, "1%"),
        line("f2", 1, "B", "Tech", 0, 1, "2%"),
        line("f2", 2, "Tech Total", "Tech", 1, 1, "50%"),
        line("f2", 3, None, None, 1, 1, "50%"),
        line("f2", 4, "C", None, 1, 0, "-0.5%"),
        line("f2", 5, "D", "Energy", 1, 1, None),
    ]
    out = {r.gics_sector_name: r for r in holdings.stock_selection(frame(spark, rows)).collect()}
    assert set(out) == {"Tech", "Cash & Others", "Energy"}
    tech = out["Tech"]
    assert (tech.bmk_stock_held, tech.bmk_stock_not_held, tech.out_of_bmk_stock) == (0.01, 0.02, 0.0)
    assert tech.grand_total == pytest.approx(0.03)
    cash = out["Cash & Others"]
    assert (cash.out_of_bmk_stock, cash.grand_total) == (-0.005, -0.005)
    energy = out["Energy"]
    assert (energy.bmk_stock_held, energy.grand_total) == (0.0, 0.0)


def test_winner_is_decided_before_lines_are_filtered(spark):
    # Made-up lines: the greatest file holds only a subtotal line, so nothing counts.
    rows = [line("f1", 0, "A", "Tech", 1, 1, "1%"), line("f2", 0, "All Total", "Tech", 1, 1, "1%")]
    assert holdings.stock_selection(frame(spark, rows)).count() == 0


def test_stock_selection_adds_up_to_matrix_specific(spark, sf001):
    hr = spark.read.parquet(f"{sf001}/holding_rows.parquet")
    cat = spark.read.parquet(f"{sf001}/portfolio_catalog.parquet")
    sel = holdings.stock_selection(hr).select("portfolio_code", "as_of", "gics_sector_name", "grand_total")
    mat = holdings.attribution_matrix(hr, cat).select(
        "portfolio_code", "as_of", "gics_sector_name", "specific"
    ).unionByName(
        holdings.attribution_matrix(hr, cat, domestic=True).select(
            "portfolio_code", "as_of", "gics_sector_name", "specific"
        )
    )
    j = sel.join(mat, ["portfolio_code", "as_of", "gics_sector_name"], "full_outer")
    bad = j.filter(
        F.col("grand_total").isNull() | F.col("specific").isNull()
        | (F.abs(F.col("grand_total") - F.col("specific")) > 1e-12)
    )
    assert bad.count() == 0


def test_rollup_excludes_cash_and_ranks_ties_by_key(spark):
    # Made-up top-bottom lines: cash, a repeated asset, a null id and three equal totals.
    tb = "factors_top_bottom_by_factor"
    rows = [
        line("f1", 0, "Cash", "Cash", 1, 1, "0%", tb, "C0", "5%", "1%"),
        line("f1", 1, "Zed", "Tech", 1, 1, "0.1%", tb, "A2", "1%", "1%"),
        line("f1", 2, "Zed", "Tech", 1, 1, "0.1%", tb, "A2", "1%", "1%"),
        line("f1", 3, "Amy", "Tech", None, 1, "0.2%", tb, "A1", "2%", None),
        line("f1", 4, "Bob", "Tech", 1, 1, "0.3%", tb, "B1", "2%", None),
        line("f1", 5, "Nil", "Tech", 1, 1, "0.3%", tb, None, "9%", None),
        line("f1", 6, "Neg", "Tech", 1, 1, "0.3%", tb, "N1", "-7%", None),
    ]
    df = frame(spark, rows)
    roll = {r.asset_id: r for r in holdings.asset_rollup(df).collect()}
    assert set(roll) == {"A1", "A2", "B1", "N1"}
    assert (roll["A2"].periods_in_portfolio, roll["A2"].total, roll["A2"].average_active_weight) == (2, 0.02, 0.02)
    assert (roll["A1"].periods_in_portfolio, roll["A1"].average_active_weight) == (0, 0.0)
    top = [(r.rank, r.asset_id) for r in holdings.top_ten(df).orderBy("rank").collect()]
    assert top == [(1, "A1"), (2, "A2"), (3, "B1"), (4, "N1")]
    bottom = [(r.rank, r.asset_id) for r in holdings.bottom_ten(df).orderBy("rank").collect()]
    assert bottom == [(1, "N1"), (2, "A1"), (3, "A2"), (4, "B1")]


def test_top_ten_keeps_at_most_ten(spark, sf001):
    top = holdings.top_ten(spark.read.parquet(f"{sf001}/holding_rows.parquet"))
    assert top.groupBy("portfolio_code", "as_of").count().filter("count > 10").count() == 0
    assert top.filter("rank < 1 or rank > 10").count() == 0
