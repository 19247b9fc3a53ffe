"""Versions of the indicators, the joined return record, exposures against their past,
shared holdings and stated active returns, on small hand-worked tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folioscope import jobs
from folioscope.operators import comparisons, records

from test_holdings import HOLDING_COLS, line
from test_timeseries import CELLS, H

D1, D2, D3 = dt.date(2025, 4, 30), dt.date(2025, 5, 31), dt.date(2025, 6, 30)
T = dt.datetime(2025, 7, 2)
CATALOG = (
    "portfolio_key string, portfolio_code string, portfolio_name string, kind string, "
    "excluded boolean, keeps_sector_history boolean, member_of array<string>"
)
FACTORS = (
    "portfolio_code string, as_of date, report string, source_file string, row_no long, "
    "source_of_return string, parent_node string, contribution string"
)


def catalog(spark, *portfolios):
    return spark.createDataFrame([(c, c, f"Fund {c}", kind, False, True, groups) for c, kind, groups in portfolios], CATALOG)


def sheet(code, report, file, run, values, extra=()):
    """Made-up label and value lines of one landed export."""
    lines = [[label, value] for label, value in values.items()] + list(extra)
    return [(code, D1, report, file, i, T, run, ["Label", "Value"], cells) for i, cells in enumerate(lines)]


def versions(df):
    rows = df.orderBy("portfolio_code", "valid_from").collect()
    return [(r.portfolio_code, r.valid_from, r.valid_until, r.active_share, r.selection) for r in rows]


def test_only_runs_that_change_a_figure_start_a_version(spark):
    # Made-up sheets: a return table that comes late, a restatement with equal figures, one
    # with new figures, and one that brings the first figures back.
    rows = [
        *sheet("A", "port_sum", "f1", 10, {"Active Share": "50%", "Predicted Beta": "1.1"}),
        *sheet("A", "as_return_table", "f1", 12, {"Selection": "2%"}),
        *sheet("A", "port_sum", "f2", 13, {"Active Share": "50.0", "Predicted Beta": "1.10"}),
        *sheet("A", "port_sum", "f3", 15, {"Active Share": "60%", "Predicted Beta": "1.1"}),
        *sheet("A", "port_sum", "f4", 17, {"Active Share": "50%", "Predicted Beta": "1.1"}),
        # A file that sorts before the one that counts changes nothing, whenever it lands.
        *sheet("A", "port_sum", "f0", 19, {"Active Share": "90%"}),
        # A total portfolio shows no return effects, so its return table is no news.
        *sheet("T", "port_sum", "f1", 10, {"Active Share": "20%"}),
        *sheet("T", "as_return_table", "f1", 11, {"Selection": "2%"}),
    ]
    df = spark.createDataFrame(rows + rows[:2], CELLS)
    got = versions(records.kpi_versions(df, catalog(spark, ("A", "standard", []), ("T", "total", []))))
    assert got == [
        ("A", 10, 12, 0.5, None),
        ("A", 12, 15, 0.5, 0.02),
        ("A", 15, 17, 0.6, 0.02),
        ("A", 17, None, 0.5, 0.02),
        ("T", 10, None, 0.2, None),
    ]


def test_a_sheet_without_readable_lines_ends_the_last_version(spark):
    broken = ("A", D1, "port_sum", "f2", 0, T, 14, ["Label", "Value"], ["Active Share", "1%", "too many"])
    rows = [*sheet("A", "port_sum", "f1", 10, {"Active Share": "50%"}), broken]
    df = spark.createDataFrame(rows, CELLS)
    assert versions(records.kpi_versions(df, catalog(spark, ("A", "standard", [])))) == [("A", 10, 14, 0.5, None)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_open_versions_are_the_indicators_of_today(spark, request, tables):
    folder = request.getfixturevalue(tables)
    current = jobs.kpi_versions(spark, folder).filter("valid_until IS NULL").drop("valid_from", "valid_until")
    today = jobs.kpi_union(spark, folder).select(*current.columns)
    assert current.exceptAll(today).count() == 0
    assert today.exceptAll(current).count() == 0


def test_returns_of_all_exports_make_one_record(spark):
    headers = ["Date", "Portfolio", "Benchmark"]

    def export(as_of, file, *lines):
        path = f"{as_of}/{file}"
        return [("A", as_of, "time_series_return_attr", path, i, T, 1, headers, list(c)) for i, c in enumerate(lines)]

    # Made-up exports: April is revised in May, and June leaves April's benchmark out.
    rows = [
        *export(D1, "f1", ("Mean", "9%", "9%"), ("2025-04-30", "1%", "0.3%")),
        *export(D2, "f1", ("2025-04-30", "1.1%", "0.3%"), ("2025-05-31", "2%", "1%"), ("2025-05-31", "3%", None)),
        *export(D3, "f0", ("2025-04-30", "7%", "7%")),
        *export(D3, "f1", ("2025-04-30", "1.1%", None)),
    ]
    got = {
        (r.date, r.series): (r.value, r.reported_as_of, r.first_value, r.revision, r.n_reports)
        for r in records.return_track_record(spark.createDataFrame(rows, CELLS)).collect()
    }
    assert got == {
        (D1, "Portfolio"): (0.011, D3, 0.01, 0.001, 3),
        (D1, "Benchmark"): (0.003, D2, 0.003, 0.0, 2),
        (D2, "Portfolio"): (0.03, D2, 0.03, 0.0, 1),
        (D2, "Benchmark"): (0.01, D2, 0.01, 0.0, 1),
    }


def test_exposures_stand_among_earlier_points_only(spark):
    points = spark.createDataFrame(
        [
            ("A", "style", D1, "Size", 0.2, T),
            ("A", "style", D1, "Size", 0.1, T),
            ("A", "style", D2, "Size", 0.2 + 1e-12, T),
            ("A", "style", D3, "Size", 0.5, T),
            ("A", "style", D3, "Value", None, T),
            ("A", "sector", D3, None, 0.5, T),
        ],
        "portfolio_code string, history string, as_of date, series string, value double, written_at timestamp",
    )
    out = records.exposure_standing(spark.createDataFrame([], CELLS), points, catalog(spark, ("A", "standard", [])))
    got = [
        (r.as_of, r.n_earlier, r.n_below, r.n_above, r.previous_as_of, r.change) for r in out.orderBy("as_of").collect()
    ]
    assert got[:2] == [(D1, 0, 0, 0, None, None), (D2, 1, 0, 0, D1, 0.0)]
    assert got[2][:5] == (D3, 2, 2, 0, D2)
    assert got[2][5] == pytest.approx(0.3)
    assert len(got) == 3


def test_overlap_counts_shared_assets_of_one_group(spark):
    def holding(code, row, asset, weight, name="Stock", sector="Tech"):
        cells = list(line("f1", row, name, sector, 1, 1, "0%", "factors_top_bottom_by_factor", asset, code=code))
        cells[12] = weight
        return tuple(cells)

    # Made-up holdings: B names X differently and over two lines, and holds nothing of Y in the end.
    rows = [
        holding("A", 0, "X", "3%"), holding("A", 1, "Y", "2%"), holding("A", 2, "Z", "1%"), holding("A", 3, "C", "9%", sector="Cash"),
        holding("B", 0, "X", "1%", name="Stock B"), holding("B", 1, "X", "1.5%"), holding("B", 2, "Y", "0%"),
        holding("B", 3, "Z", "4%"), holding("B", 4, "C", "9%", sector="Cash"),
        holding("D", 0, "X", "5%"), holding("E", 0, "X", "5%"), holding("F", 0, "W", "5%"),
    ]
    for i, code in enumerate("ABDEF"):
        rows = [(r[:3] + (f"{code}-f1",) + r[4:]) if r[0] == code else r for r in rows]
    groups = spark.createDataFrame([("World", 1), ("Europe", 2)], "benchmark string, ord int")
    members = catalog(
        spark, ("A", "standard", ["Europe", "World"]), ("B", "standard", ["World"]), ("D", "standard", ["Europe"]),
        ("E", "standard", []), ("F", "standard", ["World"]),
    )
    out = comparisons.portfolio_overlap(spark.createDataFrame(rows, HOLDING_COLS), members, groups)
    assert [tuple(r)[1:] for r in out.collect()] == [("World", "A", "B", 2, 0.035)]


def test_stated_active_returns_are_compared_exactly(spark):
    tb = "factors_top_bottom_by_factor"
    holding_rows = spark.createDataFrame(
        [
            line("h1", 0, "Stock", "Tech", 1, 1, "0%", total="9%"),
            line("h1", 1, None, None, 1, 1, "0%", total="1%"),
            line("h1", 2, None, None, 1, 1, "0%", total="0.3%"),
            line("h2", 0, None, None, 1, 1, "0%", tb, total=None),
        ],
        HOLDING_COLS,
    ).withColumn("as_of", F.lit(D1))
    factor_rows = spark.createDataFrame(
        [
            ("P1", D1, "style_factor", "s1", 0, "Total", "/", "0.1%"),
            ("P1", D1, "style_factor", "s1", 1, "Total", "/Country", "5%"),
            ("P1", D2, "style_factor", "s2", 0, "Total", "/", "0.1%"),
            # The export that counts lacks the line, so the displaced one isn't asked.
            ("P1", D1, "industry_factor", "i1", 0, "Total", "/", "0.1%"),
            ("P1", D1, "industry_factor", "i2", 0, "Banks", "/Industry", "0.1%"),
        ],
        FACTORS,
    )
    days = [["Mean", "1%", "1%", "1%", "1%"]] * 4 + [["2025-04-30", "1%", "0.3%", "2%", "2%"]]
    cells = [("P1", D1, "factors_return_decomp_by_factor", "r1", i, T, 1, H, c) for i, c in enumerate(days)]
    out = comparisons.active_return_check(holding_rows, factor_rows, spark.createDataFrame(cells, CELLS))
    assert {(r.as_of, r.report): (r.active_return, r.difference) for r in out.collect()} == {
        (D1, "factors_return_decomp_by_factor"): (0.003, 0.0),
        (D1, "specific"): (0.003, 0.0),
        (D1, tb): (None, None),
        (D1, "style_factor"): (0.001, -0.002),
        (D2, "style_factor"): (0.001, None),
    }
