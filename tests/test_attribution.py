"""Hand-worked cases for the attribution joins and the headline indicators."""

import datetime as dt

import pytest

from folioscope.operators import summary

from test_records import CATALOG, catalog, sheet
from test_timeseries import CELLS

D1, D2 = dt.date(2025, 4, 30), dt.date(2025, 5, 31)
LINES = (
    "portfolio_code string, as_of date, report string, source_file string, row_no long, "
    "source_of_return string, parent_node string, avg_active_exposure double, contribution string"
)


def factor_lines(spark, *lines):
    """Made-up lines of date, report, file, row, name, parent node and contribution."""
    return spark.createDataFrame([("P1", *line[:-1], 0.5, line[-1]) for line in lines], LINES)


def attributed(df):
    return sorted(((r.as_of, r.gics_sector or "", r[4], r[5]) for r in df.collect()), key=repr)


def test_indicators_come_from_the_first_line_of_their_label(spark):
    too_long = ["Active Share", "99%", "extra"]
    rows = [
        ("A", D1, "port_sum", "f2", 0, dt.datetime(2025, 7, 2), 1, ["Label", "Value"], too_long),
        *[(*r[:4], r[4] + 1, *r[5:]) for r in sheet("A", "port_sum", "f2", 1, {"Active Share": "61.5%", "Name": "free text"}, [["Active Share", "7%"], ["Predicted Beta", "1.05"]])],
        *sheet("A", "port_sum", "f1", 1, {"Active Risk": "3%"}),
        *sheet("A", "as_return_table", "f3", 1, {"Selection": "-2", "Currency": None}),
        *sheet("B", "port_sum", "f4", 1, {"Active Risk": "3%"}),
        *sheet("X", "port_sum", "f5", 1, {"Active Risk": "3%"}),
        *sheet("C", "as_return_table", "f6", 1, {"Selection": "1%"}),
    ]
    members = catalog(spark, ("A", "standard", []), ("B", "standard", []), ("C", "standard", []), ("T", "total", []))
    out = {r.portfolio_code: tuple(r)[2:] for r in summary.portfolio_kpis(spark.createDataFrame(rows, CELLS), members).collect()}
    assert out == {
        "A": ("Fund A", 0.615, None, 1.05, 0.0, -0.02, None),
        "B": ("Fund B", None, 0.03, None, None, None, None),
    }


@pytest.mark.parametrize("operator", [summary.portfolio_kpis, summary.total_portfolio_kpis, summary.kpi_union])
def test_empty_tables_have_no_indicators(spark, operator):
    assert operator(spark.createDataFrame([], CELLS), spark.createDataFrame([], CATALOG)).count() == 0
