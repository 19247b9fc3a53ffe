"""Monthly sampling of daily factor series: ties on the latest date, the year-to-date
row, and unparseable dates."""

import datetime as dt

import pytest

from folioscope.operators import timeseries

CELLS = (
    "portfolio_code string, as_of date, report string, source_file string, row_no long, "
    "loaded_at timestamp, load_id long, headers array<string>, cells array<string>"
)
H = [
    " ",
    "Active Return Net Contribution (% Period)",
    "Active Return Net Contribution (% Period Cumulative)",
    "Country Return Net Contribution (% Period)",
    "Country Return Net Contribution (% Period Cumulative)",
]
D = dt.date(2025, 6, 30)
T = dt.datetime(2025, 7, 2)


def frame(spark, lines, report="factors_return_decomp_by_factor", headers=H):
    rows = [("P1", D, report, "f1", i, T, 1, headers, c) for i, c in enumerate(lines)]
    return spark.createDataFrame(rows, CELLS)


def made_up_lines():
    # Made-up daily lines for the test: four statistics lines, then days.
    stats = [[s, "1%", "1%", "1%", "1%"] for s in ("Mean", "Std Dev", "Min", "Max")]
    days = [
        ["2025-04-01", "1%", "1%", "2%", "2%"],
        ["2025-04-30", "1%", "2%", "2%", "4%"],
        ["2025-04-30", "3%", "5%", "1%", "5%"],
        ["2025-05-31", "1%", "6%", "1%", "6%"],
        ["not a date", "9%", "9%", "9%", "9%"],
        ["2025-06-02", "-1%", "5%", None, "7%"],
    ]
    return stats + days


def test_sampling_keeps_ties_and_labels_first_day(spark):
    got = sorted((r.row_no, r.date, r.period) for r in timeseries.month_end_sample(frame(spark, made_up_lines())).collect())
    assert got == [
        (5, dt.date(2025, 4, 30), dt.date(2025, 4, 1)),
        (6, dt.date(2025, 4, 30), dt.date(2025, 4, 1)),
        (7, dt.date(2025, 5, 31), dt.date(2025, 5, 1)),
        (9, dt.date(2025, 6, 2), dt.date(2025, 6, 1)),
    ]


def test_year_to_date_row_uses_last_cumulative(spark):
    rows = timeseries.return_decomposition(frame(spark, made_up_lines())).collect()
    total = {r.factor: (r.value, r.active_cumulative) for r in rows if r.is_total}
    assert total == {"Active": (0.05, 0.05), "Country": (0.07, 0.05)}
    may = {r.factor: r.value for r in rows if r.period == "2025-05-01"}
    assert may == {"Active": 0.01, "Country": 0.01}
    assert sorted(r.value for r in rows if r.period == "2025-04-01" and r.factor == "Country") == [0.01, 0.02]
    fytd = {r.factor: r.contribution for r in timeseries.fytd_contribution(frame(spark, made_up_lines())).collect()}
    assert fytd == {"Active": 0.05, "Country": 0.07}


def test_latest_risk_keeps_null_last_value(spark):
    headers = [" ", "Net Period Forecast Active Risk", "Net Period Forecast Risk Indices Active Risk Contribution"]
    lines = [["Mean", "1%", "1%"]] * 4 + [["2025-04-30", "2%", "1%"], ["2025-05-30", "3%", None]]
    got = {
        r.factor: r.contribution
        for r in timeseries.latest_risk(frame(spark, lines, "factors_risk", headers)).collect()
    }
    assert got == {"Active": 0.03, "Risk Indices": None}
