"""Unreadable landed values, one made-up case for each rule."""

import datetime as dt

from folioscope.operators.holdings import PCT_COLUMNS
from folioscope.operators.unreadable import unreadable_values
from folioscope.sources.landed import winning_files

DAY = dt.date(2025, 3, 31)
KEYS = "portfolio_code string, as_of date, source_file string, row_no long, "


def test_each_problem_is_listed_with_its_place(spark):
    def cells(report, headers, *lines, file="b"):
        return [("P", DAY, f"{report}-{file}", i, report, headers, line) for i, line in enumerate(lines)]

    lines = [
        *cells("facs", ["Asset ID", "Asset Name", "Size"], ["1", "n/m", "0.5"], ["x", None, "5%"], ["1", "a"], ["1", "a", "b", "c"]),
        *cells("factors_risk", ["", "Risk"], ["2025-01-31", "1%"], ["2025-13-31", "-1.5%"], [None, None], ["Std Dev", "n.a."]),
        *cells("port_sum", ["Label", "Value"], ["Benchmark", "World"], ["Predicted Beta", "1.1%"], ["Active Risk", "2.5%"], ["Active Share", "high"]),
        *cells("as_return_table", ["Label", "Value"], ["a", "displaced"], file="a"),
        *cells("as_return_table", ["Label", "Value"], ["a", "1 %"], ["a", "--1"], ["a", "5%\n"]),
    ]
    lines.append(lines[1])  # landed twice
    report_cells = spark.createDataFrame(lines, KEYS + "report string, headers array<string>, cells array<string>")
    measures = [None] * (len(PCT_COLUMNS) - 2) + ["1e5", "7.25%"]
    holdings = spark.createDataFrame([("P", DAY, "b", 0, "specific", *measures)], KEYS + "report string, " + ", ".join(f"{c} string" for c in PCT_COLUMNS))
    factors = spark.createDataFrame([("P", DAY, "b", 0, "style_risk", "")], KEYS + "report string, contribution string")
    nodes = spark.createDataFrame([("P", DAY, "b", 9, "3", "?")], KEYS + "weight string, active_weight string")
    found = [tuple(row)[2:] for row in unreadable_values(holdings, factors, nodes, report_cells).collect()]
    assert sorted(found, key=repr) == sorted(
        [
            ("facs", 1, "no number", "Size", "5%"),
            ("facs", 2, "missing cells", None, None),
            ("facs", 3, "extra cells", None, None),
            ("factors_risk", 1, "no date", "", "2025-13-31"),
            ("factors_risk", 2, "no date", "", None),
            ("factors_risk", 3, "no number", "Risk", "n.a."),
            ("port_sum", 1, "no number", "Value", "1.1%"),
            ("port_sum", 3, "no number", "Value", "high"),
            ("as_return_table", 0, "no number", "Value", "1 %"),
            ("as_return_table", 1, "no number", "Value", "--1"),
            ("as_return_table", 2, "no number", "Value", "5%\n"),
            ("specific", 0, "no number", PCT_COLUMNS[-2], "1e5"),
            ("style_risk", 0, "no number", "contribution", ""),
            ("country_exposure", 9, "no number", "active_weight", "?"),
        ],
        key=repr,
    )


def test_files_that_count_are_chosen_without_sorting_all_lines(spark):
    lines = spark.createDataFrame([("P", dt.date(2025, 3, 31), "r", f) for f in ("a", "c", "b", "c")], "portfolio_code string, as_of date, report string, source_file string")
    files = winning_files(lines)
    assert [row.source_file for row in files.collect()] == ["c"]
    plan = files._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" in plan and "HashAggregate" in [line for line in plan.splitlines() if "Aggregate" in line][-1]
