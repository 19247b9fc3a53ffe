"""Hand-worked country exposure cases: hierarchy levels, United States and China,
exited countries, subtotals and display order."""

import datetime as dt

import pytest

from folioscope.operators import geography

NODE_COLS = (
    "portfolio_code string, as_of date, source_file string, row_no long, loaded_at timestamp, "
    "load_id long, parent_node string, asset_id string, weight string, active_weight string"
)
C, B = dt.date(2025, 3, 31), dt.date(2024, 12, 31)
T = dt.datetime(2025, 4, 2)


def nodes(code, day, rows, file="f"):
    return [(code, day, f"{code}-{day}-{file}", i, T, 1, p, a, w, aw) for i, (p, a, w, aw) in enumerate(rows)]


@pytest.fixture()
def codes(spark):
    # Made-up country dimension for the test; one name covers two codes.
    return spark.createDataFrame(
        [
            ("United States of America", "US", "USA", 840),
            ("China ", "CN", "CHN", 156),
            ("China", "CX", "CHQ", None),
            ("France ", "FR", "FRA", 250),
            ("Japan", "JP", "JPN", 392),
        ],
        "country string, alpha2 string, alpha3 string, numeric long",
    )


def hierarchy(day, japan="1.0%", with_france=True):
    rows = [
        (None, "ALL", "100%", "0%"),
        ("/", "U.S.", "40%", "2.0%"),
        ("/U.S.", "USA", "40%", "2.0%"),
        ("/", "Europe", "30%", "1.0%"),
        ("/Emerging Markets", "CHN", "5%", "0.5%"),
        ("/Emerging Markets", "CHQ", "1%", "0.25%"),
        ("/Asia", "JPN", "10%", japan),
        ("/Asia/JPN", "X1", "1%", "9%"),
        ("/Europe-North", "FRA", "1%", "9%"),
    ]
    if with_france:
        rows.append(("/Europe", "FRA", None, "3%"))
        rows.append(("/Europe", "FRA", "2%", "1.5%"))
    return rows


def test_levels_us_and_china(spark, codes):
    df = spark.createDataFrame(nodes("P1", C, hierarchy(C)), NODE_COLS)
    h = {r.row_no: (r.region, r.asset_id) for r in geography.hierarchy_regions(df).collect()}
    assert h == {
        1: ("U.S.", "U.S."),
        3: ("Europe", "Europe"),
        4: ("Emerging Markets", "CHN"),
        5: ("Emerging Markets", "CHQ"),
        6: ("Asia", "JPN"),
        9: ("Europe", "FRA"),
        10: ("Europe", "FRA"),
    }
    expo = {(r.region, r.country): r.active_weight for r in geography.country_exposure(df, codes).collect()}
    assert expo == {
        ("United States of America", "United States of America"): 0.02,
        ("China", "China"): 0.0075,
        ("Asia", "Japan"): 0.01,
        ("Europe", "France"): 0.015,
    }


def _setup(spark, codes):
    # Made-up catalog and groups: P1 and P2 in Group A; P3 listed in an unknown group.
    catalog = spark.createDataFrame(
        [
            ("k1", "P1", ["Group B", "Group A"]),
            ("k2", "P2", ["Group A"]),
            ("k3", "P3", ["Unknown"]),
        ],
        "portfolio_key string, portfolio_code string, member_of array<string>",
    )
    groups = spark.createDataFrame([("Group A", 1), ("Group B", 2)], "benchmark string, ord int")
    rows = (
        nodes("P1", C, hierarchy(C, with_france=False))
        + nodes("P1", B, hierarchy(B))
        + nodes("P2", C, hierarchy(C, japan="2%"))
        + nodes("P2", B, hierarchy(B))
    )
    order = spark.createDataFrame(
        [("United States of America", 1), ("China", 2), ("Europe", 3)], "region string, ord int"
    )
    return catalog, groups, spark.createDataFrame(rows, NODE_COLS), codes, order


def test_assignment_takes_first_group(spark, codes):
    catalog, groups, *_ = _setup(spark, codes)
    got = {r.portfolio_code: r.benchmark for r in geography.benchmark_assignment(catalog, groups).collect()}
    assert got == {"P1": "Group A", "P2": "Group A"}


def test_exited_country_keeps_a_row(spark, codes):
    catalog, groups, cn, codes, _ = _setup(spark, codes)
    ch = {
        (r.portfolio_code, r.country): (r.active_weight, r.change)
        for r in geography.exposure_change(catalog, groups, cn, codes, C, B).collect()
    }
    assert ch[("P1", "France")] == (0.0, -0.015)
    assert ch[("P2", "France")] == (0.015, 0.0)
    assert ch[("P2", "Japan")] == pytest.approx((0.02, 0.01))


def test_subtotals_and_order(spark, codes):
    catalog, groups, cn, codes, order = _setup(spark, codes)
    rows = geography.region_subtotals(catalog, groups, cn, codes, C, B).collect()
    detail = [r for r in rows if not r.is_total]
    totals = {(r.portfolio_code, r.region): r for r in rows if r.is_total}
    for (p, region), t in totals.items():
        parts = [r for r in detail if r.portfolio_code == p and r.region == region]
        assert t.country == region
        assert t.active_weight == pytest.approx(sum(r.active_weight for r in parts))
        assert t.change == pytest.approx(sum(r.change for r in parts))
    comp = geography.country_comparison(catalog, groups, cn, codes, order, C, B).collect()
    assert {r.region for r in comp} == {"United States of America", "China", "Europe"}
    seq = sorted({(r.row_order, r.region, r.country, r.is_total) for r in comp})
    assert [(s[1], s[2], s[3]) for s in seq] == [
        ("United States of America", "United States of America", True),
        ("United States of America", "United States of America", False),
        ("China", "China", True),
        ("China", "China", False),
        ("Europe", "Europe", True),
        ("Europe", "France", False),
    ]
    assert [s[0] for s in seq] == [1, 2, 3, 4, 5, 6]
