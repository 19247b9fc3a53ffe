"""CSV parsing of export text, catalog naming and file discovery on small hand-made inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from folioscope.sources import exports

SUB = StructType(
    [
        StructField("name", StringType()),
        StructField("skiprows", IntegerType()),
        StructField("start_row", IntegerType()),
        StructField("end_row", IntegerType()),
        StructField("start_col", IntegerType()),
        StructField("end_col", IntegerType()),
    ]
)
REPORT = StructType(
    [
        StructField("report", StringType()),
        StructField("filename", StringType()),
        StructField("settings", StringType()),
        StructField("folder_name", StringType()),
        StructField("trailing_name", StringType()),
        StructField("prefix_name", StringType()),
        StructField("filename_prefix", StringType()),
        StructField("sub_tables", ArrayType(SUB)),
    ]
)
CATALOG = StructType(
    [
        StructField("portfolio_key", StringType()),
        StructField("portfolio_code", StringType()),
        StructField("portfolio_prefix", StringType()),
        StructField("portfolio_name", StringType()),
        StructField("kind", StringType()),
        StructField("domestic", BooleanType()),
        StructField("keeps_sector_history", BooleanType()),
        StructField("excluded", BooleanType()),
        StructField("member_of", ArrayType(StringType())),
        StructField("time_series", StringType()),
        StructField("reports", ArrayType(REPORT)),
    ]
)
FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified", TimestampType()),
        StructField("content", StringType()),
    ]
)


def parse(spark, text, skip):
    df = spark.createDataFrame([(text,)], "content string")
    return df.select(exports.parse_export(F.col("content"), F.lit(skip)).alias("p")).first().p


def test_preamble_header_and_fields(spark):
    # Made-up export text: BOM, a two-line preamble with a blank line, CRLF ends,
    # a quoted field with a comma and a doubled quote, N/A and empty fields.
    text = '﻿Title line\r\n\r\nName,Sector,Weight\r\n"Acme, Inc.",Tech,1.5%\r\n"Say ""hi""",N/A,\r\n\r\nBeta Co,Energy\n'
    p = parse(spark, text, 2)
    assert p.headers == ["Name", "Sector", "Weight"]
    assert p.lines == [["Acme, Inc.", "Tech", "1.5%"], ['Say "hi"', None, None], ["Beta Co", "Energy", None]]
    assert p.long_lines == []


def test_over_long_lines_are_set_aside_and_not_numbered(spark):
    # Made-up export text with one line carrying an extra field.
    text = "A,B\r\n1,2\r\n3,4,5\r\n6,7\r\n"
    p = parse(spark, text, 0)
    assert p.lines == [["1", "2"], ["6", "7"]]
    assert [(x.line_no, x.line) for x in p.long_lines] == [(2, "3,4,5")]


def test_missing_content_or_header_gives_null(spark):
    assert parse(spark, None, 0) is None
    assert parse(spark, "only one line", 3) is None


def test_header_only_file_has_no_lines(spark):
    p = parse(spark, "A,B\r\n", 0)
    assert p.headers == ["A", "B"] and p.lines == []


def _catalog(spark, reports):
    # Made-up catalog entry for the tests.
    return spark.createDataFrame(
        [("k1", "PX01", "k1", "Test Fund", "standard", False, True, False, ["Group A"], "x", reports)],
        CATALOG,
    )


def _sub(skip=0, sr=None, er=None, sc=None, ec=None, name="detail"):
    return (name, skip, sr, er, sc, ec)


def test_naming_schemes_in_precedence_order(spark):
    reports = [
        ("r_trailing", "Trail", "S1", None, "COUNTRY", "pre", "fp", [_sub()]),
        ("r_prefix", "Pref", "S2", None, None, "pre", "fp", [_sub()]),
        ("r_fprefix", "FP", "S3", None, None, None, "fp", [_sub()]),
        ("r_settings", "Set", "S4", None, None, None, None, [_sub()]),
        ("r_custom", "Cust", None, "Custom Folder", None, None, None, [_sub()]),
    ]
    cat = exports.report_catalog(_catalog(spark, reports), "2024-03-31", "2024-03-31")
    got = {r.report: (r.folder, r.file_prefix) for r in cat.collect()}
    d = "20240331"
    assert got == {
        "r_trailing": (f"{d}_PX01 COUNTRY S1", f"{d}_PX01_Trail#"),
        "r_prefix": (f"{d}_pre PX01 S2", f"{d}_PX01_Pref#"),
        "r_fprefix": (f"{d}_PX01 S3", f"{d}_PX01_fp_FP#"),
        "r_settings": (f"{d}_PX01 S4", f"{d}_PX01_Set#"),
        "r_custom": (f"{d}_Custom Folder", f"{d}_Cust#"),
    }


def test_calendar_spans_month_ends(spark):
    reports = [("r", "R", "S", None, None, None, None, [_sub()])]
    cat = exports.report_catalog(_catalog(spark, reports), "2024-01-15", "2024-03-02")
    assert sorted(r.as_of for r in cat.collect()) == [
        dt.date(2024, 1, 31),
        dt.date(2024, 2, 29),
        dt.date(2024, 3, 31),
    ]
    assert exports.report_catalog(_catalog(spark, reports), "2024-05-31", "2024-03-31").count() == 0


def _files(spark, rows):
    ts = dt.datetime(2024, 4, 2)
    return spark.createDataFrame([(p, 1, ts, c) for p, c in rows], FILES)


def test_discovery_greatest_path_wins_and_missing_listed(spark):
    reports = [
        ("alpha", "Alpha", "RISK", None, None, None, None, [_sub(1)]),
        ("beta", "Beta", "RISK", None, None, None, None, [_sub()]),
    ]
    cat = _catalog(spark, reports)
    base = "/drop/exports/20240331/20240331_PX01 RISK"
    files = _files(
        spark,
        [
            (f"{base}/20240331_PX01_Alpha#aaa.csv", "pre\r\nH\r\nold\r\n"),
            (f"{base}/20240331_PX01_Alpha#bbb.csv", "pre\r\nH\r\nnew\r\n"),
            (f"{base}/20240331_PX01_Alpha#ccc.txt", "not a csv"),
            (f"{base}/20240331_PX01_alpha#zzz.csv", "wrong case"),
        ],
    )
    disc = exports.report_discovery(cat, files).collect()
    assert [(r.report, r.path.split("#")[1], r.n_matches) for r in disc] == [("alpha", "bbb.csv", 2)]
    missing = exports.missing_reports(cat, files).collect()
    assert [(r.report, r.folder, r.file_prefix) for r in missing] == [
        ("beta", "20240331_PX01 RISK", "20240331_PX01_Beta#")
    ]
    scan = exports.report_scan(cat, files).collect()
    assert [(r.headers, r.cells) for r in scan] == [(["H"], ["new"])]


def test_every_file_of_the_drop_folder_has_an_outcome(spark):
    cat = _catalog(spark, [("rep", "Rep", "RISK", None, None, None, None, [_sub(0)])])
    base = "/drop/exports/20240331/20240331_PX01 RISK/20240331_PX01_Rep#"
    days = {f"{base}1.csv": 3, f"{base}2.csv": 1, f"{base}3.csv": 2, f"{base}4.txt": 9, "/drop/exports/readme": 1}
    files = spark.createDataFrame([(path, 1, dt.datetime(2024, 4, day), None) for path, day in days.items()], FILES)
    found = {r.path: (r.outcome, r.report, r.read_path, r.newer_unread) for r in exports.file_outcomes(cat, files).collect()}
    assert found == {
        f"{base}1.csv": ("superseded", "rep", f"{base}3.csv", True),
        f"{base}2.csv": ("superseded", "rep", f"{base}3.csv", False),
        f"{base}3.csv": ("read", "rep", f"{base}3.csv", False),
        f"{base}4.txt": ("unexpected", None, None, False),
        "/drop/exports/readme": ("unexpected", None, None, False),
    }


def test_subtables_slice_rows_and_columns_with_negative_bounds(spark):
    reports = [
        (
            "rep",
            "Rep",
            "RISK",
            None,
            None,
            None,
            None,
            [_sub(0, 1, -1, 1, None, "detail"), _sub(0, None, 1, 0, -1, "summary")],
        )
    ]
    cat = _catalog(spark, reports)
    text = "A,B,C\r\n0,a,x\r\n1,b,y\r\n2,c,z\r\n3,d,w\r\n"
    files = _files(spark, [("/drop/exports/20240331/20240331_PX01 RISK/20240331_PX01_Rep#1.csv", text)])
    rows = exports.report_subtables(cat, files).orderBy("sub_table", "row_no").collect()
    got = [(r.sub_table, r.row_no, r.headers, r.cells) for r in rows]
    assert got == [
        ("detail", 0, ["B", "C"], ["b", "y"]),
        ("detail", 1, ["B", "C"], ["c", "z"]),
        ("summary", 0, ["A", "B"], ["0", "a"]),
    ]


def test_quoted_fields_of_any_length_and_place(spark):
    long = "a,b" * 40_000
    lines = ['A,B', 'x "p,q" y,1', f'"{long}",2', '"say ""hi, you""",3', '",",""', "4,"]
    row = spark.createDataFrame([("\r\n".join(lines),)], "content string")
    parsed = row.select(exports.parse_export(F.col("content"), F.lit(0)).alias("p")).first().p
    assert parsed.long_lines == []
    assert parsed.lines == [['x "p,q" y', "1"], [long, "2"], ['say "hi, you"', "3"], [",", None], ["4", None]]
