"""Raw report exports in the drop folder: the catalog of expected files, file
discovery, and CSV parsing.

The drop folder is laid out as ``<root>/<yyyyMMdd>/<folder>/<prefix>#<tag>.csv``.
The catalog says, per portfolio and report, which folder and file-name prefix
to expect and how many preamble lines each export carries. Exports are held
as text in a table (``export_files.content``), one file per row, so parsing
is per row and never shuffles: the text is split into lines and fields with
array functions, inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.dates import month_ends_between
from folioscope.sources.dimensions import checked_broadcast

DEFAULT_ROOT = "/drop/exports"
# Report dates the catalog spans by default: every month-end in this range.
CATALOG_START = "2023-01-31"
CATALOG_END = "2025-06-30"
DETAIL = "detail"
# Exports whose catalog layout is copied to every executor at most.
WINNERS_TO_COPY = 20_000
# Field tokens read as missing.
MISSING_TOKENS = ("", "N/A")
# Stands for a comma inside double quotes while a line is split; not a character of any text.
QUOTED_COMMA = "\uffff"


def _date(d: str | dt.date) -> Column:
    return F.lit(d).cast("date") if isinstance(d, str) else F.lit(d)


# Catalog ---------------------------------------------------------------------


def catalog_reports(portfolio_catalog: DataFrame) -> DataFrame:
    """One row per catalog portfolio and report entry."""
    return portfolio_catalog.select(
        "portfolio_key", "portfolio_code", F.explode("reports").alias("r")
    ).select("portfolio_key", "portfolio_code", "r.*")


def _naming(d: Column) -> tuple[Column, Column]:
    """Expected folder and file prefix under the five naming schemes.

    The first catalog key present picks the scheme: ``trailing_name``,
    ``prefix_name``, ``filename_prefix``, ``settings``, else a custom folder.
    """
    code, settings = F.col("portfolio_code"), F.coalesce(F.col("settings"), F.lit(""))
    filename = F.col("filename")
    plain_prefix = F.concat(d, F.lit("_"), code, F.lit("_"), filename, F.lit("#"))
    code_folder = F.concat(d, F.lit("_"), code, F.lit(" "), settings)
    trailing, named, fprefix = (
        F.col("trailing_name"),
        F.col("prefix_name"),
        F.col("filename_prefix"),
    )
    folder = (
        F.when(trailing.isNotNull(), F.concat(d, F.lit("_"), code, F.lit(" "), trailing, F.lit(" "), settings))
        .when(named.isNotNull(), F.concat(d, F.lit("_"), named, F.lit(" "), code, F.lit(" "), settings))
        .when(fprefix.isNotNull() | F.col("settings").isNotNull(), code_folder)
        .otherwise(F.concat(d, F.lit("_"), F.col("folder_name")))
    )
    prefix = (
        F.when(trailing.isNotNull() | named.isNotNull(), plain_prefix)
        .when(
            fprefix.isNotNull(),
            F.concat(d, F.lit("_"), code, F.lit("_"), fprefix, F.lit("_"), filename, F.lit("#")),
        )
        .when(F.col("settings").isNotNull(), plain_prefix)
        .otherwise(F.concat(d, F.lit("_"), filename, F.lit("#")))
    )
    return folder, prefix


def _with_naming(reports: DataFrame) -> DataFrame:
    d = F.date_format("as_of", "yyyyMMdd")
    folder, prefix = _naming(d)
    return reports.withColumn("folder", folder).withColumn("file_prefix", prefix)


def report_catalog(
    portfolio_catalog: DataFrame, start: str | dt.date = CATALOG_START, end: str | dt.date = CATALOG_END
) -> DataFrame:
    """Expected folder and file prefix per portfolio, report and month-end."""
    reports = catalog_reports(portfolio_catalog).withColumn(
        "as_of", F.explode(month_ends_between(_date(start), _date(end)))
    )
    return _with_naming(reports).select(
        "portfolio_key", "portfolio_code", "report", "as_of", "folder", "file_prefix"
    )


def date_folder(root: str = DEFAULT_ROOT) -> Column:
    """The ``yyyyMMdd`` folder directly under the drop root that holds ``path``, else empty text."""
    pattern = "^" + root.rstrip("/").replace(".", r"\.") + r"/([0-9]{8})/"
    return F.regexp_extract("path", pattern, 1)


def folder_dates(export_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Report dates: the ``yyyyMMdd`` folders directly under the drop root."""
    d = date_folder(root)
    return (
        export_files.select(d.alias("d"))
        .filter(F.col("d") != "")
        .distinct()
        .select(F.try_to_date("d", "yyyyMMdd").alias("as_of"))
        .filter(F.col("as_of").isNotNull())
    )


def expected_exports(
    portfolio_catalog: DataFrame,
    dates: DataFrame | list[dt.date],
    root: str = DEFAULT_ROOT,
    start: str | dt.date = CATALOG_START,
    end: str | dt.date = CATALOG_END,
) -> DataFrame:
    """Every catalog report at every report date in ``dates``, with folder, prefix
    and preamble length.

    A list of dates is taken as it is. Of a table, the month-ends of the range
    count: each catalog row expands over that calendar (a generator, no join), and
    the dates that have a folder are kept by a semi-join.
    """
    reports = catalog_reports(portfolio_catalog)
    if isinstance(dates, list):
        reports = reports.withColumn("as_of", F.explode(F.array(*map(F.lit, dates))))
    else:
        reports = reports.withColumn("as_of", F.explode(month_ends_between(_date(start), _date(end))))
        reports = reports.join(checked_broadcast(dates), "as_of", "left_semi")
    named = _with_naming(reports)
    detail = F.filter("sub_tables", lambda s: s["name"] == DETAIL)
    skip = F.coalesce(F.get(detail, 0)["skiprows"], F.lit(0))
    expected_dir = F.concat(
        F.lit(root.rstrip("/") + "/"), F.date_format("as_of", "yyyyMMdd"), F.lit("/"), F.col("folder")
    )
    return named.select(
        "portfolio_key",
        "portfolio_code",
        "report",
        "as_of",
        "folder",
        "file_prefix",
        expected_dir.alias("expected_dir"),
        skip.cast("int").alias("skiprows"),
        "sub_tables",
    )


def _file_parts(export_files: DataFrame) -> DataFrame:
    name = F.substring_index("path", "/", -1)
    folder = F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)")
    return export_files.select(
        "*", name.alias("name"), folder.alias("dir")
    ).withColumn("stem", F.substring_index("name", "#", 1))


def matched_files(expected: DataFrame, export_files: DataFrame) -> DataFrame:
    """Every (expected export, file) pair where the file sits in the expected folder,
    its name starts with the expected prefix and ends with ``.csv``.

    The join key is the folder plus the name up to its first ``#``, which every
    matching file shares with its prefix, so candidate pairs stay narrow; the
    exact prefix test is the residual condition.
    """
    files = _file_parts(export_files)
    exp = expected.withColumn("stem_e", F.substring_index("file_prefix", "#", 1))
    cond = (
        (files.dir == exp.expected_dir)
        & (files.stem == exp.stem_e)
        & files.name.startswith(exp.file_prefix)
        & files.name.endswith(".csv")
    )
    return exp.join(files, cond, "inner")


def _discovery_dates(
    portfolio_catalog: DataFrame, export_files: DataFrame, root: str, start, end
) -> DataFrame:
    return folder_dates(export_files, root)


def winners(
    expected: DataFrame, export_files: DataFrame
) -> DataFrame:
    """Per expected export with any match: the greatest matching path and the count."""
    m = matched_files(expected, export_files)
    keys = ["portfolio_key", "portfolio_code", "report", "as_of"]
    return m.groupBy(*keys).agg(
        F.max("path").alias("path"),
        F.count("*").alias("n_matches"),
    )


def report_discovery(
    portfolio_catalog: DataFrame,
    export_files: DataFrame,
    root: str = DEFAULT_ROOT,
    start=CATALOG_START,
    end=CATALOG_END,
) -> DataFrame:
    """The one file each expected export is read from: the greatest matching path."""
    dates = _discovery_dates(portfolio_catalog, export_files, root, start, end)
    w = winners(expected_exports(portfolio_catalog, dates, root, start, end), export_files.select("path"))
    return w.select("portfolio_key", "report", "as_of", "path", F.col("n_matches").cast("long"))


def missing_reports(
    portfolio_catalog: DataFrame,
    export_files: DataFrame,
    root: str = DEFAULT_ROOT,
    start=CATALOG_START,
    end=CATALOG_END,
) -> DataFrame:
    """Expected exports with no matching file (files without content still match)."""
    dates = _discovery_dates(portfolio_catalog, export_files, root, start, end)
    expected = expected_exports(portfolio_catalog, dates, root, start, end)
    found = winners(expected, export_files.select("path"))
    return expected.join(found, ["portfolio_key", "report", "as_of"], "left_anti").select(
        "portfolio_key", "report", "as_of", "folder", "file_prefix"
    )


def file_outcomes(portfolio_catalog: DataFrame, export_files: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """What becomes of every file in the drop folder: ``read`` for an expected export,
    ``superseded`` by a greater path that is read in its place, or ``unexpected``.

    ``newer_unread`` marks a superseded file that was modified after the one read instead,
    so that a correction under the wrong name is noticed. A file that several exports expect has
    a row for each.
    """
    # Report dates are bounded by the calendar.
    dates = [row.as_of for row in folder_dates(export_files, root).collect()]
    files = export_files.select("path", "modified")
    matches = matched_files(expected_exports(portfolio_catalog, dates, root), files)
    export = Window.partitionBy("portfolio_key", "report", "as_of")  # the copies of one export
    read = matches.withColumn("read_path", F.max("path").over(export)).withColumn("read_modified", F.max_by("modified", "path").over(export))
    is_read = F.col("path") == F.col("read_path")
    matched = read.select(
        "path",
        F.when(is_read, "read").otherwise("superseded").alias("outcome"),
        "portfolio_key",
        "report",
        "as_of",
        "read_path",
        (~is_read & (F.col("modified") > F.col("read_modified"))).alias("newer_unread"),
    )
    others = files.select("path").join(matched.select("path"), "path", "left_anti")
    others = others.withColumns({"outcome": F.lit("unexpected"), "newer_unread": F.lit(False)})
    return matched.unionByName(others, allowMissingColumns=True)


# CSV parsing -------------------------------------------------------------------


def raw_fields(line: str | Column) -> Column:
    """Split one CSV line at commas outside double quotes; fields keep their quotes.

    Every second piece between double quotes lies inside a quoted field.
    """
    masked = F.transform(
        F.split(line, '"'),
        lambda piece, i: F.when(i % 2 == 1, F.replace(piece, F.lit(","), F.lit(QUOTED_COMMA))).otherwise(piece),
    )
    fields = F.split(F.array_join(masked, '"'), ",")
    return F.transform(fields, lambda f: F.replace(f, F.lit(QUOTED_COMMA), F.lit(",")))


def _unquote(f: Column) -> Column:
    """Remove surrounding double quotes and turn doubled quotes into one."""
    return F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(f)


def _fields(line: Column) -> Column:
    """The unquoted fields of one CSV line."""
    return F.transform(raw_fields(line), _unquote)


def _cell(raw: Column) -> Column:
    """One data cell: unquoted, with empty fields and ``N/A`` as null."""
    value = _unquote(raw)
    return F.when(~value.isin(*MISSING_TOKENS), value)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions referenced inside per-line lambdas would otherwise be
    re-evaluated for every line (re-splitting the whole file each time).
    """
    return F.get(F.transform(F.array(value), body), 0)


def header_fields(content: Column, skiprows: Column) -> Column:
    """The fields of the header line alone; the text behind it is left in one piece."""
    first_lines = F.split(F.regexp_replace(content, "^\ufeff", ""), "\r?\n", skiprows + 2)
    return _let(F.get(first_lines, skiprows), lambda line: F.when(line.isNotNull(), _fields(line)))


def parse_export(content: Column, skiprows: Column) -> Column:
    """Parse export text into ``struct(headers, lines, long_lines)``.

    A leading byte-order mark is removed and the text split at CRLF or LF.
    The first ``skiprows`` physical lines are skipped, the next is the header,
    and later empty lines are dropped. ``lines`` holds the kept data lines in
    file order, padded with nulls to the header width; empty fields and
    ``N/A`` are null. ``long_lines`` holds the lines with more fields than the
    header, with their zero-based physical line number, for quarantine.
    Null when there is no content or no header line.
    """
    text = F.regexp_replace(content, "^\ufeff", "")

    def with_lines(phys: Column) -> Column:
        header_line = F.get(phys, skiprows)
        start = skiprows + 2
        rest = F.slice(phys, start, F.greatest(F.size(phys) - start + 1, F.lit(0)))
        numbered = F.transform(
            rest, lambda l, i: F.struct((i + skiprows + 1).cast("long").alias("line_no"), l.alias("line"))
        )
        parsed = F.transform(
            F.filter(numbered, lambda x: x["line"] != ""),
            lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line"), raw_fields(x["line"]).alias("f")),
        )

        def with_parsed(lines: Column) -> Column:
            def with_headers(headers: Column) -> Column:
                width = F.size(headers)
                kept = F.filter(lines, lambda x: F.size(x["f"]) <= width)
                padded = F.transform(
                    kept,
                    lambda x: F.transform(F.array_repeat(F.lit(0), width), lambda _, i: _cell(F.get(x["f"], i))),
                )
                long_lines = F.transform(
                    F.filter(lines, lambda x: F.size(x["f"]) > width),
                    lambda x: F.struct(x["line_no"].alias("line_no"), x["line"].alias("line")),
                )
                return F.struct(headers.alias("headers"), padded.alias("lines"), long_lines.alias("long_lines"))

            return _let(_fields(header_line), with_headers)

        return F.when(header_line.isNotNull(), _let(parsed, with_parsed))

    return F.when(content.isNotNull(), _let(F.split(text, "\r?\n"), with_lines))


def _winning_contents(
    portfolio_catalog: DataFrame, export_files: DataFrame, dates: DataFrame, root: str, start, end
) -> DataFrame:
    """File contents of every winning export, with its catalog layout.

    The winners are one row per expected export, about a kilobyte each with its layout.
    While they are few they are broadcast, so that the export text isn't shuffled and
    parsing runs in the scan tasks. Winners of a large catalog would fill the driver, and are joined
    with a shuffle.
    """
    expected = expected_exports(portfolio_catalog, dates, root, start, end)
    w = winners(expected, export_files.select("path"))
    meta = expected.select("portfolio_key", "report", "as_of", "skiprows", "sub_tables")
    picked = checked_broadcast(w.join(meta, ["portfolio_key", "report", "as_of"]), WINNERS_TO_COPY)
    return export_files.select("path", "content").join(picked, "path")


def scanned_lines(files: DataFrame, skiprows: Column | None = None) -> DataFrame:
    """One row per kept data line of each file: ``row_no`` from 0, headers, cells.

    A file without content or header line parses to null and yields no lines.
    The lines are exploded with an outer generator and the empty results
    filtered afterwards: a filter on the parse result (or the one Spark infers
    from a plain generator) would be pushed below the parse and evaluate it twice.
    """
    skip = F.col("skiprows") if skiprows is None else skiprows
    parsed = files.withColumn("p", parse_export(F.col("content"), skip))
    return (
        parsed.select(
            "*", F.col("p.headers").alias("headers"), F.posexplode_outer("p.lines").alias("row_no", "cells")
        )
        .filter(F.col("row_no").isNotNull())
        .drop("p", "content")
        .withColumn("row_no", F.col("row_no").cast("long"))
    )


def report_scan(
    portfolio_catalog: DataFrame,
    export_files: DataFrame,
    root: str = DEFAULT_ROOT,
    start=CATALOG_START,
    end=CATALOG_END,
) -> DataFrame:
    """Header and data lines of every winning export file."""
    dates = _discovery_dates(portfolio_catalog, export_files, root, start, end)
    files = _winning_contents(portfolio_catalog, export_files, dates, root, start, end)
    return scanned_lines(files).select("path", "row_no", "headers", "cells")


def _bound(b: Column, n: Column, default: Column) -> Column:
    """Python-style slice bound: null is open, negative counts from the end, clamped."""
    v = F.when(b.isNull(), default).when(b < 0, n + b).otherwise(b)
    return F.least(F.greatest(v, F.lit(0)), n)


def report_subtables(
    portfolio_catalog: DataFrame,
    export_files: DataFrame,
    root: str = DEFAULT_ROOT,
    start=CATALOG_START,
    end=CATALOG_END,
) -> DataFrame:
    """Named sub-tables cut from each winning export by zero-based, half-open row
    and column ranges; rows are renumbered from 0 within each sub-table."""
    dates = _discovery_dates(portfolio_catalog, export_files, root, start, end)
    files = _winning_contents(portfolio_catalog, export_files, dates, root, start, end)

    def skipped(sub_table: Column) -> Column:
        return F.coalesce(sub_table["skiprows"], F.lit(0))

    # Sub-tables mostly share their preamble length: a file is parsed once for each length.
    parsed = files.select("*", F.explode(F.array_distinct(F.transform("sub_tables", skipped))).alias("skip"))
    parsed = parsed.withColumn("p", parse_export(F.col("content"), F.col("skip"))).drop("content")
    subs = parsed.select("*", F.explode(F.filter("sub_tables", lambda s: skipped(s) == F.col("skip"))).alias("s"))
    n_rows, n_cols = F.size("p.lines"), F.size("p.headers")
    rs, re_ = _bound(F.col("s.start_row"), n_rows, F.lit(0)), _bound(F.col("s.end_row"), n_rows, n_rows)
    cs, ce = _bound(F.col("s.start_col"), n_cols, F.lit(0)), _bound(F.col("s.end_col"), n_cols, n_cols)
    subs = subs.select(
        "portfolio_key", "report", "as_of",
        F.col("s.name").alias("sub_table"),
        F.filter("p.headers", lambda h, i: (i >= cs) & (i < ce)).alias("headers"),
        F.filter("p.lines", lambda l, i: (i >= rs) & (i < re_)).alias("lines"),
        cs.alias("cs"), ce.alias("ce"),
    )
    out = subs.select(
        "portfolio_key", "report", "as_of", "sub_table", "headers",
        F.posexplode(
            F.transform("lines", lambda l: F.filter(l, lambda c, i: (i >= F.col("cs")) & (i < F.col("ce"))))
        ).alias("row_no", "cells"),
    )
    return out.select(
        "portfolio_key", "report", "as_of", "sub_table",
        F.col("row_no").cast("long").alias("row_no"), "headers", "cells",
    )


def scanned_headers(
    portfolio_catalog: DataFrame,
    export_files: DataFrame,
    dates: DataFrame,
    root: str = DEFAULT_ROOT,
    start=CATALOG_START,
    end=CATALOG_END,
) -> DataFrame:
    """Header fields of every winning file: ``path``, ``report``, ``headers``
    (null for a file without content or header line)."""
    files = _winning_contents(portfolio_catalog, export_files, dates, root, start, end)
    return files.select("path", "report", header_fields(F.col("content"), F.col("skiprows")).alias("headers"))
