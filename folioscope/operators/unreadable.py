"""Landed values that the reports drop or leave blank because they can't be read.

Reports go on without a value that isn't a number, a line of the wrong width or a line
without its date. This lists each of them with its place, so that a
missing figure can be traced to the export that broke it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.dates import parse_iso_date
from folioscope.operators.holdings import PCT_COLUMNS
from folioscope.operators.summary import ASSET_NAME, BETA, FACS, FACS_ACTIVE, PORT_SUM, SUMMARY_METRICS
from folioscope.operators.timeseries import FACTOR_RISK, RETURN_DECOMP, RETURN_SERIES, STATISTICS
from folioscope.sources.landed import EXPORT_KEYS, LINE_KEYS, distinct_lines, winning_files
from folioscope.sources.typed import COUNTRY_REPORT

NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
#: Reports whose lines start with a date or the name of a statistic.
DATED = (RETURN_DECOMP, FACTOR_RISK, RETURN_SERIES)
#: Reports whose numbers carry no percent sign.
PLAIN = (FACS, FACS_ACTIVE, BETA)
PROBLEM = "array<struct<problem: string, field: string, text: string>>"


def _problem(problem: str, field: Column | None = None, text: Column | None = None) -> Column:
    nothing = F.lit(None).cast("string")
    return F.struct(
        F.lit(problem).alias("problem"),
        (nothing if field is None else field).alias("field"),
        (nothing if text is None else text).alias("text"),
    )


def _no_number(text: Column, plain: Column) -> Column:
    """Whether a non-null text is no number, with a percent sign at its end unless ``plain``."""
    return text.isNotNull() & ~F.when(plain, text.rlike(NUMBER + r"\z")).otherwise(text.rlike(NUMBER + r"%?\z"))


def _column_problems(columns: tuple[str, ...]) -> Column:
    """Problems in the percent columns of a table with fixed columns."""
    cells = F.array(*[F.when(_no_number(F.col(c), F.lit(False)), _problem("no number", F.lit(c), F.col(c))) for c in columns])
    return F.filter(cells, lambda cell: cell.isNotNull())


def _cell_problems() -> Column:
    """Problems of one line of a report of any width."""
    report, first = F.col("report"), F.get("cells", 0)
    n_headers, n_cells = F.size("headers"), F.size("cells")
    predicted_beta = next(label for name, label, _ in SUMMARY_METRICS if name == "predicted_beta")
    plain = report.isin(*PLAIN) | ((report == PORT_SUM) & F.coalesce(first == predicted_beta, F.lit(False)))
    counts = (report != PORT_SUM) | F.coalesce(first.isin(*[label for _, label, _ in SUMMARY_METRICS]), F.lit(False))

    def cell(text: Column, i: Column) -> Column:
        header = F.get("headers", i)
        wrong = (i > 0) & counts & ~F.coalesce(header == ASSET_NAME, F.lit(False)) & _no_number(text, plain)
        return F.when(wrong, _problem("no number", header, text))

    short = F.when(n_cells < n_headers, _problem("missing cells"))
    dated = F.coalesce(parse_iso_date(first).isNotNull() | first.isin(*STATISTICS), F.lit(False))
    undated = F.when(report.isin(*DATED) & ~dated, _problem("no date", F.get("headers", 0), first))
    found = F.filter(F.concat(F.array(short, undated), F.transform("cells", cell)), lambda p: p.isNotNull())
    return F.when(n_cells > n_headers, F.array(_problem("extra cells"))).otherwise(found)


def unreadable_values(holding_rows: DataFrame, factor_rows: DataFrame, country_nodes: DataFrame, report_cells: DataFrame) -> DataFrame:
    """``portfolio_code, as_of, report, row_no, problem, field, text``: one row per problem in the exports that count.

    A line with more cells than headers is dropped by every report, so nothing else is said of it.
    """
    country_nodes = country_nodes.withColumn("report", F.lit(COUNTRY_REPORT))
    fixed = ((holding_rows, PCT_COLUMNS), (factor_rows, ("contribution",)), (country_nodes, ("weight", "active_weight")))
    parts = [(rows, _column_problems(columns)) for rows, columns in fixed]
    parts.append((report_cells, _cell_problems()))
    found = None
    for lines, problems in parts:
        # Only lines with a problem are exchanged, but the file that counts is chosen over all lines.
        wrong = lines.select(*EXPORT_KEYS, *LINE_KEYS, problems.cast(PROBLEM).alias("problems")).filter(F.size("problems") > 0)
        counting = distinct_lines(wrong.join(winning_files(lines), [*EXPORT_KEYS, "source_file"], "left_semi"))
        rows = counting.select("portfolio_code", "as_of", "report", "row_no", F.inline("problems"))
        found = rows if found is None else found.unionByName(rows)
    return found
