"""Which landed lines count.

An export may be landed more than once: a restatement arrives as a second
file for the same portfolio, date and report, and a landing run may write a
line twice. The rule everywhere is: per export key only the file with the
greatest path counts, and a line (``source_file``, ``row_no``) counts once.

The winner is chosen by aggregating the keys alone (partial aggregation, one
row per file) and semi-joining back, never by a window over the portfolio
key: one portfolio may hold a large share of all lines, and a window would put
every line of it into one task.

A build that reads the same lines for many reports settles them once: ``settled`` gives the
lines that count without the columns that tell landings apart. A table
without ``source_file`` is such a table, and the functions here return it as it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_KEYS = ("portfolio_code", "as_of", "report")
LINE_KEYS = ("source_file", "row_no")


def export_keys(df: DataFrame, keys: Sequence[str] = EXPORT_KEYS) -> list[str]:
    """The export key columns present in ``df`` (``country_nodes`` has no report)."""
    return [k for k in keys if k in df.columns]


def winning_files(df: DataFrame, keys: Sequence[str] = EXPORT_KEYS) -> DataFrame:
    """One row per export key with the greatest ``source_file``.

    The files are listed first: Spark sorts the rows that it takes the greatest text of,
    and would sort every line. ``max`` ignores repeats, for which Spark leaves such a list out.
    """
    k = export_keys(df, keys)
    files = df.select(*k, "source_file").distinct()
    return files.groupBy(*k).agg(F.max_by("source_file", "source_file").alias("source_file"))


def is_settled(df: DataFrame) -> bool:
    """Whether ``df`` has only lines that count, each once."""
    return "source_file" not in df.columns


def settled(df: DataFrame) -> DataFrame:
    """The lines that count, without the columns that tell landings apart."""
    return latest_export(df).drop("source_file", "loaded_at", "load_id")


def distinct_lines(df: DataFrame) -> DataFrame:
    """Each landed line (``source_file``, ``row_no``) once.

    Written as a keyed aggregate (partial aggregation map-side) rather than
    ``dropDuplicates(subset)``, whose plan Spark 4.1 cannot combine with
    ``exceptAll``; repeated landings of a line are exact copies, so any of
    them represents the line. One aggregate per column lets the optimizer
    drop the columns a caller never uses, so they are not even read.
    """
    if is_settled(df):
        return df
    others = [c for c in df.columns if c not in LINE_KEYS]
    keyed = df.groupBy(*LINE_KEYS).agg(*[F.any_value(c).alias(c) for c in others])
    return keyed.select(*df.columns)


def winning_lines(df: DataFrame, keys: Sequence[str] = EXPORT_KEYS) -> DataFrame:
    """Lines of the winning file of every export key, repeated landings included.

    Callers that keep few lines filter these and call ``distinct_lines`` last, so
    that only the kept lines are shuffled. The winner is chosen over all lines.
    """
    if is_settled(df):
        return df
    k = export_keys(df, keys)
    return df.join(winning_files(df, k), [*k, "source_file"], "left_semi")


def latest_export(df: DataFrame, keys: Sequence[str] = EXPORT_KEYS) -> DataFrame:
    """Lines of the winning file of every export key, each line once."""
    return distinct_lines(winning_lines(df, keys))


def report_lines(df: DataFrame, report: str | Sequence[str]) -> DataFrame:
    """Lines of one or several reports; the filter reaches the Parquet scan."""
    if isinstance(report, str):
        return df.filter(F.col("report") == report)
    return df.filter(F.col("report").isin(list(report)))
