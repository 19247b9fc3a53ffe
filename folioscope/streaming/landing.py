"""Landing of report exports as files arrive in the drop folder.

Arriving export files (the ``export_files`` layout: path, size, modified,
content) are matched to the catalog's expected exports with a stream-static
join, parsed, and written by the exactly-once file sink, partitioned by
``as_of``. Every matching file is landed, one without lines as a row without
a line number; which file counts is decided when
the lines are read, so a greater matching path that arrives after a smaller
one replaces its lines, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from folioscope.sources.exports import (
    DEFAULT_ROOT,
    date_folder,
    expected_exports,
    matched_files,
    parse_export,
)
from folioscope.sources.landed import winning_files
from folioscope.sources.landing import LINE_COLUMNS, LINES_SCHEMA

ANY_DATE = dt.date(1900, 1, 1)


def _paths(work_dir: str) -> tuple[str, str]:
    return f"{work_dir}/lines", f"{work_dir}/checkpoint"


def start_export_stream(
    spark: SparkSession,
    portfolio_catalog: DataFrame,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    root: str = DEFAULT_ROOT,
    available_now: bool = True,
    max_files_per_trigger: int = 256,
) -> StreamingQuery:
    """Start landing the export files that arrive in ``source_dir``."""
    lines_dir, checkpoint = _paths(work_dir)
    # Folders and names start with their report date. Both sides put one fixed date
    # there, so that the catalog matches files of any date.
    expected = expected_exports(portfolio_catalog, [ANY_DATE], root).select(
        "portfolio_key", "portfolio_code", "report", "file_prefix", "expected_dir", "skiprows"
    )
    arriving = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    day = date_folder(root)
    arriving = arriving.filter(day != "").select(
        F.col("path").alias("source_file"),
        F.try_to_date(day, "yyyyMMdd").alias("as_of"),
        F.replace("path", F.concat(F.lit("/"), day), F.lit(f"/{ANY_DATE:%Y%m%d}")).alias("path"),
        "content",
    )
    files = matched_files(expected, arriving.filter("as_of IS NOT NULL")).withColumn(
        "p", parse_export(F.col("content"), F.col("skiprows"))
    )
    lines = files.select(
        "portfolio_key",
        "portfolio_code",
        "report",
        "source_file",
        F.posexplode_outer("p.lines").alias("row_no", "cells"),
        F.col("p.headers").alias("headers"),
        "as_of",
    ).withColumn("row_no", F.col("row_no").cast("long"))
    writer = (
        lines.select(*[f.name for f in LINES_SCHEMA.fields])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("as_of")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(lines_dir)


def current_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """Landed lines of the winning file of every expected export, as of the last
    committed micro-batch (the file sink's log lists only committed files)."""
    lines_dir, _ = _paths(work_dir)
    landed = spark.read.schema(LINES_SCHEMA).parquet(lines_dir)
    keys = ["portfolio_key", "report", "as_of"]
    lines = landed.filter(F.col("row_no").isNotNull())
    # The files are few beside their lines, so they are hashed and the lines need no sort.
    winners = winning_files(landed, keys).hint("shuffle_hash")
    return lines.join(winners, [*keys, "source_file"], "left_semi").select(*LINE_COLUMNS)
