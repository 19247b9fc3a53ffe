"""Readers for the landed tables, and the shared work folder for written tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Landed report tables: one row per export line, tagged with the export path.
LANDED_TABLES = ("holding_rows", "factor_rows", "report_cells", "country_nodes")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dealt(df: DataFrame, folders: Sequence[str]) -> DataFrame:
    """``df`` with all rows of a folder in one task, for tables with very many small folders.

    A folder then gets one file however many tasks the rows came from. The number of tasks is that
    of a shuffle and fixed: creating files takes longer than writing such rows, so tasks must not be
    merged for being small.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By a hash of the folder, because Spark leaves out a step that deals rows as they already lie.
    return df.repartition(tasks, F.xxhash64(*folders))


def read_folders(reader: DataFrameReader, kind: str, path: str) -> DataFrame:
    """Read a table written in two levels of folders or more, the first of them few.

    Spark lists the folders that it is given in one job, and those that it comes upon in a
    job for each folder above them, which takes longer than reading them.
    """
    reader = reader.format(kind).option("basePath", path)
    try:
        return reader.load(f"{path}/*=*/*=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return reader.load(path)  # without rows there are no folders


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written tables and streaming checkpoints live there so that every executor
    sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; written tables need a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/folioscope/{name}-{uuid.uuid4().hex}"
