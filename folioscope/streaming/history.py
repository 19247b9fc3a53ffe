"""Style and sector histories maintained as landed lines stream in.

The stored history at start is copied once and never changed. For every report
date a micro-batch touches, the incoming snapshots are recomputed from all
landed lines of that date (so a greater export arriving later wins) and the
date's partition of the *replaced* points is written anew. The current history
is the stored one with the replaced points in place of their dates; a stored
date shows again when a later export leaves its snapshot empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from folioscope.operators.history import POINT_COLUMNS, refresh_incoming, upsert
from folioscope.operators.summary import FACS, SECTOR_POSITIONING
from folioscope.streaming.incremental import (
    append_bronze,
    read_bronze,
    replace_dates,
    run_incremental,
    touched_dates,
    with_date_marks,
    without_date_marks,
)


def _paths(work_dir: str) -> dict[str, str]:
    return {
        name: f"{work_dir}/{name}" for name in ("bronze", "initial", "replaced", "checkpoint")
    }


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def start_history_stream(
    spark: SparkSession,
    portfolio_catalog: DataFrame,
    stored_history: DataFrame,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Start the incremental history job over landed ``report_cells`` files."""
    p = _paths(work_dir)
    # The success file appears when the copy is complete, so a stop in between repeats it.
    if not _exists(spark, f"{p['initial']}/_SUCCESS"):
        stored_history.select(*POINT_COLUMNS).write.mode("overwrite").parquet(p["initial"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.filter(F.col("report").isin(FACS, SECTOR_POSITIONING))
        dates = touched_dates(rows)
        if not dates:
            return
        append_bronze(rows, batch_id, p["bronze"])
        cells = read_bronze(session, p["bronze"], schema).filter(F.col("as_of").isin(dates))
        incoming = refresh_incoming(cells.drop("batch_id"), portfolio_catalog)
        replace_dates(with_date_marks(incoming, rows), p["replaced"], ("as_of",))

    return run_incremental(
        spark, source_dir, schema, p["checkpoint"], handle, max_files_per_trigger, available_now
    )


def current_history(spark: SparkSession, work_dir: str) -> DataFrame:
    """The history as of the last completed micro-batch."""
    p = _paths(work_dir)
    initial = spark.read.parquet(p["initial"])
    if not _exists(spark, p["replaced"]):
        return initial
    return upsert(initial, without_date_marks(spark.read.parquet(p["replaced"])))
