"""Stock-selection breakdown kept current while holdings lines stream in.

Late and restated exports are handled by recomputing each touched report date
from all of its landed lines: a greater export arriving after a smaller one
becomes the winner of its portfolio and date, and that date's figures are
replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from folioscope.operators.holdings import SPECIFIC, stock_selection
from folioscope.streaming.incremental import (
    append_bronze,
    read_bronze,
    replace_dates,
    run_incremental,
    touched_dates,
    with_date_marks,
    without_date_marks,
)


def _paths(work_dir: str) -> tuple[str, str, str]:
    return f"{work_dir}/bronze", f"{work_dir}/result", f"{work_dir}/checkpoint"


def start_stock_selection_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int = 64,
) -> StreamingQuery:
    """Start the incremental stock-selection job over landed holdings files in
    ``source_dir`` (the ``holding_rows`` layout); results go under ``work_dir``."""
    bronze, result, checkpoint = _paths(work_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("report") == SPECIFIC)
        dates = touched_dates(rows)
        if not dates:
            return
        append_bronze(rows, batch_id, bronze)
        lines = read_bronze(batch.sparkSession, bronze, schema).filter(F.col("as_of").isin(dates))
        figures = with_date_marks(stock_selection(lines.drop("batch_id")), rows)
        replace_dates(figures, result, ("as_of",))

    return run_incremental(
        spark, source_dir, schema, checkpoint, handle, max_files_per_trigger, available_now
    )


RESULT_COLUMNS = (
    "portfolio_code",
    "as_of",
    "gics_sector_name",
    "bmk_stock_held",
    "bmk_stock_not_held",
    "out_of_bmk_stock",
    "grand_total",
)


def current_stock_selection(spark: SparkSession, work_dir: str) -> DataFrame:
    """The breakdown as of the last completed micro-batch."""
    _, result, _ = _paths(work_dir)
    return without_date_marks(spark.read.parquet(result)).select(*RESULT_COLUMNS)
