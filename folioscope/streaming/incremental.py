"""Shared machinery of the incremental jobs.

Each incremental job reads landed rows as a file stream and handles every
micro-batch in ``foreachBatch``:

1. the batch's rows are appended to a *bronze* table, partitioned by report
   date and batch id. A replayed batch (after a restart) overwrites its own
   ``batch_id`` partition, so nothing is counted twice;
2. the report dates the batch touched are recomputed from the bronze rows of
   those dates with the ordinary batch operator, and only their partitions of
   the result table are replaced. Each replaced date also gets one *mark* row,
   so a date whose figures have become empty replaces its old ones too.

The stream's checkpoint records which input files each batch read, so a
restart neither loses nor repeats a file. No unbounded state store is kept:
the state is the bronze table itself, and the work per batch grows with the
dates it touches, not with the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def append_bronze(batch: DataFrame, batch_id: int, path: str) -> None:
    """Idempotent append: the batch owns the ``batch_id`` partition of each date."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of", "batch_id")
        .parquet(path)
    )


def read_bronze(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All bronze rows, typed by the input ``schema`` plus the batch id."""
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(full).parquet(path)


DATE_MARK = "date_mark"


def with_date_marks(result: DataFrame, batch: DataFrame) -> DataFrame:
    """``result`` plus one mark row for every report date of the micro-batch."""
    marks = batch.select("as_of").distinct().withColumn(DATE_MARK, F.lit(True))
    return result.withColumn(DATE_MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)


def without_date_marks(result: DataFrame) -> DataFrame:
    return result.filter(~F.col(DATE_MARK)).drop(DATE_MARK)


def replace_dates(result: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the result partitions present in ``result``, leave the rest.

    Rows are clustered on the partition columns; Spark splits a partition that
    is too large for one task.
    """
    (
        result.hint("rebalance", *[F.col(c) for c in partition_by])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def touched_dates(batch: DataFrame) -> list:
    """Report dates of one micro-batch; bounded by the calendar, so collected."""
    return [r.as_of for r in batch.select("as_of").distinct().collect()]


def run_incremental(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the file stream over ``source_dir`` and hand each micro-batch to ``handle``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="1 minute")
    return writer.start()
