"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.sources.tables import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts lineage with a table that survives the loss of an executor, and makes
    sure that an expensive step runs once. Spark deletes the step's shuffle files when
    the driver's garbage is collected, so that is asked for at once: a long job then
    needs disk for one step at a time, if the caller keeps no reference to ``df``.
    """
    spark, schema, path = df.sparkSession, df.schema, fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    del df
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name`` with as many underscores behind it as set it apart from the column names in ``taken``."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name


def drawn(docs: DataFrame, about: int, rows: int | None = None) -> DataFrame:
    """About so many documents, drawn by a hash of their id, to fit a model or a dictionary on."""
    share = about / max(1, docs.count() if rows is None else rows)
    return docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < min(1.0, share) * (1 << 30))
