"""Sinks: report files, audit copies, dashboard tables and the history store.

Every sink writes with one Spark job (partition folders instead of a driver
loop over portfolios or benchmarks) and returns what it wrote, read back, so
the caller sees exactly the stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from folioscope.sources.tables import dealt, read_folders
from folioscope.sources.versions import VersionedTable

# CSV options that round-trip any text: quotes doubled inside quoted fields,
# white space kept, nulls written as empty fields and empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def write_csv_by(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Comma-separated text with a header line, one folder per partition value."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def written_lines(spark: SparkSession, path: str, folders: Sequence[str]) -> DataFrame:
    """``n_rows`` below the header lines of all delimited files under ``path``, whatever their
    columns, for each combination of the folder names ``folders``."""
    # Records are counted, not parsed into columns, so one reader serves tables of any width.
    schema = StructType([StructField(name, StringType()) for name in ("first_field", *folders)])
    lines = read_folders(spark.read.options(**CSV_OPTIONS).schema(schema), "csv", path)
    return lines.groupBy(*folders).agg(F.count("*").alias("n_rows"))


STOCK_SELECTION_SCHEMA = StructType(
    [
        StructField("as_of", DateType()),
        StructField("gics_sector_name", StringType()),
        StructField("bmk_stock_held", DoubleType()),
        StructField("bmk_stock_not_held", DoubleType()),
        StructField("out_of_bmk_stock", DoubleType()),
        StructField("grand_total", DoubleType()),
        StructField("portfolio_code", StringType()),
    ]
)


def report_sink(report: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write a finished report as CSV, one folder per portfolio, and read it back.

    ``schema`` lists the report's non-partition columns followed by
    ``portfolio_code``, the folder key.
    """
    spark = report.sparkSession
    cols = [f.name for f in schema.fields]
    write_csv_by(dealt(report.select(*cols), ["portfolio_code"]), path, ["portfolio_code"])
    return read_csv(spark, path, schema)


AUDIT_SCHEMA = StructType(
    [
        StructField("as_of", DateType()),
        StructField("sub_table", StringType()),
        StructField("row_no", LongType()),
        StructField("headers", ArrayType(StringType())),
        StructField("cells", ArrayType(StringType())),
        StructField("report", StringType()),
        StructField("portfolio_key", StringType()),
    ]
)
AUDITED_SUB_TABLES = ("detail", "summary")


def audit_sink(subtables: DataFrame, path: str) -> DataFrame:
    """Check copies of the detail and summary sub-tables exactly as loaded,
    partitioned by report and portfolio, read back."""
    spark = subtables.sparkSession
    copies = subtables.filter(F.col("sub_table").isin(list(AUDITED_SUB_TABLES)))
    folders = ["report", "portfolio_key"]
    copies = dealt(copies.select(*[f.name for f in AUDIT_SCHEMA.fields]), folders)
    copies.write.mode("overwrite").partitionBy(*folders).parquet(path)
    return read_folders(spark.read.schema(AUDIT_SCHEMA), "parquet", path)


def table_name_for(benchmark_col) -> F.Column:
    """Dashboard table name of a benchmark's country comparison ('/' written as '_')."""
    return F.concat(F.lit("Country_"), F.translate(benchmark_col, "/", "_"))


RUNS_SCHEMA = StructType(
    [StructField("as_of", DateType()), StructField("written_at", TimestampType())]
)


def country_tables(comparison: DataFrame, path: str) -> DataFrame:
    """Write the country comparison as one table per benchmark and read the tables
    back, with the ``name`` of each row's table."""
    write_csv_by(comparison.withColumn("name", table_name_for(F.col("benchmark"))), path, ["name"])
    schema = StructType([*comparison.schema.fields, StructField("name", StringType())])
    return read_csv(comparison.sparkSession, path, schema)


def record_run(spark: SparkSession, path: str, as_of: str | dt.date) -> None:
    """Add the reporting date to the runs recorded under ``path``."""
    spark.range(1).select(
        F.lit(as_of).cast("date").alias("as_of"), F.current_timestamp().alias("written_at")
    ).write.mode("append").parquet(f"{path}/runs")


def summary_sink(
    kpis: DataFrame,
    beta: DataFrame,
    comparison: DataFrame,
    path: str,
    as_of: str | dt.date,
) -> DataFrame:
    """Write one reporting date's dashboard tables under ``<path>/as_of=<date>/``:
    ``fill_in`` (indicators), ``beta``, and ``Country_<benchmark>`` per benchmark
    group with members. Records the date in ``<path>/runs`` and returns one row per
    written table with the number of rows read back."""
    spark = kpis.sparkSession
    day = F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)
    day_text = str(as_of)
    base = f"{path}/as_of={day_text}"
    kpi_rows = kpis.filter(F.col("as_of") == day)
    beta_rows = beta.filter(F.col("as_of") == day)
    kpi_rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{base}/fill_in")
    beta_rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{base}/beta")
    country = country_tables(comparison, f"{base}/country").groupBy("name").agg(F.count("*").alias("n_rows"))
    record_run(spark, path, as_of)

    def counted(p: str, name: str, schema: StructType) -> DataFrame:
        return (
            spark.read.options(**CSV_OPTIONS).schema(schema).csv(p).agg(F.count("*").alias("n_rows"))
            .select(F.lit(name).alias("name"), "n_rows")
        )

    out = counted(f"{base}/fill_in", "fill_in", kpis.schema).unionByName(
        counted(f"{base}/beta", "beta", beta.schema)
    )
    out = out.unionByName(country)
    return out.select("name", day.alias("as_of"), F.col("n_rows").cast("long"))


def recorded_runs(spark: SparkSession, path: str) -> DataFrame:
    """Reporting dates recorded by ``summary_sink``."""
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{path}/runs")


HISTORY_SCHEMA = StructType(
    [
        StructField("history", StringType()),
        StructField("series", StringType()),
        StructField("value", DoubleType()),
        StructField("written_at", TimestampType()),
        StructField("portfolio_code", StringType()),
        StructField("as_of", DateType()),
    ]
)


def write_history(
    points: DataFrame,
    path: str,
    keys: Sequence[str] = ("portfolio_code", "as_of"),
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write history points, replacing only the parts (by default a portfolio's date)
    that occur in ``points``. All of them appear at once, when the write is complete."""
    columns = [c for c in HISTORY_SCHEMA.names if c in points.columns]
    VersionedTable(points.sparkSession, path, keys).replace(points.select(*columns), partition_by or keys)


def read_history(spark: SparkSession, path: str, keys: Sequence[str] = ("portfolio_code", "as_of")) -> DataFrame:
    """The stored points as of the last complete write; ``keys`` as they were written."""
    return VersionedTable(spark, path, keys).read(HISTORY_SCHEMA)
