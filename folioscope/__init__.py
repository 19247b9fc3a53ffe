"""folioscope: portfolio risk and performance-attribution reporting on Spark.

Report exports from a risk system (holdings, factor attribution, time series,
country exposure, ...) are landed as rows and turned into dashboard tables.
Every operator is a lazy ``DataFrame -> DataFrame`` function whose keys include
``portfolio_code`` and ``as_of``, so one Spark job covers every portfolio and
reporting date at once.

Subpackages:

* ``functions`` - column expressions shared by operators (percent text,
  header cleaning, cell lookup, calendars).
* ``sources`` - readers for the landed tables and raw exports, the export
  catalog, and the sinks that write results.
* ``operators`` - the report transformations, grouped by subject.
* ``plans`` - end-to-end report builds for a reporting date.
* ``streaming`` - incremental versions of landing and the history and
  stock-selection maintenance, built on Structured Streaming.
* ``jobs`` - one ``(spark, tables_dir)`` function per named query.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
