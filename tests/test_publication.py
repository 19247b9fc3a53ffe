"""One reporting date published: the listed tables against the single queries, and a
build that goes on after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folioscope import jobs
from folioscope.operators import geography

DAY = dt.date.fromisoformat(geography.DEFAULT_CURRENT)


def test_manifest_lists_what_the_single_queries_return(spark, odd):
    found = {(r.folder, r.portfolio_key, r.name): r.n_rows for r in jobs.run_manifest(spark, odd).collect()}
    catalog = spark.read.parquet(f"{odd}/portfolio_catalog.parquet").filter("NOT excluded")
    names = {r.portfolio_code: (r.portfolio_key, r.portfolio_prefix, r.kind) for r in catalog.collect()}

    def counted(query, suffix, kinds=("standard",)):
        rows = getattr(jobs, query)(spark, odd).filter(F.col("as_of") == DAY).groupBy("portfolio_code").count().collect()
        mine = [(names[r.portfolio_code], r["count"]) for r in rows if r.portfolio_code in names]
        return {("data", key, f"{prefix}_{suffix}"): n for (key, prefix, kind), n in mine if kind in kinds}

    both = ("standard", "total")
    wanted = {
        **counted("sector_positioning", "sector_positioning", both),
        **counted("port_sum_report", "port_sum", both),
        **counted("attribution_matrix", "attribution_matrix"),
        **counted("attribution_matrix_domestic", "attribution_matrix"),
        **counted("return_decomposition", "factors_return_decomp_by_factor"),
        **counted("top_ten", "top_ten"),
    }
    suffixes = ("_sector_positioning", "_port_sum", "_attribution_matrix", "_factors_return_decomp_by_factor", "_top_ten")
    assert wanted == {k: n for k, n in found.items() if k[0] == "data" and k[2].endswith(suffixes)}
    prefixes = {key: prefix for key, prefix, _ in names.values()}
    copies = jobs.audit_sink(spark, odd).filter(F.col("as_of") == DAY).groupBy("portfolio_key", "report", "sub_table").count().collect()
    copies = {
        ("check", r.portfolio_key, f"{prefixes[r.portfolio_key]}_{r.report}{'_summary' if r.sub_table == 'summary' else ''}"): r["count"]
        for r in copies
        if r.portfolio_key in prefixes
    }
    assert copies == {k: n for k, n in found.items() if k[0] == "check"}
    assert found.get(("data", "", "fill_in"), 0) == jobs.kpi_union(spark, odd).filter(F.col("as_of") == DAY).count()
