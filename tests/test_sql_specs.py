"""Every query with a SQL statement gives the same rows as DuckDB, on the regular
tables and on the small copy with nulls, repeated rows and repeated keys."""

import pytest

from folioscope import jobs
from folioscope.sql_specs import sql_specs

from compare import assert_same

SPECS = sql_specs()


@pytest.mark.parametrize("name", sorted(SPECS))
def test_matches_sql_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, SPECS[name])


@pytest.mark.parametrize("name", sorted(SPECS))
def test_matches_sql_odd(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, SPECS[name])
