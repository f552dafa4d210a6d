"""Each job with expected-result SQL returns exactly the rows DuckDB computes from the same raw tables."""

import pytest
from conftest import assert_same_rows, duck

from quitanda.plans import jobs
from quitanda.plans.expected_sql import expected_sql, expected_sql_names

NAMES = expected_sql_names()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_rows(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, expected_sql(name))
