"""Each query with reference SQL returns the same rows as that SQL."""

import os

import pytest

from reeltally.plans import queries
from reeltally.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(REFERENCE_SQL[name], sf001)
    assert_same_rows(getattr(queries, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    expected = duckdb_result(REFERENCE_SQL[name], odd_dir)
    assert_same_rows(getattr(queries, name)(spark, odd_dir), expected)
