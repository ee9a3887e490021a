"""Every query with reference SQL returns what DuckDB returns, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import diff, duckdb_rows
from tests.queries import REFERENCE, query

NAMES = sorted(REFERENCE)


def _check(spark, data_dir, name):
    df = query(name)(spark, data_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(data_dir, REFERENCE[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = diff(spark_rows, duck)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd_dir, name):
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd tables")
    _check(spark, odd_dir, name)
