"""Check that every query with a SQL equivalent matches DuckDB's column names, types and values."""

import pytest

from quayside.queries import catalog
from tests.support import assert_matches_sql, get_query_sql

QUERIES_WITH_SQL = [name for name in catalog() if get_query_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        catalog()[name](spark, tables_dir), get_query_sql(name), tables_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_tables, any_limits, name):
    assert_matches_sql(
        catalog()[name](spark, awkward_tables), get_query_sql(name), awkward_tables
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        catalog()[name](spark, empty_tables), get_query_sql(name), empty_tables
    )
