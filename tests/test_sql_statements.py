"""Test that queries match their reference SQL, where available, and that all queries handle empty tables."""

import re

import pytest

from storetide.catalog import QUERIES, get_description, load_reference_sql
from tests.support import assert_matches_sql, fetch_sql_rows

SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if load_reference_sql(query)]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), load_reference_sql(QUERIES[name]), sample_dir
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_on_edge_case_tables(spark, odd_dir, name):
    sql = load_reference_sql(QUERIES[name])
    assert fetch_sql_rows(sql, odd_dir), "the odd tables give this query nothing to do"
    assert_matches_sql(QUERIES[name](spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_documented_columns_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    sql = load_reference_sql(QUERIES[name])
    assert set(result_df.columns) <= set(
        re.findall(r"\w+", get_description(QUERIES[name]))
    )
    if sql:
        assert_matches_sql(result_df, sql, empty_dir)
    else:
        assert result_df.collect() == []
