"""Tests that each query matches its reference SQL on realistic, edge-case and empty tables."""

import pytest

from logwake.operators import visits
from logwake.plans.catalog import all_queries, all_sql
from tests.compare import assert_matches_sql

QUERIES = all_queries()
SQL = all_sql()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL[name])


@pytest.mark.parametrize(
    "name", ["page_engagement", "page_transitions", "top_page_routes", "related_pages"]
)
def test_splitting_long_visits_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(visits, "LONG_VISIT_REQUESTS", 8)
    assert_matches_sql(QUERIES[name](spark, awkward_dir), awkward_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
