"""Check that each query with reference SQL returns the same columns, types and rows as that SQL."""

import inspect

import pytest

from tests.support import assert_matches_sql
from threadtrail.plans.catalog import get_all_queries

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in get_all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
