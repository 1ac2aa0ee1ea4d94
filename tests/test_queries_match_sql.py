"""Check that every query with a reference SQL implementation returns the same results as that SQL."""

from importlib import import_module

import pytest

from tests.support import queries_with_sql

PACKAGES = ["operators", "sources", "plans", "quality", "analytics", "graph"]


def query_sql_pairs():
    for package in PACKAGES:
        yield from queries_with_sql(
            *(
                import_module(f"visitloom.{package}.{name}")
                for name in ("queries", "sql")
            )
        )


@pytest.mark.parametrize("tables", ["shop", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(query_sql_pairs()))
def test_query_matches_reference_sql(sql_comparisons, query, sql, tables):
    sql_comparisons[query, sql, tables].result()
