"""Compare each query with its reference SQL, where available, on typical, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from servicebay.queries.catalog import all_queries
from tests.support import assert_matches_sql


def get_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.works_without_rows
@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))
