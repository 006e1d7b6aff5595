"""Check that every query expressible in SQL returns exactly the same result as its reference SQL."""

import pytest

from tests.statements import REFERENCE_SQL
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    create_isolated_session,
    run_cases_concurrently,
)


@pytest.fixture(scope="module")
def query_results(request, spark, table_dirs):
    def run_query(query, tables):
        return query(
            create_isolated_session(
                spark, LARGE_INPUT_SETTINGS if tables == "odd" else None
            ),
            table_dirs[tables],
        ).toArrow()

    yield from run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("query", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["odd", "generated"])
def test_query_matches_reference_sql(request, query_results, table_dirs, query, tables):
    assert_matches_sql(
        query_results[request.node.nodeid].result(),
        REFERENCE_SQL[query],
        table_dirs[tables],
    )
