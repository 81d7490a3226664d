"""Check query results against their reference SQL definitions, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from storemart.catalogue import discover_queries
from storemart.definitions import has_sql_definition
from tests.support import assert_matches_definition

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_dir, colliding_dir):
    """Run the selected comparisons concurrently. Queries must not interfere with each other."""
    data_dirs = {"mixed": mixed_dir, "colliding": colliding_dir}

    def compare(name, data):
        assert_matches_definition(
            QUERIES[name](spark, data_dirs[data]), name, data_dirs[data]
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            test: pool.submit(compare, **test.callspec.params)
            for test in selected_tests
        }


@pytest.mark.parametrize("data", ["mixed", "colliding"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(request, comparisons, name, data):
    comparisons[request.node].result()
