"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tillbook.registry import all_queries, get_query_sql

EXACT_QUERIES = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.fixture(scope="module", params=["dirty_shop", "empty_shop", "sample_shop"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, as they mostly wait for Spark."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name: str) -> None:
        query = EXACT_QUERIES[name]
        assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query))

    cases = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(name, comparisons):
    comparisons[name].result()
