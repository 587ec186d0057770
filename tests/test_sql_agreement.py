"""Tests that each query with reference SQL matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.registry import all_queries
from martwright.sql_statements import has_statement, build_statement
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, configured, connect_duckdb

CONF_BY_DATASET = {"small_data": {}, "awkward_data": LARGE_DATA_CONF, "empty_data": {}}
MAX_CONCURRENT_QUERIES = 6
QUERIES_WITH_SQL = [
    query for name, query in all_queries().items() if has_statement(name)
]


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def runs(request, spark):
    """Run the selected queries on a dataset and return its directory and a future per query.

    Queries run concurrently because a single query leaves most cores idle on data this small.
    """
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["runs"] == request.param
    ]

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    settings = CONF_BY_DATASET[request.param]
    with configured(spark, settings), ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(runs, query):
    data_dir, futures = runs
    columns, rows = futures[query].result()
    expected = connect_duckdb(data_dir).sql(build_statement(query.__name__))
    assert columns == list(expected.columns)
    assert_same_rows(rows, expected.fetchall())
