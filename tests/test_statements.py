"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pagereel.registry import all_queries
from pagereel.statements import has_statement, statement
from tests.compare import assert_matches_reference_sql, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = list(filter(has_statement, QUERIES))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a comparison future for each selected test, keyed by query name and dataset fixture.

    Planning a query on small tables uses a single core, so comparisons run concurrently, each in its own session.
    """

    def compare_to_reference(query_name, data_dir):
        assert_matches_reference_sql(
            QUERIES[query_name](spark.newSession(), str(data_dir)), query_name, data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare_to_reference, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(odd_dir, name):
    assert run_sql(statement(name), odd_dir).fetchall()
