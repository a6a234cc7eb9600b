"""Test that every named query returns the expected row count on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import write_dataset
from zonewatt.plans.catalog import QUERIES
from zonewatt.plans.statements import load_statements

STATEMENTS = load_statements()
EMPTY_INPUT_ROW_COUNTS = {
    "approx_load_quantiles": 1,
    "approx_distinct_counts": 1,
    "load_row_count": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected tests' queries. The data is small enough to run several concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["data"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
