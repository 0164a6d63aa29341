"""Tests that each query with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetmart.catalog import QUERIES
from fleetmart.plans.statements import load_statements
from tests.comparison import assert_same_table

QUERIES_WITH_SQL = [name for name in QUERIES if name in load_statements()]


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a result lookup by query name. Selected queries run concurrently, since each mostly waits on Spark."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected_names
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(result_of, data_dir, stated, name):
    assert_same_table(result_of(name), stated(name, data_dir))
