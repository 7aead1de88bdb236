"""Compare each catalog query with its reference SQL."""

from __future__ import annotations

import pytest

from clickledger.plans.catalog import QUERIES
from tests.support import (
    LARGE_DATA_CONF,
    QUERIES_WITH_SQL,
    assert_matches_sql,
    run_queries_in_parallel,
    spark_settings,
    get_reference_sql,
)


def selected_queries(request) -> dict:
    """Return the queries needed by the selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return {
        name: QUERIES[name] for name in (test.callspec.params["name"] for test in tests)
    }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_queries_in_parallel(spark, selected_queries(request), sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with spark_settings(spark, LARGE_DATA_CONF):
        return run_queries_in_parallel(spark, selected_queries(request), awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_queries_in_parallel(spark, selected_queries(request), empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_matches_sql(
        sample_results[name].result(), sample_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(awkward_results, awkward_dir, name):
    assert_matches_sql(
        awkward_results[name].result(), awkward_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(empty_results, empty_dir, name):
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(
            empty_results[name].result(), empty_dir, get_reference_sql(QUERIES[name])
        )
    else:
        assert empty_results[name].result().num_rows == 0
