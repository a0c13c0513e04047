"""Tests that each query returns the same rows as its reference SQL, where one is defined."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.plans import forecasts, forecasts_sql
from shelfcast.plans.catalog import get_queries_by_name
from tests.compare import assert_same_rows, collect_records, run_sql

SHOP_FIXTURES = ["sample_shop", "odd_shop", "empty_shop"]


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in get_queries_by_name().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Map selected cases to (actual, expected) futures. The queries are small enough to run concurrently."""

    def run_query_and_reference(query, data_dir: str):
        return collect_records(query(spark, data_dir)), run_sql(
            get_reference_sql(query), data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            run_query_and_reference,
            QUERIES_WITH_SQL[case["name"]],
            request.getfixturevalue(case["shop"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name, shop):
    actual, expected = outcomes[name, shop].result()
    assert_same_rows(actual, expected)
    assert expected or shop == "empty_shop"


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_responses_match_reference_sql(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    responses_df = forecasts.request_responses(spark, data_dir).drop("generated_at")
    assert_same_rows(responses_df, run_sql(forecasts_sql.UNDATED_RESPONSES, data_dir))


def test_json_requests_get_same_responses_as_logged_requests(spark, odd_shop):
    responses_df = forecasts.request_body_responses(spark, odd_shop).drop(
        "generated_at"
    )
    assert_same_rows(responses_df, run_sql(forecasts_sql.UNDATED_RESPONSES, odd_shop))
