"""Parity tests that compare Spark queries with their reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    get_fixture_folder,
    run_sql,
    override_spark_conf,
)

MODULES = (
    "deliveries",
    "reduction",
    "cleaning",
    "features",
    "extensions",
    "profiling",
    "models",
    "streams",
)


def discover_queries():
    """Yield `(name, (query, sql))` for each constant in `<module>_sql` with a matching function in `<module>`."""
    for name in MODULES:
        queries = import_module(f"gustline.queries.{name}")
        statements = import_module(f"gustline.queries.{name}_sql")
        for constant, sql in vars(statements).items():
            if constant.isupper() and callable(
                query := getattr(queries, constant.lower(), None)
            ):
                yield constant.lower(), (query, sql)


QUERIES = dict(discover_queries())

# Together, these queries cover the alternate plan of every operator that has one.
QUERIES_WITH_ALTERNATE_PLAN = (
    "aggregate_weather",
    "check_test_coverage",
    "thin_forecast_history",
    "clip_iqr",
    "clip_fitted_on_known",
    "custom_strategies",
    "create_features",
    "smooth_exponential",
    "attached_target_features",
    "custom_feature_spec",
    "box_statistics",
    "exploratory_report",
    "predictive_power_by_farm",
)


def run_comparisons(request, spark, folder):
    """Run the comparisons needed by the selected tests concurrently, since small queries leave cores idle."""

    def compare(name):
        query, sql = QUERIES[name]
        assert_same_rows(query(spark, folder), run_sql(sql, folder))

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.fixture(scope="module")
def on_given_tables(request, spark):
    return run_comparisons(request, spark, get_fixture_folder("sf0.001"))


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_folder):
    return run_comparisons(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_folder):
    return run_comparisons(request, spark, empty_folder)


@pytest.fixture(scope="module")
def with_second_plan(request, spark, odd_folder):
    with override_spark_conf(spark, LOW_THRESHOLD_CONF):
        return run_comparisons(request, spark, odd_folder)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(on_given_tables, name):
    on_given_tables[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_ALTERNATE_PLAN)
def test_matches_sql_with_alternate_plan(with_second_plan, name):
    with_second_plan[name].result()
