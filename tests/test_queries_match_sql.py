"""Test that every query with a reference SQL statement matches that statement's DuckDB result."""

import pytest

from galewatch.catalog import catalog
from galewatch.statements import statement, list_statement_names
from tests.comparison import assert_same_rows, connect, run_selected_queries

QUERIES_WITH_SQL = sorted(list_statement_names() & set(catalog()))

ORDERED_QUERIES = {
    "city_options",
    "forecast_view",
    "hottest_forecasts",
    "max_precipitation_by_city",
    "mean_risk_by_city",
    "peak_risk_day_per_city",
    "risk_ranking",
}


def assert_matches_sql(result, query_name, data_dir):
    assert_same_rows(
        result,
        connect(data_dir).sql(statement(query_name)),
        query_name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_selected_queries(request, catalog(), spark, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, empty_dir, name):
    result = results[name].result()
    assert_matches_sql(result, name, data_dir)
    assert result.num_rows or data_dir == empty_dir


def test_comparison_detects_single_changed_value(spark, odd_dir):
    result = catalog()["coverage_gaps"](spark, odd_dir).toArrow()
    modified_sql = f"""
        SELECT * REPLACE ((n_days + (row_number() OVER () = 7)::INT)::INT AS n_days)
        FROM ({statement("coverage_gaps")})
    """
    with pytest.raises(AssertionError):
        assert_same_rows(result, connect(odd_dir).sql(modified_sql))
