"""Test that every plan with a SQL definition exactly matches the result of that SQL in DuckDB."""

import importlib
import importlib.util
from functools import partial

import pytest

from citeweave.cli import get_plan_functions
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    query,
    compute_concurrently,
    settings,
    write_catalog,
)


def get_sql_definition(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), plan.__name__.upper(), None
        )
    return None


parametrize_sql_plans = pytest.mark.parametrize(
    "plan", [plan for plan in get_plan_functions() if get_sql_definition(plan)]
)


def run_selected_plans(request, spark, data_dir):
    """Run only the plans whose tests were selected and use the requesting fixture."""
    selected_plans = (
        item.callspec.params["plan"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return compute_concurrently(
        {plan: partial(plan, spark, data_dir) for plan in selected_plans}
    )


@pytest.fixture(scope="module")
def exact_on_sample(request, spark, sample):
    return run_selected_plans(request, spark, sample)


@pytest.fixture(scope="module")
def exact_on_awkward(request, spark, awkward):
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "Asia/Kolkata"}
    ):
        return run_selected_plans(request, spark, awkward)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def exact_on_empty(request, spark, empty):
    return run_selected_plans(request, spark, empty)


@parametrize_sql_plans
def test_sample_catalog(exact_on_sample, sample, plan):
    assert_tables_equal(
        exact_on_sample[plan].result(), query(sample, get_sql_definition(plan))
    )


@parametrize_sql_plans
def test_edge_case_catalog_with_salted_joins(exact_on_awkward, awkward, plan):
    assert_tables_equal(
        exact_on_awkward[plan].result(), query(awkward, get_sql_definition(plan))
    )


@parametrize_sql_plans
def test_empty_catalog(exact_on_empty, empty, plan):
    assert_tables_equal(
        exact_on_empty[plan].result(), query(empty, get_sql_definition(plan))
    )
