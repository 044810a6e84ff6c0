"""Check that every query with a reference SQL statement returns exactly the same result.

On tables this small, Spark's planning and scheduling overhead dominates the runtime. The selected
cases therefore run concurrently, and each test reports the result of its own case.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadledger.cli import available_queries
from tests.helpers import MULTI_PARTITION_SETTINGS, assert_matches_sql, physical_plan

FORBIDDEN_PLAN_OPERATORS = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in available_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def check(spark, name, data_dir, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    query, statement = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    assert_matches_sql(result, statement, data_dir)
    assert not [
        node for node in FORBIDDEN_PLAN_OPERATORS if node in physical_plan(result)
    ]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, empty_dir):
    inputs = {
        "sample": (sample_dir, {}),
        "awkward": (awkward_dir, MULTI_PARTITION_SETTINGS),
        "empty": (empty_dir, {}),
    }
    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, input_name): pool.submit(
            check, spark.newSession(), name, *inputs[input_name]
        )
        for name, input_name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_sql(outcomes, name, tables):
    outcomes[name, tables].result()
