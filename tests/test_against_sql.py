"""Check every query with an exact result against its reference SQL, on both supplied and edge-case tables."""

import importlib.util
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from panelrisk import plans
from tests.activity import watching
from tests.comparison import assert_matches_sql

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        plans.__path__, prefix=f"{plans.__name__}."
    ):
        if importlib.util.find_spec(f"{module_info.name}_sql"):
            statements = vars(importlib.import_module(f"{module_info.name}_sql"))
            for name, query in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if f"{name.upper()}_SQL" in statements:
                    yield pytest.param(
                        query, statements[f"{name.upper()}_SQL"], id=name
                    )


def compare(spark, query, sql, folder):
    with watching(spark) as activity:
        assert_matches_sql(query(spark, folder), sql, folder)
    plan_text = "\n".join(activity.plans)
    assert "Scan parquet" in plan_text
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since each uses only one core on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare,
            spark,
            case["query"],
            case["sql"],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql(comparisons, query, sql, tables):
    comparisons[query, tables].result()
