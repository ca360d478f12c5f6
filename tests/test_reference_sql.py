"""Tests that each query with reference SQL returns the same rows and uses a scalable physical plan."""

from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar

import pytest

from ledgerhound.cli import get_query_registry
from ledgerhound.queries.common import load_reference_sql
from tests.support import assert_matches_sql, get_query_plan

BANKS = ["sample_bank", "awkward_bank", "empty_bank"]

# These queries create tables and views with fixed names, so they must run serially.
CATALOG_QUERIES = {
    "publish_tables",
    "register_views",
    "publish_views_and_detect",
    "feed_to_alert_report",
    "report_current_tables",
}

_written_plans: ContextVar[list[str]] = ContextVar("written_plans")


def compare(spark, name: str, folder: str) -> tuple[int, str]:
    """Check a query against its reference SQL; return the row count and the plans for its result and any writes."""
    _written_plans.set(plans := [])
    result_df = get_query_registry()[name](spark, folder)
    return assert_matches_sql(result_df, name, folder), "\n".join(
        [get_query_plan(result_df), *plans]
    )


@pytest.fixture(scope="module")
def watched_writes(spark):
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        _written_plans.get([]).append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(capture_write_plan))
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, watched_writes):
    """Run the selected comparisons concurrently, since each one barely uses a full core."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            (case["name"], case["bank_name"]): (
                serial_pool if case["name"] in CATALOG_QUERIES else parallel_pool
            ).submit(
                compare, spark, case["name"], request.getfixturevalue(case["bank_name"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", load_reference_sql())
@pytest.mark.parametrize("bank_name", BANKS)
def test_query_matches_reference_sql(comparisons, bank_name, name):
    row_count, plan = comparisons[name, bank_name].result()
    assert row_count > 0 or bank_name == "empty_bank"
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
