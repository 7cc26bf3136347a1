"""Physical-plan checks: pushdown, pruning, per-task limits and no Python on relational paths."""

from __future__ import annotations

import pytest

from kiln.plans import histories, reports
from kiln.sources.tables import read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_bounds_and_columns_reach_the_scan(spark, tiny):
    df = reports.monthly_revenue_frame(read_table(spark, tiny, "payments"), "2024-01-01", "2024-03-31")
    plan = _plan(df)
    assert "PushedFilters" in plan and "PaymentDate" in plan.split("PushedFilters")[1][:400]
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "PaymentMethod" not in schema and "RecordedAt" not in schema


def test_contract_lookup_filters_the_scan(spark, tiny):
    plan = _plan(reports.contract_lookup(spark, tiny, 1))
    assert "EqualTo(ID_Contracts,1)" in plan


def test_latest_rows_are_limited_before_the_shuffle(spark, tiny):
    plan = _plan(histories.latest_status_rows(spark, tiny))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [reports.monthly_revenue_by_renter_type, reports.contract_details,
                                 histories.contract_snapshot, histories.monthly_contract_snapshots,
                                 histories.payment_arrears])
def test_relational_jobs_run_no_python(spark, tiny, job):
    df = job(spark, tiny)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_unpartitioned_window_in_history_jobs(spark, tiny):
    for df in (histories.contract_state_timeline(spark, tiny), histories.latest_status_rows(spark, tiny)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
