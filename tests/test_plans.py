"""Physical plans: filters reach the scan, no Cartesian products, no Python evaluation."""

from __future__ import annotations

import pytest

from deskrecon.plans import jobs
from tests import oracle

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
QUERIES = [
    "bucket_overview", "breaks_report", "income_statement", "events_in_periods", "inventory_monitor",
    "history_rebuild", "running_balance", "snapshot_as_of", "daily_bucket_overview",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, oracle.data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_fee_filters_reach_the_scan(spark):
    plan = _plan(jobs.funding_fees_scan(spark, oracle.data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(asset), IsNotNull(sub_type), IsNotNull(ts), EqualTo(asset,USDT)" in plan


def test_epoch_list_reaches_the_scan(spark):
    plan = _plan(jobs.snapshot_by_epoch(spark, oracle.data_root("sf0.001"), epochs=[1, 2]))
    assert "In(epoch, [1,2])" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.traded_volume(spark, oracle.data_root("sf0.001")))
    rfq_scan = [line for line in plan.splitlines() if "quote_requests" in line and "ReadSchema" in line]
    assert rfq_scan and all("client_ref" not in line for line in rfq_scan)
