"""Physical plans: bounds reach the scan, only used columns are read, no Python runs."""

from __future__ import annotations

import contextlib
import io

import pytest

from caseline.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_pushes_window_to_scan(spark, sf001):
    plan = _plan(jobs.new_cases_report(spark, sf001))
    scan = [line for line in plan.split("\n") if line.startswith("PushedFilters") and "case_ts" in line]
    assert scan, plan
    assert "GreaterThanOrEqual(case_ts,2024-01-08T00:00)" in scan[0]
    assert "LessThanOrEqual(case_ts,2024-12-29T00:00)" in scan[0]
    # Only the columns the report uses are read from the case table.
    assert "ReadSchema: struct<case_id:string,case_number:string,case_ts:timestamp_ntz,class_code:string,title:string>" in plan


@pytest.mark.parametrize("name", [
    "new_cases_report", "apply_rules", "weekly_case_counts", "cases_per_address", "busiest_addresses",
    "approx_distinct_addresses", "rule_drop_counts", "excluded_rows_audit", "multi_feed_report", "catch_up_runs",
    "order_report", "cursor_audit", "field_value_profile", "scheduled_runs", "report_window_overlap",
    "address_shape_audit", "field_rule_audit", "missed_by_run", "weekly_backfill",
])
def test_no_python_and_no_nested_loop(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_field_flags_combine_map_side(spark, sf001):
    plan = _plan(jobs.field_filter_flags(spark, sf001))
    assert "partial_count" in plan and "partial_max" in plan
