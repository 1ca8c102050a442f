"""Physical plans: pruned scans, no Python in the hot path, shuffles only where the work needs them."""

from __future__ import annotations

from weekpulse.plans import activity, logreports, retention


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    plan = _plan(retention.next_week_rate(spark, small))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "Sort [" not in plan
    assert "ReadSchema: struct<initiator_id:bigint,time:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(initiator_id), IsNotNull(time)]" in plan
    assert plan.count("Exchange hashpartitioning(initiator_id") == 1


def test_log_scan_reads_two_columns_and_parses_once(spark, small):
    plan = _plan(logreports.json_event_scan(spark, small))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_top_n_has_no_global_sort(spark, small):
    plan = _plan(activity.top_users_by_loads(spark, small))
    assert "TakeOrderedAndProject" in plan
