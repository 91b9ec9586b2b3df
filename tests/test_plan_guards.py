"""Guards on the physical plans of the lazy jobs: nothing that would not survive a large cluster."""

import contextlib
import inspect
import io
import re

import pytest

from feedwatch.plans import jobs

# Jobs that write or train while being built; their plans are checked elsewhere or have none.
EAGER = {"daily_sla_run", "dispatch_and_audit", "live_dispatch_fake_transport", "resume_dispatch",
         "append_deliveries_table", "overwrite_delivery_table", "sink_delivery_csv", "sink_payload_json",
         "sink_audit_json", "latest_resent_files", "incremental_rollup_merge", "streaming_delivery_rollup",
         "streaming_late_alerts", "streaming_daily_load_counts", "streaming_dispatch_audit",
         "ingest_landing_deliveries", "reminder_payloads", "late_risk_model", "sla_history_by_day",
         "order_by_staleness", "row_counts", "landing_load_reconciliation", "paced_dispatch"}
LAZY = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in EAGER)
FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|PythonUDF")


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_unscalable_operator(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)
    assert "FileScan" in plan
