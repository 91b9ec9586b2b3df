"""Dry-run and live dispatch, audit writing, and the dispatch-log reports.

Payloads and addresses are made up for the tests; no network is used.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedwatch import schemas
from feedwatch.operators import dispatch as dsp
from feedwatch.operators.transport import RuleTransport

RUN = "run-20240117-0700"
TS = dt.datetime(2024, 1, 17, 7, 0)


def payload(dist, to="to@example.com", subject="s", cc=None):
    meta = None if dist is None else (dist, to, cc, "production", 5)
    return (to, cc, subject, "body ✓", "high", meta)


def payloads(spark, rows):
    return spark.createDataFrame(rows, schemas.PAYLOAD)


def test_dry_run_entries(spark, scratch):
    df = payloads(spark, [payload("D000010"), payload(None), payload("D000011", to="  \t"),
                          payload("D000012", subject=None), payload("D000010")])
    out = dsp.dispatch(df, f"{scratch}/audit", RUN, TS, dry_run=True, nested_record=True).collect()
    by_status = sorted((r.distributor_id, r.status, r.error, r.cc) for r in out)
    assert by_status == [("???", "simulated", None, ""), ("D000010", "simulated", None, ""),
                         ("D000010", "simulated", None, ""), ("D000011", "error: missing recipient", "missing recipient", ""),
                         ("D000012", "error: missing subject", "missing subject", "")]
    assert all(r.ts == TS and r.run_id == RUN for r in out)
    record = dsp.read_audit_records(spark, f"{scratch}/audit").first()
    assert (record.mode, record.total_payloads, record.sent, record.errors) == ("dry_run", 5, 3, 2)


def recording(folder):
    """A transport that notes each send key it is given, in a folder of this test."""

    class Recording:
        def send(self, body, key, distributor_id):
            import os
            import uuid

            os.makedirs(folder, exist_ok=True)
            open(f"{folder}/{key}-{uuid.uuid4().hex}", "x").close()

    return Recording()


def keys_in(folder):
    return sorted(name.split("-")[0] for name in os.listdir(folder))


def test_live_failures_are_isolated(spark, scratch):
    df = payloads(spark, [payload("D000007"), payload("D000010"), payload("D000011")])
    result = dsp.dispatch(df, f"{scratch}/audit", RUN, TS, dry_run=False, transport=RuleTransport(divisor=7))
    first = sorted((r.distributor_id, r.status, r.error) for r in result.collect())
    assert first == [("D000007", "error: HTTP 503", "HTTP 503"), ("D000010", "sent", None), ("D000011", "sent", None)]
    totals = dsp.dispatch_totals(result).first()
    assert (totals.total, totals.sent, totals.errors) == (3, 2, 1)


def test_a_replaced_run_without_payloads_is_empty(spark, scratch):
    for some in ([payload("D1")], []):
        dsp.dispatch(payloads(spark, some), f"{scratch}/audit", RUN, TS, replace_run=True)
    assert dsp.read_entries(spark, f"{scratch}/audit").count() == 0


def test_empty_outbox_writes_nothing(spark, scratch):
    out = dsp.dispatch(payloads(spark, []), f"{scratch}/audit", RUN, TS)
    assert out.count() == 0
    assert not os.path.exists(f"{scratch}/audit")


def log_rows(spark):
    rows = [
        ("r1", "D1", "a", "", "s", "simulado", None, dt.datetime(2024, 1, 2, 7)),
        ("r1", "D2", "a", None, "s", "erro: timeout", None, dt.datetime(2024, 1, 2, 8)),
        ("r2", "D1", "a", "c", "s", "error: HTTP 503", "HTTP 503", dt.datetime(2024, 3, 2, 7)),
        ("r2", "D1", "a", "c", "s", "error: HTTP 503", "HTTP 503", dt.datetime(2024, 3, 2, 7)),
        ("r2", "D2", "a", "", "s", "sent", None, dt.datetime(2024, 3, 2, 9)),
        ("r2", "???", "a", "", None, "error: missing subject", "missing subject", dt.datetime(2024, 3, 2, 9)),
        ("r3", "D3", "a", "", "s", "weird", None, dt.datetime(2024, 3, 3, 9)),
    ]
    return spark.createDataFrame(rows, schemas.AUDIT_ENTRY)


def test_log_reports(spark):
    log = log_rows(spark)
    totals = {r.run_id: (r.total, r.sent, r.errors) for r in dsp.dispatch_totals(log).collect()}
    assert totals == {"r1": (2, 1, 1), "r2": (4, 1, 3), "r3": (1, 1, 0)}
    failed = sorted((r.run_id, r.distributor_id, r.error) for r in dsp.failed_dispatches(log).collect())
    assert failed == [("r1", "D2", "timeout"), ("r2", "???", "missing subject"), ("r2", "D1", "HTTP 503"),
                      ("r2", "D1", "HTTP 503")]
    retry = {(r.run_id, r.distributor_id): (r.attempts, r.last_error) for r in dsp.retry_candidates(log).collect()}
    assert retry == {("r1", "D2"): (1, "timeout"), ("r2", "D1"): (2, "HTTP 503")}
    modes = {r.run_id: r.mode for r in dsp.audit_records(log).collect()}
    assert modes == {"r1": "dry_run", "r2": "live", "r3": "live"}
    shown = {r.cc_shown for r in dsp.outcome_report(log).collect()}
    assert shown == {None, "c"}
    breakdown = {r.message: (r.failures, r.distributors, r.runs) for r in dsp.dispatch_error_breakdown(log).collect()}
    assert breakdown == {"timeout": (1, 1, 1), "HTTP 503": (2, 1, 1), "missing subject": (1, 1, 1)}


def test_audit_record_details_sorted(spark):
    rec = dsp.audit_records(log_rows(spark).where(F.col("run_id") == "r2")).first()
    keys = [(d.ts, d.distributor_id, d.to, d.subject or "", d.status) for d in rec.details]
    assert keys == sorted(keys) and len(keys) == 4


class ExplodingTransport:
    """A transport stand-in that raises for one distributor (made up for the test)."""

    def send(self, body, key, distributor_id):
        if distributor_id == "D2":
            raise ConnectionError("connection reset")
        return None


def test_transport_exception_is_a_row_failure(spark, scratch):
    df = payloads(spark, [payload("D1"), payload("D2"), payload("D3")])
    out = dsp.dispatch(df, f"{scratch}/audit", RUN, TS, dry_run=False, transport=ExplodingTransport())
    got = sorted((r.distributor_id, r.status, r.error) for r in out.collect())
    assert got == [("D1", "sent", None), ("D2", "error: connection reset", "connection reset"), ("D3", "sent", None)]


def test_webhook_failure_is_recorded_without_network(spark, scratch):
    from feedwatch.operators.transport import WebhookTransport

    # An address with a scheme the HTTP client rejects: every send fails locally, no connection is made.
    transport = WebhookTransport("unsupported-scheme://feeds.example/hook", timeout=1.0)
    df = payloads(spark, [payload("D1"), payload("D2", to=None)])
    out = sorted((r.distributor_id, r.status.split(":")[0], r.error is not None)
                 for r in dsp.dispatch(df, f"{scratch}/audit", RUN, TS, dry_run=False, transport=transport).collect())
    assert out == [("D1", "error", True), ("D2", "error", True)]
