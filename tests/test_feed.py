"""Request change feed: decoding, actionable requests, skips and the ledger fold."""

from __future__ import annotations

import datetime as dt
import json

from vitalake.operators import feed as FD

H1, H2 = "1" * 64, "2" * 64


def event(seq, name, new=None, old=None, created=1704067200):
    """A made-up change event of the request store."""
    wrap = lambda img: {k: {"S": v} for k, v in img.items()} if img is not None else None
    rec = {"eventName": name, "dynamodb": {"ApproximateCreationDateTime": created, "SequenceNumber": str(seq)}}
    if new is not None:
        rec["dynamodb"]["NewImage"] = wrap(new)
    if old is not None:
        rec["dynamodb"]["OldImage"] = wrap(old)
    return json.dumps({"Records": [rec]})


def feed(spark, events):
    rows = [(seq, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), p) for i, (seq, p) in enumerate(events)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, payload string")


def req(rid, h, status, at="2024-01-01T00:00:00Z", **kw):
    return {"request_id": rid, "patient_id_hash": h, "status": status, "requested_at": at, "updated_at": at, **kw}


def test_actionable_and_skipped(spark):
    events = [
        (1, event(1, "INSERT", req("a", H1, "APPROVED"))),
        (1, event(1, "INSERT", req("a", H1, "APPROVED"))),
        (2, event(2, "INSERT", req("b", H2, "PENDING"))),
        (3, event(3, "MODIFY", req("b", H2, "APPROVED"), req("b", H2, "PENDING"))),
        (4, event(4, "INSERT", req("", H1, "APPROVED"))),
        (5, event(5, "INSERT", req("c", "", "APPROVED"))),
        (6, event(6, "INSERT", req("d", "'" + H1[1:], "APPROVED"))),
        (7, event(7, "INSERT", req("e", H1.upper().replace("1", "A"), "APPROVED"))),
        (8, event(8, "REMOVE", None, req("b", H2, "APPROVED"))),
        (9, event(9, "INSERT", req("a", H1, "APPROVED"))),
        (10, event(10, "INSERT", req("f", H2, "approved"))),
    ]
    decoded = FD.decode_events(feed(spark, events))
    assert decoded.count() == 10
    act = {r["request_id"]: r["seq"] for r in FD.actionable_requests(decoded).collect()}
    assert act == {"a": 1}
    act_upd = {r["request_id"]: r["seq"] for r in FD.actionable_requests(decoded, on_update=True).collect()}
    assert act_upd == {"a": 1, "b": 3}
    skipped = {r["seq"]: r["skip_reason"] for r in FD.skipped_events(decoded).collect()}
    assert skipped == {
        2: "not_approved", 3: "not_insert", 4: "missing_request_id", 5: "missing_hash", 6: "malformed_hash",
        7: "malformed_hash", 8: "not_insert", 9: "repeat_request", 10: "not_approved",
    }
    removed = decoded.where("seq = 8").first()
    assert removed["request_id"] == "b" and removed["status"] is None and removed["old_status"] == "APPROVED"


def test_first_delivery_wins(spark):
    events = [(1, event(1, "INSERT", req("a", H1, "APPROVED"))), (1, event(1, "INSERT", req("zzz", H2, "PENDING")))]
    decoded = FD.decode_events(feed(spark, events)).collect()
    assert len(decoded) == 1 and decoded[0]["request_id"] == "a"


def test_request_state_fold(spark):
    audit = json.dumps({"request_id": "a", "started_at": "2024-01-01T00:01:00", "duration_seconds": 7.5,
                        "steps": [{"step": "find_partitions", "partitions_found": 2, "completed_at": "2024-01-01T00:01:02"},
                                  {"step": "rewrite_partitions", "partitions_rewritten": 2, "completed_at": "2024-01-01T00:01:05.5"},
                                  {"step": "warehouse_delete", "rows_deleted": 9, "completed_at": "2024-01-01T00:01:07.5"}],
                        "completed_at": "2024-01-01T00:01:07.5"})
    events = [
        (1, event(1, "INSERT", req("a", H1, "APPROVED"))),
        (2, event(2, "MODIFY", req("a", H1, "PROCESSING", updated_at="2024-01-01T00:01:00"))),
        (3, event(3, "MODIFY", req("a", H1, "COMPLETED", updated_at="2024-01-01T00:01:08", completed_at="2024-01-01T00:01:08", audit_log=audit))),
        (4, event(4, "MODIFY", req("a", H1, "COMPLETED", updated_at="2024-01-01T00:02:00Z"))),
        (5, event(5, "INSERT", req("b", H2, "PENDING"))),
        (6, event(6, "REMOVE", None, req("b", H2, "PENDING"))),
    ]
    state = {r["request_id"]: r for r in FD.request_state(FD.decode_events(feed(spark, events))).collect()}
    a, b = state["a"], state["b"]
    assert a["status"] == "COMPLETED" and a["audit_log"] == audit and not a["removed"]
    assert a["updated_at"] == dt.datetime(2024, 1, 1, 0, 2) and a["completed_at"] == dt.datetime(2024, 1, 1, 0, 1, 8)
    assert b["removed"] and b["status"] == "PENDING"
    outs = {r["request_id"]: r for r in FD.erasure_outcomes(FD.request_state(FD.decode_events(feed(spark, events)))).collect()}
    assert set(outs) == {"a"} and outs["a"]["partitions_affected"] == 2 and outs["a"]["rows_deleted"] == 9
    steps = FD.audit_steps(FD.request_state(FD.decode_events(feed(spark, events)))).orderBy("position").collect()
    assert [(s["step"], s["count"]) for s in steps] == [("find_partitions", 2), ("rewrite_partitions", 2), ("warehouse_delete", 9)]
    assert [s["step_seconds"] for s in steps] == [2.0, 3.5, 2.0]
