"""Landed-page decoding, record checks, quarantine and snapshot choice on made-up pages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from dropledger import schemas
from dropledger.plans import staging
from dropledger.sources import feed_pages as fp

T0 = dt.datetime(2024, 12, 1, 1, 0, 0)


def delivery(i: int, **over):
    """A made-up delivery record."""
    rec = {
        "order_id": f"o{i}", "order_ts": "2024-11-30 10:00:00", "delivery_id": f"d{i}", "courier_id": "c1",
        "address": "addr", "delivery_ts": "2024-11-30 10:30:00.5", "rate": 5, "sum": 100.5, "tip_sum": 1,
    }
    rec.update(over)
    return rec


def pages_df(spark, rows):
    """rows: (page_id, feed, batch_id, page_no, minutes after T0, status, body or Python object)."""
    out = []
    for page_id, feed, batch, page_no, minutes, status, body in rows:
        text = body if body is None or isinstance(body, str) else json.dumps(body, ensure_ascii=False)
        out.append((page_id, feed, batch, page_no, T0 + dt.timedelta(minutes=minutes), status, text))
    return spark.createDataFrame(out, schemas.FEED_PAGES)


def test_record_checks_and_defaults(spark):
    recs = [
        delivery(1),
        dict(reversed(list(delivery(2).items()))),
        delivery(3, restaurant_id="r1"),
        {k: v for k, v in delivery(4).items() if k != "tip_sum"},
        delivery(5, tip_sum=None),
        delivery(6, sum="12.34"),
        delivery(7, order_ts="2024-11-30T10:00:00.123456"),
        delivery(8, order_ts="yesterday"),
        delivery(9, rate=None),
        {k: v for k, v in delivery(10).items() if k != "courier_id"},
        delivery(11, sum=1.234),
        "not an object",
        delivery(12, rate=7),
        {k: v for k, v in delivery(13).items() if k != "rate"},
    ]
    landed = staging.LandedPages(pages_df(spark, [(1, "deliveries", 1, 0, 0, 200, recs)]))
    guard = {r.record_no: (r.status, r.reason, r.extra_keys) for r in fp.schema_drift_guard(landed.records).collect()}
    assert guard[0] == ("accepted", None, [])
    assert guard[1] == ("accepted", None, [])
    assert guard[2] == ("accepted", None, ["restaurant_id"])
    assert guard[3][0] == "accepted"
    assert guard[4] == ("rejected", "null_value", [])
    assert guard[5][0] == "accepted"
    assert guard[6][0] == "accepted"
    assert guard[7] == ("rejected", "bad_value", [])
    assert guard[8][0] == "accepted"
    assert guard[9] == ("rejected", "missing_key", [])
    assert guard[10] == ("rejected", "bad_value", [])
    assert guard[11][:2] == ("rejected", "not_object")
    assert guard[12][0] == "accepted"
    assert guard[13][0] == "accepted"
    decoded = {r.record_no: r for r in fp.decode_feed_pages(landed.records).collect()}
    assert decoded[0].sum == Decimal("100.50") and decoded[0].tip_sum == Decimal("1.00")
    assert decoded[0].delivery_ts == dt.datetime(2024, 11, 30, 10, 30, 0, 500000)
    assert decoded[1].order_id == "o2"
    assert decoded[3].tip_sum == Decimal("0.00")
    assert decoded[5].sum == Decimal("12.34")
    assert decoded[6].order_ts == dt.datetime(2024, 11, 30, 10, 0, 0, 123456)
    assert decoded[8].rate is None and decoded[13].rate is None
    assert decoded[12].rate == 7
    omitted = {(r.record_no, r.field_name) for r in fp.omitted_field_defaults(landed.records).collect()}
    assert omitted == {(3, "tip_sum")}
    unknown = [(r.feed, r.key_name, r.records) for r in fp.unknown_field_report(landed.records).collect()]
    assert unknown == [("deliveries", "restaurant_id", 1)]


def test_page_quarantine_reasons(spark):
    rows = [
        (1, "deliveries", 1, 0, 0, None, [delivery(1)]),
        (2, "deliveries", 1, 1, 1, 503, {"message": "Service unavailable"}),
        (3, "deliveries", 1, 2, 2, 200, '[{"order_id": "o1"'),
        (4, "deliveries", 1, 3, 3, 200, None),
        (5, "deliveries", 1, 4, 4, 200, {"message": "not an array"}),
        (6, "deliveries", 1, 5, 5, 200, [delivery(2), delivery(3, sum=None), delivery(4, sum=None)]),
        (7, "deliveries", 1, 6, 6, 200, [delivery(5, unexpected="x")]),
        (8, "deliveries", 1, 7, 7, 200, []),
    ]
    landed = staging.LandedPages(pages_df(spark, rows))
    got = {r.page_id: (r.reason, r.bad_records) for r in landed.quarantine().collect()}
    assert got == {
        1: ("no_response", 0), 2: ("http_error", 0), 3: ("bad_json", 0), 4: ("bad_json", 0),
        5: ("bad_json", 0), 6: ("bad_record", 2),
    }


def _couriers(n, name=lambda i: f"Courier {i}"):
    return [{"_id": f"c{i}", "name": name(i)} for i in range(n)]


def test_snapshot_kept_when_batch_partial(spark):
    """Batch 2's second page holds a NULL name, so batch 1 stays the chosen snapshot."""
    rows = [
        (1, "couriers", 1, 0, 0, 200, _couriers(2)),
        (2, "couriers", 1, 1, 1, 200, []),
        (3, "couriers", 2, 0, 10, 200, _couriers(2, lambda i: f"Renamed {i}")),
        (4, "couriers", 2, 1, 11, 200, [{"_id": "c9", "name": None}]),
        (5, "couriers", 2, 2, 12, 200, []),
    ]
    landed = staging.LandedPages(pages_df(spark, rows))
    status = {(r.feed, r.batch_id): (r.pages, r.rejected_pages, r.records, r.complete, r.chosen)
              for r in landed.batch_status().collect()}
    assert status[("couriers", 1)] == (2, 0, 2, True, True)
    assert status[("couriers", 2)] == (3, 1, 2, False, False)
    current = spark.createDataFrame([("old", "Old")], schemas.SNAPSHOT)
    snap = sorted(tuple(r) for r in staging.stage_snapshot(landed, "couriers", current).collect())
    assert snap == [("c0", "Courier 0"), ("c1", "Courier 1")]


def test_refetch_replaces_failed_page_and_no_batch_keeps_current(spark):
    rows = [
        (1, "restaurants", 1, 0, 0, 500, {"message": "Internal server error"}),
        (2, "restaurants", 1, 0, 1, 200, [{"_id": "r1", "name": "A"}, {"_id": "r1", "name": "A"}]),
    ]
    landed = staging.LandedPages(pages_df(spark, rows))
    snap = sorted(tuple(r) for r in staging.stage_snapshot(landed, "restaurants", spark.createDataFrame([], schemas.SNAPSHOT)).collect())
    assert snap == [("r1", "A"), ("r1", "A")]
    failed = staging.LandedPages(pages_df(spark, rows[:1]))
    current = spark.createDataFrame([("r0", "Kept")], schemas.SNAPSHOT)
    assert [tuple(r) for r in staging.stage_snapshot(failed, "restaurants", current).collect()] == [("r0", "Kept")]


def test_snapshot_diff(spark):
    rows = [
        (1, "couriers", 1, 0, 0, 200, [{"_id": "a", "name": "A"}, {"_id": "b", "name": "B"}]),
        (2, "couriers", 1, 1, 1, 200, []),
        (3, "couriers", 2, 0, 10, 200, [{"_id": "a", "name": "A "}, {"_id": "c", "name": "C"}]),
        (4, "couriers", 2, 1, 11, 200, []),
    ]
    diff = {r._id: (r.change, r.old_name, r.new_name) for r in staging.snapshot_diff(staging.LandedPages(pages_df(spark, rows)), "couriers").collect()}
    assert diff == {"a": ("renamed", "A", "A "), "b": ("removed", "B", None), "c": ("added", None, "C")}


def test_stage_deliveries_uses_inclusive_cursor_and_first_fetch(spark):
    staged = spark.createDataFrame(
        [("o0", dt.datetime(2024, 11, 30, 9, 0), "d0", "c1", "a", dt.datetime(2024, 11, 30, 10, 30, 0, 900000), 5,
          Decimal("1.00"), Decimal("0.00"))], schemas.DELIVERIES)
    rows = [
        (1, "deliveries", 1, 0, 0, 200, [delivery(1, delivery_ts="2024-11-30 10:30:00"), delivery(0),
                                         delivery(2, delivery_ts="2024-11-30 10:29:59")]),
        (2, "deliveries", 1, 0, 5, 200, [delivery(1, delivery_ts="2024-11-30 10:30:00", tip_sum=9)]),
    ]
    landed = staging.LandedPages(pages_df(spark, rows))
    new = {r.delivery_id: r for r in staging.stage_deliveries(landed, staged).collect()}
    assert set(new) == {"d1"}
    assert new["d1"].tip_sum == Decimal("1.00")
    gap = {r.delivery_id for r in staging.cursor_gap_report(landed, staged).collect()}
    assert gap == {"d2"}


def test_accepted_pages_are_sent_to_the_records(spark):
    """Landed records stay where they are; only the small list of accepted pages moves."""
    landed = staging.LandedPages(pages_df(spark, [(1, "deliveries", 1, 0, 0, 200, [delivery(1), delivery(2)])]))
    accepted = landed.accepted_deliveries()
    plan = accepted._jdf.queryExecution().executedPlan().toString()
    assert accepted.count() == 2 and "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
