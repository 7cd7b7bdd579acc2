"""Late orders, rebuilds from landed pages, statements and page positions (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal as D

from dropledger import jobs, schemas
from dropledger.plans import deliveries as dl
from dropledger.plans import payout, refresh
from dropledger.plans.warehouse import Warehouse
from dropledger.session import stored
from tests import builders as b


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _ledger(spark, rows):
    """rows: (id, courier_id, year, month, orders, total); the other measures are 1."""
    one = D("1.00")
    full = [(i, c, f"Courier {c}", y, m, n, D(total), one, one, one, one, one) for i, c, y, m, n, total in rows]
    return spark.createDataFrame(full, schemas.COURIER_LEDGER)


def test_orders_of_few_months_are_found_without_shuffling_the_staged_rows(spark):
    """The staged rows exceed the broadcast threshold, the ids searched for don't."""
    times = [f"2022-{1 + i % 12:02d}-01 10:00:00" for i in range(3000)]
    staged = stored(b.deliveries(spark, [(f"o{i}", t, f"d{i}", f"c{i}", 5, "10.00", "1.00") for i, t in enumerate(times)]), "staged")
    touched = stored(spark.createDataFrame([("c7", 2022, 8), ("c8", 2022, 9)], "courier_id string, settlement_year int, settlement_month int"), "touched")
    ignored = spark.createDataFrame([("d8",)], "delivery_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        orders = payout.orders_of_months(staged.select("*", *payout.month_of()), touched)
        assert {r.order_id for r in orders.collect()} == {"o7", "o8"}
        assert "SortMergeJoin" not in orders._jdf.queryExecution().executedPlan().toString()
        left = payout.orders_of_months(staged.select("*", *payout.month_of()), touched, ignored)
        assert [r.order_id for r in left.collect()] == ["o7"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_one_shuffle_by_time_drops_copies_and_looks_up_time_ids(spark):
    rows = [("o1", "2022-07-01 10:00:00", "d1", "c1", 5, "10.00", "1.00"), ("o1", "2022-07-02 10:00:00", "d2", "c2", 4, "20.00", "0.00"),
            ("o2", "2019-07-02 10:00:00", "d3", "c1", None, "5.00", "0.00"), ("o1", "2022-07-03 10:00:00", "d2", "c2", 4, "25.00", "0.00")]
    staged = stored(b.deliveries(spark, rows + rows[:3]), "staged")
    times = [(i, b.ts(f"2022-07-0{i} 10:00:00")) for i in (1, 2, 3)]
    timed = dl.timed_deliveries(dl.settled_deliveries(staged), spark.createDataFrame(times, "id long, ts timestamp_ntz"))
    assert _rows(timed.select("delivery_id", "timestamp_id", "sum")) == [("d1", 1, D("10.00")), ("d2", 2, D("20.00")), ("d3", None, D("5.00"))]
    assert _rows(dl.settled_order_totals(timed).select("order_id", "timestamp_id", "total_sum")) == [("o1", 1, D("30.00")), ("o2", None, D("5.00"))]


def test_refresh_resumed_after_staging_parses_no_page(spark, scratch, monkeypatch):
    """Its pages are gone by then: made up for the test, to show that they aren't read."""
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.append("stg", "couriers", b.golden_couriers(spark))
    wh.append("stg", "deliveries", b.golden_deliveries(spark))
    staging_steps = refresh.STEPS[:3]
    monkeypatch.setattr(refresh, "completed_steps", lambda *_: set(staging_steps))
    ledger_rows = refresh.resumable_refresh(wh, None, "run", stop_after="dm_courier")
    assert ledger_rows.count() == 0 and wh.read("dds", "dm_courier").count() == 5


def test_rebuild_depends_on_landed_pages_only(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    earlier = _rows(jobs.rebuild_from_raw_history(spark, source, batch=2, warehouse=scratch))
    latest = _rows(jobs.rebuild_from_raw_history(spark, source, warehouse=scratch))
    assert earlier and earlier != latest
    wh = Warehouse(spark, scratch)
    orders = dl.order_totals(dl.deduplicate_deliveries(wh.read("stg", "deliveries")))
    assert latest and latest == _rows(payout.courier_monthly_payout(orders, wh.read("stg", "couriers")))


def test_statement_shows_months_with_held_back_orders_only(spark):
    rows = [("o1", "2022-07-01 10:00:00", "d1", "c1", 5, "1000.00", "10.00"), ("o2", "2022-07-02 10:00:00", "d2", "c1", None, "50.00", "0.00"),
            ("o3", "2022-09-01 10:00:00", "d3", "c1", None, "70.00", "5.00"), ("o4", "2022-09-01 10:00:00", "d4", "nobody", 5, "70.00", "5.00")]
    orders = dl.order_totals(b.deliveries(spark, rows))
    couriers = b.golden_couriers(spark)
    held = dl.quarantine_unloadable_orders(orders, dl.known_courier_keys(couriers))
    nothing = D("0.00")
    assert _rows(payout.courier_payout_statement(orders, couriers, held)) == [
        ("c1", "Courier 1", 2022, 7, 1, 1, 1, 10, True, D("1000.00"), D("200.00"), D("10.00"), D("209.50")),
        ("c1", "Courier 1", 2022, 9, 0, 0, 1, None, False, nothing, nothing, nothing, nothing),
    ]
