"""Marts and streamed payouts on hand-computed values (rows made up for the tests)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dropledger import streaming
from dropledger.plans import marts
from dropledger.plans.warehouse import Warehouse
from tests import builders as b


def test_retention_counts_addresses_by_first_month(spark):
    rows = b.deliveries(spark, [
        ("o1", "2023-11-30 23:59:59", "d1", "c1", 5, "10.00", 0, "2023-12-01 00:10:00", "A"),
        ("o2", "2023-11-02 10:00:00", "d2", "c1", 5, "20.00", 0, "2023-11-02 11:00:00", "a"),
        ("o3", "2024-01-01 00:00:00", "d3", "c1", 5, "-5.00", 0, "2024-01-01 01:00:00", "A"),
        ("o3", "2024-01-01 00:00:00", "d4", "c1", 5, "7.00", 0, "2024-01-01 01:00:00", "A"),
        ("o4", "2024-01-05 00:00:00", "d5", "c1", 5, "1.00", 0, "2024-01-05 01:00:00", "new"),
    ])
    got = sorted((*r[:6], str(r.total_sum)) for r in marts.customer_retention(rows).collect())
    assert got == [(2023, 11, 0, 2, 2, 2, "30.00"), (2023, 11, 2, 2, 1, 1, "2.00"), (2024, 1, 0, 1, 1, 1, "1.00")]


def test_hours_and_peak_include_both_ends(spark):
    rows = b.deliveries(spark, [
        ("o1", "2023-05-01 10:50:00", "d1", "c1", 5, 1, 0, "2023-05-01 12:00:00"),
        ("o2", "2023-05-01 12:00:00", "d2", "c2", 5, 1, 0, "2023-05-01 12:30:00"),
        ("o2", "2023-05-01 12:30:00.000001", "d3", "c2", 5, 1, 0, "2023-05-01 12:40:00"),
        ("o3", "2023-05-01 12:30:00", "d4", "c2", 5, 1, 0, "2023-05-01 12:20:00"),
    ])
    got = [(r.hour_start.hour, *r[1:]) for r in marts.hourly_courier_load(rows).orderBy("hour_start").collect()]
    assert got == [(10, 1, 1, 1, 1), (11, 0, 1, 1, 1), (12, 1, 3, 2, 2)]


def test_corrections_move_pay_between_months(spark):
    order = ("o1", "2023-05-01 10:00:00", "d1", "c1", 5, "5000.00", "0.00")
    moved = ("o1", "2023-06-01 10:00:00", "d1", "c1", 5, "6000.00", "0.00")
    new = ("o2", "2023-05-01 10:00:00", "d2", "c1", 5, "9000.00", "0.00")
    fetch = lambda rows, page: b.deliveries(spark, rows).select("*", F.lit(page).alias("page_id"), F.lit(0).alias("record_no"), F.lit("2024-12-01").cast("timestamp_ntz").alias("fetched_at"))
    landed = fetch([moved, new], 2).unionByName(fetch([order], 1))
    got = marts.source_correction_impact(b.deliveries(spark, [order]), landed, b.golden_couriers(spark)).orderBy("settlement_month").collect()
    assert [tuple(map(str, r)) for r in got] == [
        ("c1", "2023", "5", "1", "0", "5000.00", "0.00", "500.00", "0.00", "-500.00"),
        ("c1", "2023", "6", "0", "1", "0.00", "6000.00", "0.00", "600.00", "600.00"),
    ]
    assert marts.source_correction_impact(b.deliveries(spark, [order]), fetch([order], 1), b.golden_couriers(spark)).count() == 0


def test_streamed_payouts_leave_other_months_alone(spark, scratch):
    source, wh = f"{scratch}/in", Warehouse(spark, f"{scratch}/wh")
    b.golden_deliveries(spark).coalesce(1).write.parquet(source)
    streaming.streaming_ledger_refresh(spark, source, b.golden_couriers(spark), wh)

    def files():
        return {os.path.join(at, n) for at, _, names in os.walk(wh.data("stream", "courier_payout")) for n in names if n.endswith(".parquet")}

    before = files()
    late = b.deliveries(spark, [("o17", "2022-07-20 10:00:00", "d17", "c2", 5, "4000.00", "0.00")])
    late.coalesce(1).write.mode("append").parquet(source)
    paid = streaming.streaming_ledger_refresh(spark, source, b.golden_couriers(spark), wh)
    assert {f for f in before if "settlement_month=8" in f} == {f for f in files() if "settlement_month=8" in f}
    assert {f for f in before if "settlement_month=7" in f}.isdisjoint(files())
    assert [str(r.courier_order_sum) for r in paid.where("courier_id = 'c2'").collect()] == ["360.00"]
