"""Delivery times, fetch lags, tier changes and over-long names, with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from tests import builders as b
from pyspark.sql import functions as F

from dropledger.plans import deliveries as dl
from dropledger.plans import payout, refresh
from dropledger.plans.warehouse import Warehouse


def test_tier_change_and_its_payout(spark):
    # July's mean rating 4 pays 7 %, August's mean rating 5 pays 10 %.
    orders = dl.order_totals(b.deliveries(spark, [
        ("o1", "2022-07-01 10:00:00", "d1", "c1", 4, "5000.00", "0.00"),
        ("o2", "2022-08-01 10:00:00", "d2", "c1", 5, "5000.00", "0.00"),
        ("o3", "2022-09-01 10:00:00", "d3", "c1", 5, "100.00", "0.00"),
    ]))
    row, = payout.courier_tier_changes(orders, b.couriers(spark, [("c1", "Courier")])).collect()
    assert (row.settlement_month, row.previous_month, row.previous_share_pct, row.share_pct) == (8, 7, 7, 10)
    assert (row.payout, row.payout_at_previous_tier) == (Decimal("500.00"), Decimal("350.00"))


def test_overlong_names_are_listed_not_lost(spark):
    orders = dl.order_totals(b.deliveries(spark, [(f"o{i}", "2022-07-01 10:00:00", f"d{i}", f"c{i}", 5, "100.00", "0.00") for i in (1, 2)]))
    couriers = b.couriers(spark, [("c1", "x" * 50), ("c2", "y" * 51)])
    assert [(r.courier_id, r.name_length) for r in payout.overlong_name_payouts(orders, couriers).collect()] == [("c2", 51)]


def test_raw_pages_of_a_half_landed_batch_are_completed(spark, scratch):
    wh = Warehouse(spark, scratch)
    page = "page_id long, feed string, batch_id long, page_no long, fetched_at timestamp_ntz, http_status int, body string"
    rows = spark.createDataFrame([(i, "couriers", 1, i, b.ts("2024-12-01 00:00:00"), 200, "[]") for i in range(4)], page)
    refresh.keep_raw_pages(wh, rows.where("page_id < 2"))
    refresh.keep_raw_pages(wh, rows)
    assert sorted(r.page_id for r in refresh.read_raw_pages(wh).collect()) == [0, 1, 2, 3]


def test_created_layers_are_readable_and_reset(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_layers()
    assert wh.read("cdm", "dm_courier_ledger").count() == 0
    wh.append("stg", "couriers", b.golden_couriers(spark))
    assert wh.create_layers().where(F.col("table_name") == "couriers").first()["rows"] == 5
    wh.create_layers(reset=True)
    assert wh.read("stg", "couriers").count() == 0 and refresh.ledger_watermark(wh) == 0


def test_a_stopped_replacement_leaves_the_old_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("stg", "couriers", b.golden_couriers(spark))
    # A write that stopped midway: a part file without the marker of a finished write.
    b.couriers(spark, [("c9", "Half")]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh.path("stg", "couriers") + "/v2")
    assert wh.read("stg", "couriers").count() == 5
    wh.overwrite("stg", "couriers", wh.read("stg", "couriers").limit(2))
    assert wh.read("stg", "couriers").count() == 2
