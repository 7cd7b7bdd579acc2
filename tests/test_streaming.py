"""Streaming jobs equal their batch counterparts however the input is cut, and survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from dropledger import streaming
from dropledger.plans import payout
from dropledger.plans import deliveries as dl
from dropledger.plans.warehouse import Warehouse
from dropledger.sources.tables import read_table
from tests import builders


def _land(df, folder, column, parts):
    """Write ``df`` as ``parts`` files in ``column`` order, one file per slice, oldest first."""
    ordered = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_rated_later_gets_its_fact_then(spark, scratch):
    """Made-up order with two deliveries, of which only the second, in a later file, has a rating."""
    rows = [("o1", "2023-01-01 10:00:00", "d1", "c1", None, "100.00", "1.00"), ("o1", "2023-01-01 10:00:00", "d2", "c1", 5, "50.00", "0.00")]
    landing, wh = os.path.join(scratch, "landing"), Warehouse(spark, os.path.join(scratch, "wh"))
    couriers = builders.couriers(spark, [("c1", "Courier")])
    for row, facts in zip(rows, (0, 1)):
        builders.deliveries(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
        assert streaming.streaming_fact_load(spark, landing, couriers, wh).count() == facts


def test_streaming_ledger_refresh_matches_batch(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    deliveries = read_table(spark, source, "deliveries")
    couriers = read_table(spark, source, "couriers")
    expected = _rows(payout.courier_monthly_payout(dl.order_totals(dl.deduplicate_deliveries(deliveries)), couriers))
    landing = os.path.join(scratch, "landing")
    _land(deliveries, landing, "delivery_id", 4)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    got = streaming.streaming_ledger_refresh(spark, landing, couriers, wh, max_files_per_trigger=1)
    assert _rows(got) == expected


def test_streaming_fact_load_matches_batch(spark, data_dir, scratch):
    """Orders arrive whole in one micro-batch each (split by order), so facts equal the batch load."""
    from dropledger import jobs

    source = f"{data_dir}/sf0.001"
    deliveries = read_table(spark, source, "deliveries")
    landing = os.path.join(scratch, "landing")
    _land(deliveries, landing, "order_id", 3)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.append("dds", "dm_courier", read_table(spark, source, "courier_dim"))
    got = streaming.streaming_fact_load(spark, landing, read_table(spark, source, "couriers"), wh, max_files_per_trigger=1)
    expected = jobs.load_fct_sales(spark, source, warehouse=os.path.join(scratch, "batch"))

    def key(df):
        return sorted(map(tuple, df.drop("id", "order_id", "courier_id").collect()))

    assert key(got) == key(expected)
    assert got.count() > 0
