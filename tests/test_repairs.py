"""Merging couriers loaded twice, the history of source names, and very long page bodies (made-up rows)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from dropledger import schemas
from dropledger.plans import repairs, staging
from dropledger.plans.warehouse import Warehouse
from dropledger.sources import feed_pages as fp


def _pages(spark, snapshots):
    """One page per (batch, body) of the courier feed."""
    at = dt.datetime(2023, 1, 1)
    rows = [(i, "couriers", batch, 0, at, 200, body) for i, (batch, body) in enumerate(snapshots)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_couriers_loaded_twice_are_merged_once(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    dim = [(1, "a", "Ann"), (2, "b", "Bo"), (3, "a", "Ann"), (4, "A", "Other"), (5, "a", "Ann")]
    wh.append("dds", "dm_courier", spark.createDataFrame(dim, "id long, object_id string, courier_name string"))
    months = [(10, 1, 1), (11, 3, 1), (12, 3, 2), (13, 5, 2), (14, 2, 1), (15, 4, 1)]
    ledger = spark.createDataFrame(months, "id long, courier_id long, settlement_month int")
    rest = [F.lit(2023 if f.name == "settlement_year" else 1).cast(f.dataType).alias(f.name) for f in schemas.COURIER_LEDGER if f.name not in ledger.columns]
    wh.append("cdm", "dm_courier_ledger", ledger.select("*", *rest))
    fact = {"id": 1, "order_id": 7, "order_key": "o", "courier_id": 3, "count": 1, "rate": 5}
    values = [F.lit(fact.get(f.name, 1)).cast(f.dataType).alias(f.name) for f in schemas.FCT_SALES]
    wh.append("dds", "fct_sales", spark.range(1).select(*values))
    got = sorted(map(tuple, repairs.merge_duplicate_couriers(wh).collect()))
    assert got == [(3, 1, "a", 1, 1), (5, 1, "a", 0, 1)]
    left = wh.read("cdm", "dm_courier_ledger").select("id", "courier_id", "settlement_month")
    assert sorted(map(tuple, left.collect())) == [(10, 1, 1), (12, 1, 2), (14, 2, 1), (15, 4, 1)]
    assert sorted(r["id"] for r in wh.read("dds", "dm_courier").collect()) == [1, 2, 4]
    assert [r.courier_id for r in wh.read("dds", "fct_sales").collect()] == [1]
    assert repairs.merge_duplicate_couriers(wh).count() == 0


def test_names_hold_over_successive_complete_batches(spark):
    body = lambda **names: json.dumps([{"_id": k, "name": v} for k, v in names.items()])
    pages = _pages(spark, [(1, body(a="Ann", b="Bo")), (2, body(a="Ann")), (3, "not json"), (4, body(a="Anna", b="Bo")), (6, body(a="Anna", b="Bo"))])
    got = sorted(map(tuple, staging.source_name_history(staging.LandedPages(pages)).drop("feed").collect()))
    assert got == [("a", 1, 2, "Ann", False), ("a", 4, 6, "Anna", True), ("b", 1, 1, "Bo", False), ("b", 4, 6, "Bo", True)]


def test_odd_and_very_long_bodies(spark):
    record = '{"_id": "a", "name": "%s"}' % ("x" * 10_000)
    bodies = spark.range(1).select(F.explode(F.array(
        F.lit("[]"), F.lit('{"_id": 1}'), F.lit("['a']"), F.lit("[NaN]"), F.lit("[1"), F.lit(""), F.lit("[1.10, null, {}]"),
        F.concat(F.lit("["), F.repeat(F.lit(record + ","), 14_500), F.lit(record + "]")),
    )).alias("body"))
    sizes = [r[0] for r in bodies.select(F.when(fp.body_records(F.col("body")).isNotNull(), F.size(fp.body_records(F.col("body"))))).collect()]
    assert sizes == [0, None, None, None, None, None, 3, 14_501]
