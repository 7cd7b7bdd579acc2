"""Declared rules on made-up rows: bounds, ranges, unload reasons, cursor and frozen detail rows."""

from __future__ import annotations

import datetime as dt
import unicodedata
from decimal import Decimal

from dropledger import schemas
from dropledger.plans import deliveries as dl
from dropledger.plans import quality, refresh, staging
from dropledger.plans.warehouse import Warehouse
from tests import builders as b
from tests.test_feeds import delivery, pages_df

D = Decimal


def _tables(spark, **over):
    empty = {
        "deliveries": spark.createDataFrame([], schemas.DELIVERIES),
        "couriers": spark.createDataFrame([], schemas.SNAPSHOT),
        "restaurants": spark.createDataFrame([], schemas.SNAPSHOT),
        "courier_dim": spark.createDataFrame([], schemas.DM_COURIER),
        "courier_ledger": spark.createDataFrame([], schemas.COURIER_LEDGER),
    }
    empty.update(over)
    return empty


def test_name_and_money_bounds(spark):
    decomposed = unicodedata.normalize("NFD", "й") * 25  # 25 letters stored as 50 code points
    names = [("a", "x" * 50), ("b", "y" * 51), ("c", decomposed + "z")]
    ledger = spark.createDataFrame(
        [(1, 1, "n", 2022, 7, 1, D("999999999999.99"), D("1.00"), D("0.00"), D("0.00"), D("0.00"), D("0.00"))],
        schemas.COURIER_LEDGER)
    t = _tables(spark, couriers=b.couriers(spark, names), courier_ledger=ledger)
    got = sorted((r.column_name, r.row_key, r.length) for r in quality.check_type_bounds(t).collect())
    assert got == [("name", "b", 51), ("name", "c", 51)]


def test_range_rules(spark):
    rows = [
        ("o1", "2021-12-31 23:00:00", "d1", "c1", 6, "10.00", "0.00"),
        ("o2", "2500-01-01 00:00:00", "d2", "c1", 5, "10.00", "0.00"),
        ("o3", "2022-07-01 10:00:00", "d3", "c1", None, "-1.00", "0.00"),
    ]
    t = _tables(spark, deliveries=b.deliveries(spark, rows))
    got = sorted((r.rule, r.row_key) for r in quality.check_range(t["deliveries"], t["courier_ledger"]).collect())
    assert got == [("order_year", "d1"), ("order_year", "d2"), ("sum_nonnegative", "d3")]


def test_unload_reasons_in_order(spark):
    rows = [
        ("o1", "2022-07-01 10:00:00", "d1", "c9", 5, "10.00", "0.00"),
        ("o2", "2022-07-01 10:00:00", "d2", "c1 ", 5, "10.00", "0.00"),
        ("o3", "2021-07-01 10:00:00", "d3", "c1", None, "10.00", "0.00"),
        ("o4", "2022-07-01 10:00:00", "d4", "c1", None, "10.00", "0.00"),
        ("o5", "2022-07-01 10:00:00", "d5", "c1", 5, "-1.00", "0.00"),
        ("o6", "2022-07-01 10:00:00", "d6", "c1", 5, "10.00", "0.00"),
    ]
    orders = dl.order_totals(dl.deduplicate_deliveries(b.deliveries(spark, rows)))
    keys = dl.known_courier_keys(b.golden_couriers(spark))
    got = {r.order_id: r.reason for r in dl.quarantine_unloadable_orders(orders, keys).collect()}
    assert got == {"o1": "unknown_courier", "o2": "unknown_courier", "o3": "bad_year", "o4": "no_rating",
                   "o5": "negative_amount"}


def test_cursor_on_empty_staging(spark):
    row = staging.delivery_cursor(spark.createDataFrame([], schemas.DELIVERIES)).collect()[0]
    assert row.max_delivery_ts is None and row.cursor == "2022-06-01 00:00:00"


def test_cursor_cut_to_seconds(spark):
    staged = b.deliveries(spark, [("o1", "2022-07-01 10:00:00", "d1", "c1", 5, "1.00", "0.00", "2022-07-01 10:30:59.999999")])
    assert staging.delivery_cursor(staged).collect()[0].cursor == "2022-07-01 10:30:59"


def test_one_second_shared_by_many_deliveries_loads_all(spark):
    """120 deliveries with one delivery time, pages of 50, staged twice: 120 rows."""
    recs = [delivery(i, delivery_ts="2024-11-30 10:30:00") for i in range(120)]
    pages = [(p + 1, "deliveries", 1, p, p, 200, recs[p * 50:(p + 1) * 50]) for p in range(3)]
    pages.append((4, "deliveries", 1, 3, 3, 200, []))
    landed = staging.LandedPages(pages_df(spark, pages))
    staged = spark.createDataFrame([], schemas.DELIVERIES)
    first = staging.stage_deliveries(landed, staged)
    assert first.count() == 120
    assert staging.stage_deliveries(landed, staged.unionByName(first)).count() == 0


def test_frozen_names_and_facts(spark, scratch):
    """A renamed courier keeps its name; a later delivery of a loaded order changes no fact."""
    wh = Warehouse(spark, scratch)
    wh.append("stg", "couriers", b.golden_couriers(spark))
    wh.append("stg", "deliveries", b.golden_deliveries(spark))
    refresh.load_details(wh)
    facts = sorted(map(tuple, wh.read("dds", "fct_sales").collect()))
    wh.overwrite("stg", "couriers", b.couriers(spark, [("c1", "Renamed")] + [(f"c{i}", f"Courier {i}") for i in range(2, 6)]))
    later = b.deliveries(spark, [("o01", "2022-07-01 10:00:00", "d99", "c1", 1, "999.00", "9.00", "2022-07-02 10:00:00")])
    wh.append("stg", "deliveries", later)
    refresh.load_details(wh)
    assert sorted(map(tuple, wh.read("dds", "fct_sales").collect())) == facts
    assert wh.read("dds", "dm_courier").where("object_id = 'c1'").collect()[0].courier_name == "Courier 1"
    assert wh.read("dds", "dm_delivery").where("delivery_id = 'd99'").count() == 1
