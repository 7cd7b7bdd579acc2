"""Checked loads: what fails, what is set aside and what a later refresh reads (rows made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dropledger.operators import anti_join_new
from dropledger.plans import refresh
from dropledger.plans.validation import Gate, RuleViolation
from dropledger.plans.warehouse import Warehouse
from tests import builders as b

BAD = [
    ("x1", "2021-07-01 10:00:00", "e1", "c1", 5, "100.00", "0.00"),
    ("x2", "2022-07-01 11:00:00", "e2", "nobody", 5, "100.00", "0.00"),
    ("x3", "2022-07-01 12:00:00", "e3", "c1", None, "100.00", "0.00"),
    ("x4", "2022-07-01 13:00:00", "e4", "c1", 5, "-1.00", "0.00"),
    ("x5", "2022-07-01 14:00:00", "e5", "long", 5, "100.00", "0.00"),
]


def warehouse(spark, folder, rows=BAD):
    wh = Warehouse(spark, folder)
    wh.append("stg", "couriers", b.golden_couriers(spark).unionByName(b.couriers(spark, [("long", "x" * 51)])))
    wh.append("stg", "deliveries", b.golden_deliveries(spark).unionByName(b.deliveries(spark, rows)))
    return wh


def test_quarantine_mode_sets_violations_aside(spark, scratch):
    wh = warehouse(spark, scratch)
    report = {table: rest for table, *rest in refresh.validated_load(wh, "quarantine")}
    assert report == {
        "dm_courier": ["loaded", 0, 6],
        "dm_restaurants": ["loaded", 0, 0],
        "dm_timestamps": ["loaded", 1, 20],
        "dm_delivery": ["loaded", 1, 20],
        "dm_orders": ["loaded", 2, 19],
        "fct_sales": ["loaded", 2, 17],
        "dm_courier_ledger": ["loaded", 1, 5],
    }
    held = wh.spark.read.parquet(wh.data("quarantine", "dm_orders"))
    assert {(r.order_id, r.reason) for r in held.collect()} == {("x1", "bad_year"), ("x2", "unknown_courier")}
    held = wh.spark.read.parquet(wh.data("quarantine", "fct_sales"))
    assert {(r.order_id, r.reason) for r in held.collect()} == {("x3", "no_rating"), ("x4", "negative_amount")}


def test_fail_mode_stops_at_the_first_table_with_a_violation(spark, scratch):
    report = refresh.validated_load(warehouse(spark, scratch, BAD[1:]), "fail")
    assert report[3:] == [
        ("dm_delivery", "loaded", 0, 20),
        ("dm_orders", "failed", 1, 0),
        ("fct_sales", "skipped", None, 0),
        ("dm_courier_ledger", "skipped", None, 0),
    ]


def test_gate_accepts_an_empty_table(spark, scratch):
    gate = Gate(Warehouse(spark, scratch), "fail")
    rows = spark.createDataFrame([], "id long, reason string")
    assert gate.passed("any", rows).count() == 0 and gate.violations == {"any": 0}
    with pytest.raises(RuleViolation, match="any: 1 rows"):
        gate.passed("any", spark.createDataFrame([(1, "wrong")], "id long, reason string"))


def test_refresh_reads_only_what_new_rows_touch(spark, scratch):
    wh = warehouse(spark, scratch)
    refresh.load_details(wh)
    refresh.refresh_ledger_from_facts(wh)
    assert refresh.Pending(wh).rows.count() == 0

    # A rating for an order without one, a new order, and a courier who becomes known.
    wh.append("stg", "deliveries", b.deliveries(spark, [("x3", "2022-07-01 12:00:00", "e6", "c1", 4, "50.00", "0.00"), ("n1", "2022-09-01 12:00:00", "n1", "c2", 4, "70.00", "0.00")]))
    wh.overwrite("stg", "couriers", wh.read("stg", "couriers").unionByName(b.couriers(spark, [("nobody", "Now Known")])))
    refresh.load_courier_dim(wh)
    pending = refresh.Pending(wh)
    assert sorted(r.delivery_id for r in pending.rows.collect()) == ["e2", "e3", "e6", "n1"]
    refresh.load_details(wh)
    refresh.refresh_ledger_from_facts(wh)
    facts = {r.order_key: r for r in wh.read("dds", "fct_sales").collect()}
    assert len(facts) == 20 and facts["x3"].total_sum == 150
    assert refresh.Pending(wh).rows.count() == 0

    whole = warehouse(spark, f"{scratch}/whole")
    whole.overwrite("stg", "couriers", wh.read("stg", "couriers"))
    whole.append("stg", "deliveries", wh.loaded_after("stg", "deliveries", (1, 1)))
    refresh.load_details(whole)
    refresh.refresh_ledger_from_facts(whole)
    values = lambda w: sorted(map(str, w.read("cdm", "dm_courier_ledger").drop("id", "courier_id").collect()))
    assert values(wh) == values(whole)


def test_staged_rows_are_not_shuffled_for_an_increment(spark, scratch):
    wh = warehouse(spark, scratch)
    refresh.load_details(wh)
    wh.append("stg", "deliveries", b.deliveries(spark, [("n1", "2022-09-01 12:00:00", "n1", "c2", 4, "70.00", "0.00")]))
    new = refresh.stored(wh.loaded_after("stg", "deliveries", refresh.absorbed_load(wh)).select("delivery_id").distinct(), "test")
    joined = wh.read("stg", "deliveries").join(new, "delivery_id", "left_semi")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert joined.select(F.max("order_id")).first()[0] == "n1"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_table_never_written_costs_no_shuffle(spark, scratch):
    wh = warehouse(spark, scratch)
    orders = wh.read("stg", "deliveries").select("order_id", "sum")
    assert "Exchange" not in plan(anti_join_new(orders, wh.read("dds", "dm_orders"), "order_id"))


def test_stored_rows_pass_the_gate_without_a_copy(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, 7, None), (2, None, "unknown")], "id long, looked_up long, reason string")
    monkeypatch.setattr("dropledger.plans.validation.scratch_path", None)
    gate = Gate(wh)
    assert [tuple(r) for r in gate.passed("any", rows, kept=True, lookups=("looked_up",)).collect()] == [(1, 7)]
    assert gate.violations == {"any": 1}
    assert [r.asDict() for r in spark.read.parquet(wh.data("quarantine", "any")).collect()] == [{"id": 2, "reason": "unknown"}]
