"""Warehouse loads: surrogate keys, idempotent reruns, ledger upsert, restatement and resume."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dropledger import jobs, schemas
from dropledger.operators import assign_ids
from dropledger.plans import deliveries as dl
from dropledger.plans import dimensions, refresh
from dropledger.plans.warehouse import Warehouse
from tests import builders as b

D = Decimal
TABLES = [("stg", "deliveries"), ("stg", "couriers"), ("stg", "restaurants"), ("dds", "dm_courier"),
          ("dds", "dm_restaurants"), ("dds", "dm_timestamps"), ("dds", "dm_delivery"), ("dds", "dm_orders"),
          ("dds", "fct_sales"), ("cdm", "dm_courier_ledger")]


def _snapshot(wh):
    return {t: sorted((tuple(r) for r in wh.read(*t).collect()), key=repr) for t in TABLES}


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") * 7 % 1000).alias("k"))
    out = assign_ids(df, start_after=41, order_by=["k"]).collect()
    assert sorted(r.id for r in out) == list(range(42, 1042))
    assert all(r.id == r.k + 42 for r in out)


def test_refresh_rerun_changes_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    jobs.refresh_warehouse(spark, source, warehouse=scratch)
    wh = Warehouse(spark, scratch)
    first = _snapshot(wh)
    assert len(first[("dds", "fct_sales")]) > 0
    jobs.refresh_warehouse(spark, source, warehouse=scratch)
    assert _snapshot(wh) == first


def test_dimension_load_rerun_appends_nothing(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    dim = spark.read.parquet(f"{source}/courier_dim.parquet")
    top = dim.agg(F.max("id")).first()[0]
    new = jobs.load_dm_courier(spark, source, warehouse=scratch).collect()
    assert new and min(r.id for r in new) > top
    assert len({r.object_id for r in new}) == len(new)
    assert jobs.load_dm_courier(spark, source, warehouse=scratch).count() == 0


def test_ledger_upsert_keeps_ids_and_names(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    before = {(r.courier_id, r.settlement_year, r.settlement_month): r
              for r in spark.read.parquet(f"{source}/courier_ledger.parquet").collect()}
    after = jobs.courier_ledger(spark, source, warehouse=scratch).collect()
    keys = [(r.courier_id, r.settlement_year, r.settlement_month) for r in after]
    assert len(keys) == len(set(keys))
    assert len({r.id for r in after}) == len(after)
    top = max(r.id for r in before.values())
    for r in after:
        k = (r.courier_id, r.settlement_year, r.settlement_month)
        if k in before:
            assert (r.id, r.courier_name) == (before[k].id, before[k].courier_name)
        else:
            assert r.id > top
    assert set(before) <= set(keys)
    again = jobs.courier_ledger(spark, source, warehouse=scratch).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, after), key=repr)


def test_late_order_restates_month_and_keeps_id(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("stg", "couriers", b.golden_couriers(spark))
    wh.append("stg", "deliveries", b.golden_deliveries(spark))
    refresh.load_courier_dim(wh)
    refresh.refresh_ledger_from_orders(wh, refresh.staged_orders(wh))
    first = {(r.courier_id, r.settlement_month): r for r in wh.read("cdm", "dm_courier_ledger").collect()}
    late = b.deliveries(spark, [("o17", "2022-07-20 10:00:00", "d17", "c2", 5, "4000.00", "0.00")])
    wh.append("stg", "deliveries", late)
    refresh.refresh_ledger_from_orders(wh, refresh.staged_orders(wh))
    second = {(r.courier_id, r.settlement_month): r for r in wh.read("cdm", "dm_courier_ledger").collect()}
    c2 = [k for k, r in second.items() if r.courier_name == "Courier 2"][0]
    assert second[c2].id == first[c2].id
    assert (second[c2].rate_avg, second[c2].courier_order_sum, second[c2].courier_reward_sum) == (D("4.50"), D("360.00"), D("407.60"))
    for k, r in first.items():
        if k != c2:
            assert tuple(second[k]) == tuple(r)


def test_upsert_keeps_name_of_existing_row(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("stg", "couriers", b.golden_couriers(spark))
    wh.append("stg", "deliveries", b.golden_deliveries(spark))
    wh.append("dds", "dm_courier", spark.createDataFrame([(7, "c1", "Old Name")], schemas.DM_COURIER))
    stored = spark.createDataFrame(
        [(3, 7, "Old Name", 2022, 7, 1, D("1.00"), D("1.00"), D("0.25"), D("100.00"), D("0.00"), D("100.00"))],
        schemas.COURIER_LEDGER)
    wh.append("cdm", "dm_courier_ledger", stored)
    refresh.load_courier_dim(wh)
    ledger = refresh.refresh_ledger_from_orders(wh, refresh.staged_orders(wh))
    row = ledger.where("courier_id = 7 AND settlement_month = 7").collect()[0]
    assert (row.id, row.courier_name, row.orders_count, row.courier_reward_sum) == (3, "Old Name", 2, D("209.50"))
    assert ledger.where("id <= 3").count() == 1


def test_resume_matches_uninterrupted(spark, data_dir, scratch, tmp_path):
    source = f"{data_dir}/sf0.001"
    resumed = jobs.resume_interrupted_refresh(spark, source, warehouse=scratch, interrupted_after="dm_delivery")
    whole = jobs.refresh_warehouse(spark, source, warehouse=str(tmp_path / "whole"))
    cols = schemas.LEDGER_COLUMNS[2:]

    def key(rows):
        return sorted(tuple(r[c] for c in cols) for r in rows)

    assert key(resumed.collect()) == key(whole.collect())


def test_two_batches_equal_one(spark, data_dir, scratch, tmp_path):
    """Detail loads and the ledger see only pending rows, yet two batches end as one."""
    source = f"{data_dir}/sf0.01"
    staged = spark.read.parquet(f"{source}/deliveries.parquet")
    couriers = spark.read.parquet(f"{source}/couriers.parquet")
    dim = spark.read.parquet(f"{source}/courier_dim.parquet")
    part = F.abs(F.hash("order_id")) % 2

    def run(root, batches):
        wh = Warehouse(spark, root)
        wh.append("stg", "couriers", couriers)
        wh.append("dds", "dm_courier", dim)
        for batch in batches:
            wh.append("stg", "deliveries", batch)
            refresh.load_details(wh)
            refresh.refresh_ledger_from_facts(wh)
        return wh

    split = run(scratch, [staged.where(part == 0), staged.where(part == 1)])
    whole = run(str(tmp_path / "whole"), [staged])
    cols = [c for c in schemas.LEDGER_COLUMNS if c != "id"]

    def facts(wh):
        return sorted(tuple(r) for r in wh.read("dds", "fct_sales").drop("id", "order_id").collect())

    def ledger(wh):
        return sorted(map(tuple, wh.read("cdm", "dm_courier_ledger").select(*cols).collect()), key=repr)

    assert facts(split) == facts(whole)
    assert ledger(split) == ledger(whole)
    assert len(ledger(whole)) > 0


def test_backfill_touches_only_its_months(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    before = spark.read.parquet(f"{source}/courier_ledger.parquet")
    in_range = jobs.ledger_month_backfill(spark, source, first=(2023, 3), last=(2023, 5), warehouse=scratch)
    months = {(r.settlement_year, r.settlement_month) for r in in_range.collect()}
    assert months and months <= {(2023, 3), (2023, 4), (2023, 5)}
    after = Warehouse(spark, scratch).read("cdm", "dm_courier_ledger")
    outside = "NOT (settlement_year = 2023 AND settlement_month BETWEEN 3 AND 5)"

    def rows(df):
        return sorted(map(tuple, df.where(outside).select(*schemas.LEDGER_COLUMNS).collect()))

    assert rows(after) == rows(before)


def test_first_load_looks_up_couriers_once(spark, data_dir, monkeypatch):
    calls, look_up = [], dimensions.courier_keys
    monkeypatch.setattr(dimensions, "courier_keys", lambda dim: calls.append(1) or look_up(dim))
    assert jobs.load_dm_orders(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(calls) == 1


def test_first_facts_do_not_read_the_orders_just_loaded(spark, data_dir, monkeypatch):
    tables, read, facts = [], Warehouse.read, refresh.load_sales_fact

    def load(*args):
        monkeypatch.setattr(Warehouse, "read", lambda self, layer, name, schema=None: tables.append(name) or read(self, layer, name, schema))
        return facts(*args)

    monkeypatch.setattr(refresh, "load_sales_fact", load)
    assert jobs.load_fct_sales(spark, f"{data_dir}/sf0.001").count() > 0
    assert "fct_sales" in tables and "dm_orders" not in tables


def test_attached_rows_are_no_new_load(spark, scratch):
    """Rows made up for the test."""
    order = lambda i: b.deliveries(spark, [(f"o{i}", "2024-01-01 10:00:00", f"d{i}", "c1", 5, 100, 0)])
    order(1).write.parquet(f"{scratch}/source/deliveries.parquet")
    wh = Warehouse(spark, f"{scratch}/warehouse").attach(f"{scratch}/source", ["deliveries"])
    before = wh.latest_load("stg", "deliveries")
    wh.append("stg", "deliveries", order(2))
    assert [r.delivery_id for r in wh.loaded_after("stg", "deliveries", before).collect()] == ["d2"]
    assert wh.read("stg", "deliveries").count() == 2


def test_landing_pages_again_adds_only_new_ones(spark, scratch):
    wh, placed = Warehouse(spark, scratch), b.ts("2024-01-01 10:00:00")
    pages = spark.createDataFrame([(i, "couriers", 1, i, placed, 200, "[]") for i in range(4)], schemas.FEED_PAGES)
    refresh.keep_raw_pages(wh, pages.where("page_id < 2"))
    refresh.keep_raw_pages(wh, pages)
    assert sorted(r.page_id for r in refresh.read_raw_pages(wh).collect()) == [0, 1, 2, 3]


def test_order_totals_shuffle_each_delivery_once(spark, monkeypatch):
    """Copies, corrections and odd ids, made up for the test, give the same orders with one shuffle of the rows."""
    monkeypatch.setattr(dl, "MANY_COPIES", 3)
    long = "654fd14700000acb8bd6317"
    rows = [(f"{long}a", "2024-01-01 10:00:00", f"{long}{i}", "c1", 5, 100, 0) for i in (1, 1, 2, 3)]
    rows += [("o2", "2024-01-02 10:00:00", "d4", "c1", 4, 100, 0), ("o3", "2024-01-01 09:00:00", "d4", "c2", None, 90, 1)]
    rows += [("o2", "2024-01-02 10:00:00", "d5", "c1", 3, 70, 0)] * 5
    rows += [(f"{long}A", "2024-01-01 10:00:00", "d6", "c1", 5, 0, 1), ("o4", "2024-01-01 10:00:00", "d7", f"{long}c", None, 1, 0)]
    deliveries = b.deliveries(spark, rows)
    expected = dl.order_totals(dl.deduplicate_deliveries(deliveries))
    totals = dl.settled_order_totals(dl.settled_deliveries(deliveries))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.collect()))
    plan = dl.settled_order_totals(deliveries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_first_ledger_does_not_join_facts_and_orders(spark, data_dir, monkeypatch):
    source, read, calls = f"{data_dir}/sf0.001", refresh.fact_orders, []
    monkeypatch.setattr(refresh, "fact_orders", lambda *args: calls.append(1) or read(*args))

    def ledger(use_sold):
        wh = Warehouse.scratch(spark).seed(source, ["courier_dim"]).attach(source, ["deliveries", "couriers"])
        sold = refresh.load_details(wh).sold
        rows = refresh.refresh_ledger_from_facts(wh, sold=sold if use_sold else None)
        return sorted(tuple(r[c] for c in schemas.LEDGER_COLUMNS[2:]) for r in rows.collect())

    direct = ledger(True)
    assert direct and not calls
    assert direct == ledger(False) and calls


def test_wide_facts_take_courier_keys_from_couriers(spark, data_dir, scratch):
    plan = jobs.snowflake_wide_facts(spark, f"{data_dir}/sf0.001", warehouse=scratch)._jdf.queryExecution().executedPlan().toString()
    assert "object_id" in plan and "courier_key:string" not in plan
