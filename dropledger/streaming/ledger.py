"""Streaming payouts and facts over staged deliveries arriving as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropledger.operators import anti_join_new
from dropledger.plans import deliveries as dl
from dropledger.plans import dimensions as dims
from dropledger.plans import ledger as lg
from dropledger.plans import payout
from dropledger.plans.payout import MONTH_KEYS, PAYOUT_KEY, month_of, orders_of_months
from dropledger.plans.refresh import load_courier_dim, upsert_ledger
from dropledger.plans.warehouse import Warehouse
from dropledger.schemas import DELIVERIES, DELIVERY_COLUMNS, FCT_SALES, MONTHLY_PAYOUT
from dropledger.session import materialize, stored
from dropledger.streaming.ingest import BATCH, INGEST_LOG, first_fetches, keep_batch, kept_batches, run_available, watch

RECEIVED = StructType([*DELIVERIES.fields, BATCH])


def _received(wh: Warehouse) -> DataFrame:
    return kept_batches(wh, "received_deliveries", RECEIVED).select(*DELIVERY_COLUMNS)


def streaming_ledger_refresh(
    spark: SparkSession, deliveries_path: str, couriers: DataFrame, wh: Warehouse,
    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep monthly courier payouts current while staged deliveries stream in.

    After each micro-batch the courier-months it can affect are restated from
    the rows received so far: the months of every received row of the orders
    whose deliveries the batch carries (an order can move between months only
    among those). Late rows restate old months; there is no watermark, so
    nothing is dropped. The payout table holds one row per courier-month in a
    partition per month; only the months of restated rows are written again.
    """
    checkpoint = checkpoint or f"{wh.root}/_streams/ledger_refresh"
    stream = watch(spark, deliveries_path, DELIVERIES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_batch(wh, "received_deliveries", batch.select(*DELIVERY_COLUMNS), batch_id)
        received = _received(wh).select("*", *month_of())
        batch_deliveries = batch.select("delivery_id").distinct()
        orders_hit = received.join(batch_deliveries, "delivery_id", "left_semi").select("order_id").distinct()
        touched = materialize(received.join(orders_hit, "order_id", "left_semi").select(*PAYOUT_KEY).distinct())
        orders = orders_of_months(received, touched)
        affected = orders.select("*", *month_of()).join(touched, PAYOUT_KEY, "left_semi").drop(*MONTH_KEYS)
        restated = payout.courier_monthly_payout(affected, couriers)
        months = stored(touched.select(*MONTH_KEYS).distinct(), "touched-months")
        current = wh.read("stream", "courier_payout", MONTHLY_PAYOUT)
        kept = current.join(months, MONTH_KEYS, "left_semi").join(touched, PAYOUT_KEY, "left_anti")
        after = stored(kept.unionByName(restated), "restated-months")
        emptied = current.join(months, MONTH_KEYS, "left_semi").join(after, MONTH_KEYS, "left_anti")
        if emptied.isEmpty():
            wh.overwrite_partitions("stream", "courier_payout", after, MONTHLY_PAYOUT)
        else:  # a month whose last payout moved away: its partition would stay
            wh.overwrite("stream", "courier_payout", current.join(months, MONTH_KEYS, "left_anti").unionByName(after), MONTHLY_PAYOUT)

    run_available(stream, handle, checkpoint, "ledger_refresh")
    return wh.read("stream", "courier_payout", MONTHLY_PAYOUT)


def streaming_fact_load(
    spark: SparkSession, deliveries_path: str, couriers: DataFrame, wh: Warehouse,
    checkpoint: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Add one frozen sales fact per newly seen loadable order as micro-batches arrive.

    Per micro-batch only its orders without a fact are computed, from their
    received rows, so an order first rated later gets its fact then; every load skips keys
    already present, so a replay adds nothing and facts never change.
    """
    checkpoint = checkpoint or f"{wh.root}/_streams/fact_load"
    stream = watch(spark, deliveries_path, DELIVERIES, max_files_per_trigger)
    wh.overwrite("stg", "couriers", couriers)
    load_courier_dim(wh)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keep_batch(wh, "received_deliveries", batch.select(*DELIVERY_COLUMNS), batch_id)
        times = dims.load_dm_timestamps(batch.select("order_ts").distinct(), wh.read("dds", "dm_timestamps"))
        wh.append("dds", "dm_timestamps", times)
        new_ids = anti_join_new(batch.select("order_id").distinct(), wh.read("dds", "fct_sales"), "order_id", "order_key")
        orders = materialize(dl.orders_among(_received(wh), new_ids))
        new_orders = dims.load_dm_orders(orders, wh.read("dds", "dm_courier"), wh.read("dds", "dm_timestamps"), wh.read("dds", "dm_orders"))
        wh.append("dds", "dm_orders", new_orders)
        facts = dims.load_fct_sales(orders, wh.read("dds", "dm_orders"), wh.read("dds", "fct_sales"))
        wh.append("dds", "fct_sales", facts)

    run_available(stream, handle, checkpoint, "fact_load")
    return wh.read("dds", "fct_sales", FCT_SALES)


def restated_upto(wh: Warehouse) -> int:
    """The last ingest micro-batch whose new orders are in the ledger (-1 before the first)."""
    if not wh.exists("meta", "restated_batches"):
        return -1
    row = wh.spark.read.parquet(wh.path("meta", "restated_batches")).agg(F.max("batch").alias("m")).first()
    return -1 if row["m"] is None else int(row["m"])


def restate_late_orders(wh: Warehouse) -> DataFrame:
    """Restate the ledger months of ingested orders that no earlier restatement covered.

    New rows of orders that were already staged are ignored (facts are frozen).
    Which micro-batches are covered is stored after the ledger is written, so
    the next run finishes one that stopped midway. What arrived is read from the
    ingest log; staged deliveries are only searched for the ids and months that it
    touches, which are stored, so that few of them leave the staged rows in place.
    Returns the restated rows.
    """
    log, staged = kept_batches(wh, "ingested_deliveries", INGEST_LOG), wh.read("stg", "deliveries")
    arrived = stored(first_fetches(log).where(F.col("_seen") > restated_upto(wh)), "arrived-deliveries")
    ids = stored(arrived.select(dl.key_hash("order_id")).distinct(), "arrived-orders")
    same_orders = dl.rows_among(staged.select("order_id", "delivery_id"), ids, "order_id")
    known = stored(anti_join_new(same_orders, arrived, "delivery_id").select("order_id").distinct(), "known-orders")

    dim = wh.read("dds", "dm_courier")
    new_orders = stored(dl.order_totals(anti_join_new(arrived, known, "order_id")), "new-orders")
    keys = stored(lg.computed_ledger_rows(new_orders, dim).select(*lg.LEDGER_KEY, "courier_key"), "touched-months")
    touched = keys.select(F.col("courier_key").alias("courier_id"), *MONTH_KEYS)
    earlier = orders_of_months(staged.select("*", *month_of()), touched, ignored=arrived.select("delivery_id"))
    upsert_ledger(wh, lg.computed_ledger_rows(earlier.unionByName(new_orders), dim).join(keys, lg.LEDGER_KEY, "left_semi"))
    last = arrived.agg(F.max("_seen").alias("batch")).first()["batch"]
    if last is not None:
        wh.spark.createDataFrame([(last,)], "batch long").write.mode("append").parquet(wh.path("meta", "restated_batches"))
    return lg.restated_rows(wh.read("cdm", "dm_courier_ledger"), keys)
