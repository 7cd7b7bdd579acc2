"""Detail-layer loads: courier, restaurant, time, delivery and order dimensions, sales fact.

Each load computes only the rows its table lacks (a ``left_anti`` join on the
business key), gives them new surrogate ids above the table's current maximum
and returns them; the caller appends. Existing rows never change, so a rerun
on the same input returns nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.functions import calendar_parts, packed_id, time_of_day, unpacked_id, year_in_range
from dropledger.operators import anti_join_new, assign_ids, max_id, missing_from
from dropledger.plans.deliveries import order_level_ok


def load_dm_courier(couriers: DataFrame, dm_courier: DataFrame) -> DataFrame:
    """New couriers of the snapshot: smallest name per key, ids above the dimension's."""
    names = couriers.groupBy(F.col("_id").alias("object_id")).agg(F.min("name").alias("courier_name"))
    new = anti_join_new(names, dm_courier, "object_id")
    return assign_ids(new, start_after=max_id(dm_courier)).select("id", "object_id", "courier_name")


def load_dm_restaurants(restaurants: DataFrame, dm_restaurants: DataFrame) -> DataFrame:
    """New restaurants of the snapshot: smallest name per key."""
    names = restaurants.groupBy(F.col("_id").alias("restaurant_id")).agg(F.min("name").alias("restaurant_name"))
    new = anti_join_new(names, dm_restaurants, "restaurant_id")
    return assign_ids(new, start_after=max_id(dm_restaurants)).select("id", "restaurant_id", "restaurant_name")


def load_dm_timestamps(order_times: DataFrame, dm_timestamps: DataFrame) -> DataFrame:
    """New ones of the distinct order times (``order_ts``), with calendar parts."""
    ts = order_times.select(F.col("order_ts").alias("ts")).where(year_in_range(F.col("ts")))
    new = missing_from(ts, dm_timestamps, "ts")
    parts = calendar_parts(F.col("ts"))
    with_parts = new.select(
        "ts", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        time_of_day(F.col("ts")).alias("time"), F.to_date("ts").alias("date"),
    )
    return assign_ids(with_parts, start_after=max_id(dm_timestamps)).select(
        "id", "ts", "year", "month", "day", "time", "date"
    )


def load_dm_delivery(unique_deliveries: DataFrame, dm_timestamps: DataFrame, dm_delivery: DataFrame) -> DataFrame:
    """New deliveries filed under their order's time id, with the surviving address."""
    new = missing_from(unique_deliveries, dm_delivery, "delivery_id")
    rows = with_time_id(new, dm_timestamps).select(
        "timestamp_id", "delivery_id", "address", F.col("order_ts").alias("ts")
    )
    return assign_ids(rows, start_after=max_id(dm_delivery)).select("id", "timestamp_id", "delivery_id", "address", "ts")


def with_time_id(rows: DataFrame, dm_timestamps: DataFrame) -> DataFrame:
    """The rows whose ``order_ts`` is in the time dimension, with its id (``timestamp_id``), looked up unless they carry it."""
    if "timestamp_id" in rows.columns:
        return rows.where(F.col("timestamp_id").isNotNull())
    return rows.join(dm_timestamps.select(F.col("ts").alias("order_ts"), F.col("id").alias("timestamp_id")), "order_ts", "inner")


def courier_keys(dm_courier: DataFrame) -> DataFrame:
    """Courier key to surrogate and name: the dimension row with the smallest id per key."""
    first = dm_courier.groupBy("object_id").agg(F.min(F.struct("id", "courier_name")).alias("_c"))
    return first.select(
        F.col("object_id").alias("courier_key"),
        F.col("_c.id").alias("courier_sk"),
        F.col("_c.courier_name").alias("courier_name"),
    )


def load_dm_orders(orders: DataFrame, dm_courier: DataFrame, dm_timestamps: DataFrame, dm_orders: DataFrame) -> DataFrame:
    """New orders with courier and time surrogates.

    Expects ``dm_courier`` after the courier load, so every snapshot courier is
    in it. Orders of unknown couriers or years outside the range resolve to
    nothing and are left out (see ``quarantine_unloadable_orders``).
    """
    new = anti_join_new(orders.where(year_in_range(F.col("order_ts"))), dm_orders, "order_id")
    resolved = with_courier_sk(new, dm_courier).where(F.col("courier_sk").isNotNull())
    return order_rows(numbered_orders(resolved, dm_timestamps, max_id(dm_orders)))


def with_courier_sk(orders: DataFrame, dm_courier: DataFrame) -> DataFrame:
    """Orders with their courier's surrogate, null for an unknown courier."""
    keys = courier_keys(dm_courier).select("courier_key", "courier_sk")
    return orders.join(keys, orders["courier_id"] == keys["courier_key"], "left").drop("courier_key")


def numbered_orders(orders: DataFrame, dm_timestamps: DataFrame, start_after: int) -> DataFrame:
    """Orders that have a courier surrogate, with the id of their time and a new one of their own (``order_sk``)."""
    keys = ["order_id", "courier_id"]
    timed = with_time_id(orders.withColumns({c: packed_id(c) for c in keys}), dm_timestamps)
    return assign_ids(timed, "order_sk", start_after).withColumns({c: unpacked_id(c) for c in keys})


def order_rows(numbered: DataFrame) -> DataFrame:
    """Rows of the order dimension for ``numbered_orders``."""
    return numbered.select(
        F.col("order_sk").alias("id"), F.col("courier_sk").alias("courier_id"), "timestamp_id", "order_id",
        F.col("courier_id").alias("courier_key"), F.col("order_ts").alias("ts"),
    )


def load_fct_sales(orders: DataFrame, dm_orders: DataFrame, fct_sales: DataFrame) -> DataFrame:
    """A frozen fact per loaded order without one, if it has a rating and no negative amount."""
    new = anti_join_new(with_order_sk(orders, dm_orders), fct_sales, "order_id", "order_key")
    return fact_rows(new, max_id(fct_sales))


def with_order_sk(orders: DataFrame, dm_orders: DataFrame) -> DataFrame:
    """The orders that are in the order dimension, with their surrogate and their courier's."""
    loaded = dm_orders.select("order_id", F.col("id").alias("order_sk"), F.col("courier_id").alias("courier_sk"))
    return orders.drop("courier_sk").join(loaded, "order_id", "inner")


def fact_rows(orders: DataFrame, start_after: int) -> DataFrame:
    """Numbered facts of the orders that have a rating and no negative amount."""
    rows = orders.where(order_level_ok()).select(
        F.col("order_sk").alias("order_id"), F.col("order_id").alias("order_key"), F.col("courier_sk").alias("courier_id"),
        F.lit(1).alias("count"), "total_sum", "rate", "tip_sum",
    )
    return assign_ids(rows, start_after=start_after)


def snowflake_wide_facts(fct_sales: DataFrame, dm_orders: DataFrame, dm_courier: DataFrame) -> DataFrame:
    """Each fact with its order's courier key and name and its settlement month.

    The courier comes from the order, not the fact; the month from the
    order's time, so an order placed on the last day of a month settles in it.
    """
    orders = dm_orders.select(F.col("id").alias("_oid"), F.col("courier_id").alias("_csk"), "ts")
    names = dm_courier.select(F.col("id").alias("_csk"), F.col("object_id").alias("courier_key"), "courier_name")
    facts = fct_sales.drop("courier_id").withColumn("order_key", packed_id("order_key"))
    j = facts.join(orders, facts["order_id"] == orders["_oid"], "inner").join(names, "_csk", "inner")
    return j.select(
        unpacked_id("order_key"), "courier_key", "courier_name",
        F.year("ts").cast("int").alias("settlement_year"), F.month("ts").cast("int").alias("settlement_month"),
        "total_sum", "rate", "tip_sum",
    )
