"""Staged deliveries to orders: deduplication, order measures and load rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropledger.config import MAX_YEAR, MIN_YEAR
from dropledger.functions import packed_id, round_half_up_mean, unpacked_id, year_in_range
from dropledger.operators import first_by
from dropledger.schemas import DELIVERY_COLUMNS, MONEY
from dropledger.session import stored

# Order in which the surviving version of a repeated delivery is chosen.
SURVIVOR_ORDER = ["order_ts", "delivery_ts", "order_id", "courier_id", "address", "sum", "tip_sum"]
# A delivery repeated more often than this is reduced before its copies meet in one task.
MANY_COPIES = 1000


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``delivery_id`` (exact, case-sensitive).

    The survivor is the version first by order time, delivery time, order,
    courier, address, amount and tip, then rating with NULLs last, so exact
    repeats collapse and a reload never multiplies orders or money. Values
    are not trimmed or validated.
    """
    order = [F.col(c) for c in SURVIVOR_ORDER] + [F.col("rate").isNull(), F.col("rate")]
    rest = [c for c in DELIVERY_COLUMNS if c != "delivery_id"]
    out = first_by(deliveries, ["delivery_id"], order, rest)
    return out.select(*DELIVERY_COLUMNS)


def settled_deliveries(deliveries: DataFrame) -> DataFrame:
    """The rows with the surviving version of each delivery; exact copies of a row may remain.

    Most repeats are exact copies. Only deliveries with different versions go through
    ``deduplicate_deliveries``: they are found by hashes alone, and their list is stored, so
    that Spark sends it to the rows instead of shuffling those.
    """
    rest = [c for c in DELIVERY_COLUMNS if c != "delivery_id"]
    # Hashes pass over nulls, so their places are hashed too.
    version = F.xxhash64(*rest, *[F.isnull(c) for c in rest])
    versions = deliveries.groupBy(F.xxhash64("delivery_id").alias("_key")).agg(
        F.min(version).alias("_low"), F.max(version).alias("_high"), F.count("*").alias("_copies")
    )
    revised = stored(versions.where((F.col("_low") != F.col("_high")) | (F.col("_copies") > MANY_COPIES)).select("_key"), "revised-deliveries")
    keyed = deliveries.select(*DELIVERY_COLUMNS, F.xxhash64("delivery_id").alias("_key"))
    plain, several = (keyed.join(revised, "_key", how).select(*DELIVERY_COLUMNS) for how in ("left_anti", "left_semi"))
    return plain.unionByName(deduplicate_deliveries(several))


def timed_deliveries(settled: DataFrame, dm_timestamps: DataFrame) -> DataFrame:
    """One row per settled delivery, with the id of its order's time, null if the time dimension lacks it.

    Copies of a row share their time, so one shuffle by time drops them and looks up the id.
    """
    ids = ["order_id", "delivery_id", "courier_id"]
    rows = settled.withColumns({c: packed_id(c) for c in ids}).repartition("order_ts").distinct()
    times = dm_timestamps.select(F.col("ts").alias("order_ts"), F.col("id").alias("timestamp_id"))
    return rows.join(times, "order_ts", "left").select(*[unpacked_id(c) if c in ids else c for c in DELIVERY_COLUMNS], "timestamp_id")


def settled_order_totals(settled: DataFrame) -> DataFrame:
    """``order_totals`` of settled deliveries, whose copies are dropped where an order's rows meet.

    A row takes less space than the partial sums of its order, which seldom has a second
    delivery, so the rows are shuffled as they are, with packed ids.
    """
    ids = ["order_id", "delivery_id", "courier_id"]
    rows = settled.drop("address").withColumns({c: packed_id(c) for c in ids}).repartition("order_id").distinct()
    # The first delivery of an order is chosen by the texts of its ids.
    totals = order_totals(rows.withColumns({c: unpacked_id(c) for c in ids[1:]}))
    return totals.withColumn("order_id", unpacked_id("order_id"))


def order_totals(unique_deliveries: DataFrame) -> DataFrame:
    """Per order: first delivery's time and courier, delivery count, sums and rounded rating.

    Expects one row per delivery (``deduplicate_deliveries``). The rating is
    the mean of non-NULL ratings rounded half up to an integer. Deliveries that carry
    ``timestamp_id`` also give that of the first one.
    """
    time_id = [c for c in unique_deliveries.columns if c == "timestamp_id"]
    first = F.min(F.struct("order_ts", "delivery_ts", "delivery_id", "courier_id", *time_id)).alias("_first")
    agg = unique_deliveries.groupBy("order_id").agg(
        first,
        F.count("*").alias("delivery_count"),
        F.sum("sum").alias("_total"),
        F.sum("tip_sum").alias("_tips"),
        F.sum("rate").alias("_rate_sum"),
        F.count("rate").alias("rate_count"),
    )
    return agg.select(
        "order_id",
        F.col("_first.order_ts").alias("order_ts"),
        F.col("_first.courier_id").alias("courier_id"),
        F.col("delivery_count").cast("long"),
        F.col("_total").cast(MONEY).alias("total_sum"),
        F.col("_tips").cast(MONEY).alias("tip_sum"),
        round_half_up_mean(F.col("_rate_sum"), F.col("rate_count")).alias("rate"),
        F.col("rate_count").cast("long"),
        *[F.col(f"_first.{c}").alias(c) for c in time_id],
    )


def key_hash(*keys: str) -> Column:
    """One number, ``_key``, for the values of ``keys``: a list of them is the smallest that Spark can send to the rows."""
    return F.xxhash64(*keys).alias("_key")


def rows_among(rows: DataFrame, hashes: DataFrame, *keys: str) -> DataFrame:
    """The rows whose ``key_hash`` is among ``hashes``: all that are wanted, and perhaps a few with the same hash."""
    return rows.withColumn("_key", key_hash(*keys)).join(hashes, "_key", "left_semi").drop("_key")


def orders_among(deliveries: DataFrame, order_ids: DataFrame, ignored: DataFrame | None = None) -> DataFrame:
    """``order_totals`` of the given orders only, equal to those over all deliveries but the ``ignored`` ones.

    Reads the orders' rows and every version of their deliveries, found with
    semi joins, so the cost of deduplication follows the orders asked for. Hashes of
    their ids are stored, so that Spark sends few of them to the deliveries instead of
    shuffling those.
    """
    orders = stored(order_ids.select(key_hash("order_id")), "wanted-orders")
    pairs = deliveries.where(F.col("delivery_id").isNotNull()).select(key_hash("order_id"), F.xxhash64("delivery_id").alias("_delivery"))
    wanted = pairs.join(orders, "_key", "left_semi").select(F.col("_delivery").alias("_key")).distinct()
    versions = rows_among(deliveries, stored(wanted, "wanted-deliveries"), "delivery_id")
    if ignored is not None:
        versions = versions.join(ignored, "delivery_id", "left_anti")
    return order_totals(deduplicate_deliveries(versions)).join(order_ids, "order_id", "left_semi")


def known_courier_keys(couriers: DataFrame, courier_dim: DataFrame | None = None) -> DataFrame:
    """Distinct courier business keys of the snapshot and, if given, the dimension."""
    keys = couriers.select(F.col("_id").alias("courier_key"))
    if courier_dim is not None:
        keys = keys.unionByName(courier_dim.select(F.col("object_id").alias("courier_key")))
    return keys.where(F.col("courier_key").isNotNull()).distinct()


def unloadable_reason(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> F.Column:
    """First failing order-level load rule, NULL for a loadable order.

    Expects ``courier_known`` next to the ``order_totals`` columns.
    """
    return (
        F.when(~F.col("courier_known"), F.lit("unknown_courier"))
        .when(~year_in_range(F.col("order_ts"), min_year, max_year), F.lit("bad_year"))
        .when(F.col("rate_count") == 0, F.lit("no_rating"))
        .when((F.col("total_sum") < 0) | (F.col("tip_sum") < 0), F.lit("negative_amount"))
    )


def order_level_ok(min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> F.Column:
    """Order rules that need no lookup: year range, a rating, no negative amounts."""
    return (
        year_in_range(F.col("order_ts"), min_year, max_year)
        & (F.col("rate_count") > 0)
        & (F.col("total_sum") >= 0)
        & (F.col("tip_sum") >= 0)
    )


def with_courier_known(orders: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Flag orders whose courier key is known (exact match)."""
    flags = known_keys.select(F.col("courier_key").alias("_ck"), F.lit(True).alias("_known"))
    j = orders.join(flags, orders["courier_id"] == flags["_ck"], "left")
    return j.select(*orders.columns, F.coalesce(F.col("_known"), F.lit(False)).alias("courier_known"))


def quarantine_unloadable_orders(orders: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Orders that cannot be loaded, with the first failing reason.

    Unknown courier, then a year outside the range, then no rating, then a
    negative amount or tip. Loadable orders give no row.
    """
    flagged = with_courier_known(orders, known_keys)
    return flagged.select(
        "order_id", "courier_id", "order_ts", unloadable_reason().alias("reason")
    ).where(F.col("reason").isNotNull())


def loadable_orders(orders: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Orders passing every load rule."""
    ok = orders.where(order_level_ok())
    keys = known_keys
    return ok.join(keys, ok["courier_id"] == keys["courier_key"], "left_semi")
