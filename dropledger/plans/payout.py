"""Monthly courier payouts: rollup, tiers, payout in both minimum modes.

All measures of a courier-month come from one aggregation of its orders.
Because there are only a few tiers, the per-order payout of every tier is
summed in the same pass and the month's tier picks one of them afterwards:
no window over a courier's month and no join back to the orders, so a courier
holding a large share of all orders costs nothing extra (partial aggregation
collapses its rows on the map side).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropledger.config import (
    MAX_NAME_LENGTH, PROCESSING_FEE_SHARE, TIERS, TIP_PAYOUT_SHARE, Tier,
)
from dropledger.functions import (
    dec, mean_2dp, money, pick, tier_index, tier_minimum, tier_payout, tier_share,
    tier_share_pct,
)
from dropledger.plans.deliveries import key_hash, known_courier_keys, order_level_ok, orders_among, rows_among
from dropledger.schemas import MONEY, PAYOUT_COLUMNS, WIDE_MONEY
from dropledger.session import stored

MONTH_KEYS = ["settlement_year", "settlement_month"]
PAYOUT_KEY = ["courier_id", *MONTH_KEYS]
FLOOR_MODES = ("month", "order")


def month_of(ts: str = "order_ts") -> list[F.Column]:
    """Settlement year and month of a time."""
    return [F.year(ts).cast("int").alias("settlement_year"), F.month(ts).cast("int").alias("settlement_month")]


def orders_of_months(received: DataFrame, touched: DataFrame, ignored: DataFrame | None = None) -> DataFrame:
    """Order measures of the touched courier-months, equal to those over everything received but ``ignored`` deliveries.

    An order settles in the courier-month of its first delivery, which is one
    of its rows, so the orders of a touched month all have a row keyed to it.
    Some of the orders returned may settle in another month.
    """
    columns = ["order_id", "delivery_id", *PAYOUT_KEY]
    found = rows_among(received.select(*columns), touched.select(key_hash(*PAYOUT_KEY)), *PAYOUT_KEY)
    if ignored is not None:
        found = found.join(ignored, "delivery_id", "left_anti")
    ids = stored(found.select("order_id").distinct(), "orders-of-months")
    return orders_among(received.drop(*MONTH_KEYS), ids, ignored)


def month_aggregates(orders: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Exact sums per courier key and settlement month (month of ``order_ts``).

    Applies the order-level load rules first; the courier check is left to the
    caller, who joins courier-months (far fewer rows than orders) to couriers.
    Orders that carry ``delivery_count`` also give ``deliveries_count``.
    """
    ok = orders.where(order_level_ok())
    per_order = [
        F.sum(tier_payout(F.col("total_sum"), t)).alias(f"_per_order_{i}") for i, t in enumerate(tiers)
    ]
    if "delivery_count" in orders.columns:
        per_order.append(F.sum("delivery_count").cast("long").alias("deliveries_count"))
    return ok.groupBy(
        "courier_id",
        F.year("order_ts").cast("int").alias("settlement_year"),
        F.month("order_ts").cast("int").alias("settlement_month"),
    ).agg(
        F.count("*").cast("long").alias("orders_count"),
        F.sum("total_sum").cast(WIDE_MONEY).alias("orders_total_sum"),
        F.sum("tip_sum").cast(WIDE_MONEY).alias("tips_sum"),
        F.sum("rate").cast("long").alias("rate_sum"),
        *per_order,
    )


def courier_names(couriers: DataFrame) -> DataFrame:
    """One name per courier key of the snapshot: the smallest in binary order."""
    return couriers.groupBy(F.col("_id").alias("courier_id")).agg(F.min("name").alias("courier_name"))


def courier_month_rollup(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Exact sums behind the payout, per snapshot courier and month; no tiers, no rounding."""
    agg = month_aggregates(orders)
    keys = known_courier_keys(couriers)
    known = agg.join(keys, agg["courier_id"] == keys["courier_key"], "left_semi")
    return known.select(
        "courier_id", *MONTH_KEYS, "orders_count", "orders_total_sum", "tips_sum", "rate_sum"
    )


def payout_measures(
    agg: DataFrame, floor_scope: str = "month", tiers: Sequence[Tier] = TIERS
) -> DataFrame:
    """Add the seven ledger measures to ``month_aggregates`` rows, rounded once at the end.

    ``floor_scope="month"`` pays ``max(share x month total, minimum)``;
    ``"order"`` applies the minimum to each order and sums. The tier always
    follows the month's unrounded mean rating.
    """
    if floor_scope not in FLOOR_MODES:
        raise ValueError(f"floor_scope must be one of {FLOOR_MODES}")
    n, s, total = F.col("orders_count"), F.col("rate_sum"), F.col("orders_total_sum")
    tier = tier_index(s, n, tiers)
    if floor_scope == "month":
        payout = F.greatest(total * tier_share(tier, tiers), tier_minimum(tier, tiers))
    else:
        payout = pick(tier, [F.col(f"_per_order_{i}") for i in range(len(tiers))])
    reward = payout + F.col("tips_sum") * dec(TIP_PAYOUT_SHARE)
    return agg.select(
        "*",
        mean_2dp(s, n).alias("rate_avg"),
        money(total * dec(PROCESSING_FEE_SHARE)).alias("order_processing_fee"),
        money(payout).alias("courier_order_sum"),
        money(F.col("tips_sum")).alias("courier_tips_sum"),
        money(reward).alias("courier_reward_sum"),
        tier_share_pct(tier, tiers).alias("share_pct"),
        tier_minimum(tier, tiers).alias("_minimum"),
        (total * tier_share(tier, tiers) < tier_minimum(tier, tiers)).alias("paid_minimum"),
    )


def name_too_long(name: F.Column) -> F.Column:
    return F.char_length(name) > MAX_NAME_LENGTH


def courier_monthly_payout(
    orders: DataFrame, couriers: DataFrame, floor_scope: str = "month", keep_long_names: bool = False
) -> DataFrame:
    """What each snapshot courier is owed per month, keyed by the courier's business key.

    Rows whose name exceeds the ledger's name length are left out; see
    ``long_name_violations``.
    """
    rows = _named_payout_rows(orders, couriers, floor_scope)
    return payout_output(rows if keep_long_names else rows.where(~name_too_long(F.col("courier_name"))))


def payout_output(rows: DataFrame, key_columns: Sequence[str] = ("courier_id", "courier_name")) -> DataFrame:
    """Ledger-shaped payout columns, money stored as ``decimal(14,2)``."""
    cols = [F.col(c) for c in key_columns] + [F.col(c) for c in MONTH_KEYS]
    return rows.select(
        *cols, "orders_count", money(F.col("orders_total_sum")).alias("orders_total_sum"),
        "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
    )


def overlong_name_payouts(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Payouts left out of the ledger because the courier's name is too long for it."""
    rows = _named_payout_rows(orders, couriers, "month").where(name_too_long(F.col("courier_name")))
    return rows.select(
        "courier_id", *MONTH_KEYS, "courier_name", F.char_length("courier_name").alias("name_length"),
        "orders_count", "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
    )


def courier_tier_changes(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier-months whose tier differs from the courier's latest earlier month.

    ``payout_at_previous_tier`` is what the month would have paid under that tier.
    """
    known = month_aggregates(orders).join(known_courier_keys(couriers).withColumnRenamed("courier_key", "courier_id"), "courier_id", "left_semi")
    tiers = payout_measures(known, "month").withColumn("tier", tier_index(F.col("rate_sum"), F.col("orders_count")))
    earlier = Window.partitionBy("courier_id").orderBy(*MONTH_KEYS)
    before = {"previous_year": MONTH_KEYS[0], "previous_month": MONTH_KEYS[1], "previous_share_pct": "share_pct",
              "previous_rate_avg": "rate_avg", "previous_tier": "tier"}
    compared = tiers.select("*", *[F.lag(column).over(earlier).alias(name) for name, column in before.items()])
    pays = lambda tier: money(F.greatest(F.col("orders_total_sum") * tier_share(F.col(tier)), tier_minimum(F.col(tier))))
    return compared.where(F.col("previous_share_pct") != F.col("share_pct")).select(
        "courier_id", *MONTH_KEYS, "previous_year", "previous_month", "previous_share_pct", "share_pct",
        "previous_rate_avg", "rate_avg", pays("tier").alias("payout"), pays("previous_tier").alias("payout_at_previous_tier"),
    )


def _named_payout_rows(orders: DataFrame, couriers: DataFrame, floor_scope: str) -> DataFrame:
    agg = month_aggregates(orders)
    named = agg.join(courier_names(couriers), "courier_id", "inner")
    return payout_measures(named, floor_scope)


def courier_month_tier(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Tier of every courier-month, by the unrounded mean rating, and whether the minimum is paid."""
    agg = month_aggregates(orders)
    keys = known_courier_keys(couriers)
    known = agg.join(keys, agg["courier_id"] == keys["courier_key"], "left_semi")
    m = payout_measures(known, "month")
    return m.select(
        "courier_id", *MONTH_KEYS, "rate_avg", "share_pct",
        money(F.col("_minimum")).alias("minimum_payout"), "paid_minimum",
    )


def payout_mode_comparison(orders: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly-minimum payout against per-order-minimum payout for every courier-month."""
    agg = month_aggregates(orders)
    named = agg.join(courier_names(couriers), "courier_id", "inner").where(
        ~name_too_long(F.col("courier_name"))
    )
    tier = tier_index(F.col("rate_sum"), F.col("orders_count"))
    monthly = money(F.greatest(F.col("orders_total_sum") * tier_share(tier), tier_minimum(tier)))
    per_order = money(pick(tier, [F.col(f"_per_order_{i}") for i in range(len(TIERS))]))
    both = named.select("courier_id", *MONTH_KEYS, monthly.alias("monthly_payout"), per_order.alias("per_order_payout"))
    return both.select(
        "*", money(F.col("per_order_payout") - F.col("monthly_payout")).alias("difference")
    )


def courier_payout_statement(orders: DataFrame, couriers: DataFrame, quarantined: DataFrame) -> DataFrame:
    """A payout statement per courier-month: what is paid, under which tier, for how much work.

    Joins the monthly payout (monthly minimum) with the month's delivery count
    and the number of the courier's orders held back by a load rule in that
    month, so a courier can see what was paid and what was not. A month with
    only held-back orders pays nothing and has no tier. ``quarantined`` has the
    columns of ``quarantine_unloadable_orders``.
    """
    paid = payout_measures(month_aggregates(orders), "month")
    held = quarantined.groupBy(
        "courier_id",
        F.year("order_ts").cast("int").alias("settlement_year"),
        F.month("order_ts").cast("int").alias("settlement_month"),
    ).agg(F.count("*").cast("long").alias("quarantined_orders"))
    months = paid.join(held, ["courier_id", *MONTH_KEYS], "full_outer")
    named = months.join(courier_names(couriers), "courier_id", "inner").where(~name_too_long(F.col("courier_name")))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    amount = lambda c: money(F.coalesce(F.col(c), F.lit(0).cast(MONEY))).alias(c)
    return named.select(
        "courier_id", "courier_name", *MONTH_KEYS, count("orders_count"), count("deliveries_count"), count("quarantined_orders"),
        "share_pct", F.coalesce("paid_minimum", F.lit(False)).alias("paid_minimum"), amount("orders_total_sum"),
        amount("courier_order_sum"), amount("courier_tips_sum"), amount("courier_reward_sum"),
    )
