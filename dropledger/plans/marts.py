"""Marts beyond the payout ledger: customers, staffing, and what corrections would change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dropledger.operators import first_by
from dropledger.plans import deliveries as dl
from dropledger.plans.payout import PAYOUT_KEY, courier_monthly_payout
from dropledger.schemas import DELIVERY_COLUMNS, MONEY, WIDE_MONEY


def customer_retention(unique_deliveries: DataFrame) -> DataFrame:
    """Per cohort of addresses that first ordered in a month, how many order again in each later month.

    A customer is an address as stored. ``orders`` counts an order once per row, also if it
    went to several addresses of the cohort.
    """
    month = F.year("order_ts") * 12 + F.month("order_ts") - 1
    visits = unique_deliveries.groupBy("address", month.alias("month"), "order_id").agg(F.sum("sum").cast(WIDE_MONEY).alias("total"))
    first = visits.groupBy("address").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    months = visits.join(first, "address").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.countDistinct("address").alias("addresses"), F.countDistinct("order_id").alias("orders"), F.sum("total").cast(WIDE_MONEY).alias("total_sum")
    )
    cohort = F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month")
    return months.join(F.broadcast(sizes), "cohort").select(*cohort, F.col("months_since").cast("int"), "cohort_size", "addresses", "orders", "total_sum")


def full_hour(ts: str) -> Column:
    """The clock hour of a zone-free time, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_courier_load(unique_deliveries: DataFrame) -> DataFrame:
    """Per clock hour: orders placed, deliveries under way, their peak at one moment, and busy couriers.

    A delivery is under way from its order to its arrival, both moments included, and
    counts in every hour between. The peak follows from running sums of starts and ends,
    counted per moment first.
    """
    valid = unique_deliveries.where(F.col("delivery_ts") >= F.col("order_ts"))
    hours = F.explode(F.sequence(full_hour("order_ts"), full_hour("delivery_ts"), F.expr("interval 1 hour")))
    busy = valid.select("order_id", "courier_id", "order_ts", "delivery_ts", hours.alias("hour_start"))
    next_hour = F.col("hour_start") + F.expr("interval 1 hour")
    placed = F.when(F.col("order_ts") >= F.col("hour_start"), F.col("order_id"))
    totals = busy.groupBy("hour_start").agg(
        F.countDistinct(placed).alias("orders_placed"), F.count("*").alias("deliveries"), F.countDistinct("courier_id").alias("couriers")
    )
    starts = busy.select("hour_start", F.greatest("order_ts", "hour_start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    ends = busy.where(F.col("delivery_ts") < next_hour).select("hour_start", F.col("delivery_ts").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    moments = starts.unionByName(ends).groupBy("hour_start", "at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    upto = W.partitionBy("hour_start").orderBy("at")
    under_way = F.sum(F.col("starts") - F.col("ends")).over(upto) + F.col("ends")
    peaks = moments.select("hour_start", under_way.alias("n")).groupBy("hour_start").agg(F.max("n").alias("peak"))
    return totals.join(peaks, "hour_start").select("hour_start", "orders_placed", "deliveries", "peak", "couriers")


def source_correction_impact(deliveries: DataFrame, landed: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier-months whose pay would differ if loaded deliveries took the source's latest values.

    ``landed`` holds accepted delivery records with their fetch. New deliveries among them
    count in neither result.
    """
    unique = dl.deduplicate_deliveries(deliveries)
    latest_first = [F.desc("fetched_at"), F.desc("page_id"), F.desc("record_no")]
    rest = [c for c in DELIVERY_COLUMNS if c != "delivery_id"]
    latest = first_by(landed, ["delivery_id"], latest_first, rest).select("delivery_id", F.struct(*rest).alias("sent"))
    now = F.coalesce("sent", F.struct(*rest))
    corrected = unique.join(latest, "delivery_id", "left").select("delivery_id", now.alias("now")).select("delivery_id", "now.*")

    def payouts(rows: DataFrame, side: str) -> DataFrame:
        paid = courier_monthly_payout(dl.order_totals(rows), couriers)
        return paid.select(*PAYOUT_KEY, F.col("orders_count").alias(f"{side}_orders"), F.col("orders_total_sum").alias(f"{side}_total"), F.col("courier_reward_sum").alias(f"{side}_reward"))

    both = payouts(unique, "old").join(payouts(corrected, "new"), PAYOUT_KEY, "full_outer")
    measures = [f"{side}_{m}" for m in ("orders", "total", "reward") for side in ("old", "new")]
    differs = F.lit(False)
    for m in ("orders", "total", "reward"):
        differs = differs | ~F.col(f"old_{m}").eqNullSafe(F.col(f"new_{m}"))
    changed = both.where(differs).fillna(0, measures[:2])
    money = [F.coalesce(F.col(m), F.lit(0)).cast(MONEY).alias(m) for m in measures[2:]]
    return changed.select(*PAYOUT_KEY, *measures[:2], *money).withColumn("difference", (F.col("new_reward") - F.col("old_reward")).cast(MONEY))
