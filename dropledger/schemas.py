"""Declared schemas of every table in the three layers.

``stg`` holds source data as received, ``dds`` the snowflake detail layer and
``cdm`` the courier payout ledger. Ids are 64-bit, money is ``decimal(14,2)``
and every timestamp is zone-free (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(14, 2)
WIDE_MONEY = DecimalType(24, 2)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


FEED_PAGES = _schema(
    ("page_id", LongType(), False),
    ("feed", StringType(), False),
    ("batch_id", LongType(), False),
    ("page_no", LongType(), False),
    ("fetched_at", TimestampNTZType(), False),
    ("http_status", IntegerType(), True),
    ("body", StringType(), True),
)

SNAPSHOT = _schema(("_id", StringType(), False), ("name", StringType(), False))

DELIVERIES = _schema(
    ("order_id", StringType(), False),
    ("order_ts", TimestampNTZType(), False),
    ("delivery_id", StringType(), False),
    ("courier_id", StringType(), False),
    ("address", StringType(), False),
    ("delivery_ts", TimestampNTZType(), False),
    ("rate", IntegerType(), True),
    ("sum", MONEY, False),
    ("tip_sum", MONEY, False),
)
DELIVERY_COLUMNS = [f.name for f in DELIVERIES.fields]

DM_COURIER = _schema(
    ("id", LongType(), False),
    ("object_id", StringType(), False),
    ("courier_name", StringType(), False),
)

DM_RESTAURANTS = _schema(
    ("id", LongType(), False),
    ("restaurant_id", StringType(), False),
    ("restaurant_name", StringType(), False),
)

DM_TIMESTAMPS = _schema(
    ("id", LongType(), False),
    ("ts", TimestampNTZType(), False),
    ("year", IntegerType(), False),
    ("month", IntegerType(), False),
    ("day", IntegerType(), False),
    ("time", StringType(), False),
    ("date", DateType(), False),
)

DM_DELIVERY = _schema(
    ("id", LongType(), False),
    ("timestamp_id", LongType(), False),
    ("delivery_id", StringType(), False),
    ("address", StringType(), False),
    ("ts", TimestampNTZType(), False),
)

DM_ORDERS = _schema(
    ("id", LongType(), False),
    ("courier_id", LongType(), False),
    ("timestamp_id", LongType(), False),
    ("order_id", StringType(), False),
    ("courier_key", StringType(), False),
    ("ts", TimestampNTZType(), False),
)

FCT_SALES = _schema(
    ("id", LongType(), False),
    ("order_id", LongType(), False),
    ("order_key", StringType(), False),
    ("courier_id", LongType(), False),
    ("count", IntegerType(), False),
    ("total_sum", MONEY, False),
    ("rate", IntegerType(), False),
    ("tip_sum", MONEY, False),
)

LEDGER_MEASURES = [
    "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
    "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
]
LEDGER_MONEY = [m for m in LEDGER_MEASURES if m != "orders_count"]

COURIER_LEDGER = _schema(
    ("id", LongType(), False),
    ("courier_id", LongType(), False),
    ("courier_name", StringType(), False),
    ("settlement_year", IntegerType(), False),
    ("settlement_month", IntegerType(), False),
    ("orders_count", LongType(), False),
    *[(m, MONEY, False) for m in LEDGER_MONEY],
)
LEDGER_COLUMNS = [f.name for f in COURIER_LEDGER.fields]

# Payout rows keyed by the courier's business key, before surrogate keys.
MONTHLY_PAYOUT = _schema(
    ("courier_id", StringType(), False),
    ("courier_name", StringType(), False),
    ("settlement_year", IntegerType(), False),
    ("settlement_month", IntegerType(), False),
    ("orders_count", LongType(), False),
    *[(m, MONEY, False) for m in LEDGER_MONEY],
)
PAYOUT_COLUMNS = [f.name for f in MONTHLY_PAYOUT.fields]

DECODED_RECORD = _schema(
    ("page_id", LongType(), False),
    ("record_no", IntegerType(), False),
    ("feed", StringType(), False),
    ("batch_id", LongType(), False),
    ("fetched_at", TimestampNTZType(), False),
    ("_id", StringType(), True),
    ("name", StringType(), True),
    *[(f.name, f.dataType, True) for f in DELIVERIES.fields],
)

DRIFT = _schema(
    ("page_id", LongType(), False),
    ("record_no", IntegerType(), False),
    ("feed", StringType(), False),
    ("status", StringType(), False),
    ("reason", StringType(), True),
    ("extra_keys", ArrayType(StringType(), False), False),
)

PAGE_REJECTS = _schema(
    ("page_id", LongType(), False),
    ("feed", StringType(), False),
    ("batch_id", LongType(), False),
    ("page_no", LongType(), False),
    ("reason", StringType(), False),
    ("bad_records", LongType(), False),
)

QUARANTINE_ORDERS = _schema(
    ("order_id", StringType(), False),
    ("courier_id", StringType(), False),
    ("order_ts", TimestampNTZType(), False),
    ("reason", StringType(), False),
)

BATCH_STATUS = _schema(
    ("feed", StringType(), False),
    ("batch_id", LongType(), False),
    ("pages", LongType(), False),
    ("rejected_pages", LongType(), False),
    ("records", LongType(), False),
    ("complete", BooleanType(), False),
    ("chosen", BooleanType(), False),
)

# Every warehouse table by layer and name.
LAYERS: dict[str, dict[str, StructType]] = {
    "stg": {"restaurants": SNAPSHOT, "couriers": SNAPSHOT, "deliveries": DELIVERIES},
    "dds": {
        "dm_courier": DM_COURIER,
        "dm_restaurants": DM_RESTAURANTS,
        "dm_timestamps": DM_TIMESTAMPS,
        "dm_delivery": DM_DELIVERY,
        "dm_orders": DM_ORDERS,
        "fct_sales": FCT_SALES,
    },
    "cdm": {"dm_courier_ledger": COURIER_LEDGER},
}

# Append-only tables whose rows carry the number of the load that brought them.
NUMBERED = ("deliveries",)

# Partition columns of tables that are rewritten a partition at a time.
PARTITIONING: dict[str, list[str]] = {
    "dm_courier_ledger": ["settlement_year", "settlement_month"],
    "courier_payout": ["settlement_year", "settlement_month"],
}
