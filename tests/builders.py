"""Small hand-built tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dropledger import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def deliveries(spark, rows):
    """rows: (order_id, order_ts, delivery_id, courier_id, rate, sum, tip_sum[, delivery_ts, address])."""
    out = []
    for r in rows:
        order_id, order_ts, delivery_id, courier_id, rate, amount, tip = r[:7]
        placed = ts(order_ts)
        delivered = ts(r[7]) if len(r) > 7 else placed + dt.timedelta(minutes=30)
        address = r[8] if len(r) > 8 else f"addr {courier_id}"
        out.append((order_id, placed, delivery_id, courier_id, address, delivered, rate,
                    Decimal(str(amount)).quantize(Decimal("0.01")), Decimal(str(tip)).quantize(Decimal("0.01"))))
    return spark.createDataFrame(out, schemas.DELIVERIES)


def couriers(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT)


def golden_deliveries(spark):
    """Sixteen orders covering every tier boundary, rounding and a month boundary."""
    rows = [
        ("o01", "2022-07-01 10:00:00", "d01", "c1", 3, "1000.00", "10.00"),
        ("o02", "2022-07-02 10:00:00", "d02", "c1", 4, "3000.00", "0.00"),
        ("o03", "2022-08-31 23:50:00", "d03", "c1", 5, "5000.00", "100.00"),
        ("o04", "2022-07-04 10:00:00", "d04", "c2", 4, "500.00", "50.10"),
        ("o05", "2022-07-05 10:00:00", "d05", "c3", 4, "2000.10", "0.30"),
        ("o06", "2022-07-06 10:00:00", "d06", "c3", 5, "2500.00", "0.00"),
        ("o07", "2022-07-07 10:00:00", "d07", "c4", 4, "300.00", "1.00"),
    ]
    for i in range(8, 17):
        rows.append((f"o{i:02d}", f"2022-07-{i:02d} 10:00:00", f"d{i:02d}", "c4", 5, "300.00", "1.00"))
    return deliveries(spark, rows)


def golden_couriers(spark):
    return couriers(spark, [(f"c{i}", f"Courier {i}") for i in range(1, 6)])
