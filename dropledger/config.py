"""Business rules of the payout ledger and the feeds, as plain values.

Every job takes these as defaults; callers can pass their own.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction


@dataclass(frozen=True)
class Tier:
    """One payout tier: applies while the monthly mean rating is below ``below``."""

    below: Fraction | None
    share_pct: int
    minimum: Decimal

    @property
    def share(self) -> Decimal:
        return Decimal(self.share_pct) / Decimal(100)


# Payout tiers by the courier's unrounded monthly mean rating r, in roubles:
# r < 4: 5% of the orders, at least 100; 4 <= r < 4.5: 7%, at least 150;
# 4.5 <= r < 4.9: 8%, at least 175; r >= 4.9: 10%, at least 200.
TIERS: tuple[Tier, ...] = (
    Tier(Fraction(4), 5, Decimal("100")),
    Tier(Fraction(9, 2), 7, Decimal("150")),
    Tier(Fraction(49, 10), 8, Decimal("175")),
    Tier(None, 10, Decimal("200")),
)

# Share of the order value kept by the company for processing orders.
PROCESSING_FEE_SHARE = Decimal("0.25")
# Share of tips passed on to the courier (5% covers the payment fee).
TIP_PAYOUT_SHARE = Decimal("0.95")

# Settlement years accepted by the time dimension and the ledger.
MIN_YEAR = 2022
MAX_YEAR = 2499

# Ingest cursor used when nothing is staged yet.
DEFAULT_CURSOR_START = dt.datetime(2022, 6, 1, 0, 0, 0)

# Rows per page of the source.
PAGE_SIZE = 50

# Longest courier name the ledger stores, in Unicode code points.
MAX_NAME_LENGTH = 50
# Money is numeric(14,2): absolute values must stay below 10^12.
MONEY_BOUND = Decimal(10) ** 12

# Feed names and the record keys each declares.
FEED_RESTAURANTS = "restaurants"
FEED_COURIERS = "couriers"
FEED_DELIVERIES = "deliveries"
SNAPSHOT_FEEDS = (FEED_RESTAURANTS, FEED_COURIERS)
DELIVERY_FIELDS = (
    "order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts",
    "rate", "sum", "tip_sum",
)
SNAPSHOT_FIELDS = ("_id", "name")
