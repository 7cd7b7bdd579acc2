"""Exact decimal arithmetic for payouts.

Money never passes through a double: literals are ``Decimal``s, products and
sums stay decimal, and rounding happens once, when a value is stored as
``decimal(14,2)`` (half away from zero). Means of integer ratings are rounded
with integer arithmetic, so no intermediate decimal scale can move a value
across a rounding or tier boundary, whatever the number of orders.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropledger.config import TIERS, Tier
from dropledger.schemas import MONEY


def dec(value: Decimal | str | int) -> Column:
    """A decimal literal with the exact precision and scale of ``value``."""
    d = Decimal(value)
    _, digits, exponent = d.as_tuple()
    scale = max(0, -int(exponent))
    precision = max(len(digits), scale + 1)
    return F.lit(str(d)).cast(f"decimal({precision},{scale})")


def money(c: Column) -> Column:
    """Store a decimal as money: round half away from zero to 2 places."""
    return c.cast(MONEY)


def int_div(a: Column, b: Column) -> Column:
    """SQL integral division ``a div b`` of two longs."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def _half_away(total: Column, count: Column, scale: int) -> Column:
    """``total / count * scale`` rounded half away from zero to an integer (``count > 0``)."""
    magnitude = int_div(F.abs(total) * (2 * scale) + count, count * 2)
    return F.when(total < 0, -magnitude).otherwise(magnitude)


def round_half_up_mean(total: Column, count: Column) -> Column:
    """Mean of integers rounded half away from zero (4.5 gives 5); NULL when ``count`` is 0."""
    return F.when(count > 0, _half_away(total, count, 1)).cast("int")


def mean_hundredths(total: Column, count: Column) -> Column:
    """Mean of integers in hundredths, rounded half away from zero; NULL when ``count`` is 0."""
    return F.when(count > 0, _half_away(total, count, 100))


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean of integers as money (2 decimals), rounded half away from zero."""
    return money(mean_hundredths(total, count) * dec("0.01"))


def tier_index(rate_sum: Column, rate_count: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    """Index into ``tiers`` of the mean rating ``rate_sum / rate_count``.

    ``s / n < a / b`` is tested exactly as ``b * s < a * n``, so a mean of
    4.8966 (shown as 4.90) still falls below the 4.9 bound.
    """
    expr = F.lit(len(tiers) - 1)
    for i in range(len(tiers) - 2, -1, -1):
        bound = tiers[i].below
        below = rate_sum * bound.denominator < rate_count * bound.numerator
        expr = F.when(below, F.lit(i)).otherwise(expr)
    return expr


def pick(index: Column, values: Sequence[Column]) -> Column:
    """``values[index]`` as a ``CASE`` expression (stays inside generated code)."""
    expr = values[-1]
    for i in range(len(values) - 2, -1, -1):
        expr = F.when(index == i, values[i]).otherwise(expr)
    return expr


def tier_share(index: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    return pick(index, [dec(t.share) for t in tiers])


def tier_share_pct(index: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    return pick(index, [F.lit(t.share_pct) for t in tiers])


def tier_minimum(index: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    return pick(index, [dec(t.minimum) for t in tiers])


def tier_payout(amount: Column, tier: Tier) -> Column:
    """``max(share x amount, minimum)`` of one tier, unrounded."""
    return F.greatest(amount * dec(tier.share), dec(tier.minimum))
