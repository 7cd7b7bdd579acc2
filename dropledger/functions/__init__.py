"""Column expressions: exact money, payout tiers, calendar parts, text parsing."""

from dropledger.functions.calendar import (
    calendar_parts, cursor_text, cursor_timestamp, parse_source_timestamp, time_of_day,
    year_in_range,
)
from dropledger.functions.money import (
    dec, int_div, mean_2dp, mean_hundredths, money, pick, round_half_up_mean, tier_index,
    tier_minimum, tier_payout, tier_share, tier_share_pct,
)

__all__ = [
    "calendar_parts", "cursor_text", "cursor_timestamp", "dec", "int_div", "mean_2dp",
    "mean_hundredths", "money", "parse_source_timestamp", "pick", "round_half_up_mean",
    "tier_index", "tier_minimum", "tier_payout", "tier_share", "tier_share_pct",
    "time_of_day", "year_in_range",
]
