"""Column expressions: token counting, valuation and time bucketing."""

from coffer.functions.text import coin_columns, substring_count, token_columns
from coffer.functions.valuation import (
    EURO_PER_SILVER,
    SILVER_PER_GOLD,
    value_in,
    value_in_euro,
    value_in_gold,
    value_in_silver,
    value_key_euro,
)
from coffer.functions.time import utc_day, utc_hour

__all__ = [
    "EURO_PER_SILVER",
    "SILVER_PER_GOLD",
    "coin_columns",
    "substring_count",
    "token_columns",
    "utc_day",
    "utc_hour",
    "value_in",
    "value_in_euro",
    "value_in_gold",
    "value_in_silver",
    "value_key_euro",
]
