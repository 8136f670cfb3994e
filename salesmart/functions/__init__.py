"""Column-level cleaning functions: missing tokens, dates, numbers and text length."""

from salesmart.functions.dates import parse_feed_date
from salesmart.functions.missing import is_missing_token, normalize_missing
from salesmart.functions.numbers import (
    NumberStatus,
    money,
    round_half_away,
    to_decimal,
    to_int,
)
from salesmart.functions.text import too_long

__all__ = [
    "NumberStatus",
    "is_missing_token",
    "money",
    "normalize_missing",
    "parse_feed_date",
    "round_half_away",
    "to_decimal",
    "to_int",
    "too_long",
]
