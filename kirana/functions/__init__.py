"""Column expressions shared by the jobs; all are native Spark functions."""

from kirana.functions.columns import (
    PRICE_STRIP_TOKENS,
    exact_money_sum,
    line_value,
    nan_to_null,
    normalized_key,
    parse_price,
    price_tier,
    round_half_even,
)

__all__ = [
    "PRICE_STRIP_TOKENS", "exact_money_sum", "line_value", "nan_to_null",
    "normalized_key", "parse_price", "price_tier", "round_half_even",
]
