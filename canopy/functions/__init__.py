"""Column expressions shared by the operators."""

from canopy.functions.columns import (
    bad_value,
    day_utc,
    gini_from_sums,
    hour_start_utc,
    is_number_text,
    split_key,
    value_chunk,
)
from canopy.functions.hashing import keyed_hash

__all__ = [
    "bad_value",
    "day_utc",
    "gini_from_sums",
    "hour_start_utc",
    "is_number_text",
    "keyed_hash",
    "split_key",
    "value_chunk",
]
