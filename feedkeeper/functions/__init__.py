"""Scalar column functions."""

from feedkeeper.functions.scalars import (
    error_array,
    instant,
    minute_boundaries,
    pii_hash,
    row_hash,
    utc_date,
    utc_midnight_after,
)

__all__ = [
    "error_array",
    "instant",
    "minute_boundaries",
    "pii_hash",
    "row_hash",
    "utc_date",
    "utc_midnight_after",
]
