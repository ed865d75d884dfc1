"""Column expressions shared by the operators; all run JVM-side."""

from shelfwise.functions.columns import (
    KEYS,
    bround,
    epoch_day,
    hash_uniform,
    is_date_like,
    seeded_digest,
    stock_status,
    whole,
)

__all__ = [
    "KEYS",
    "bround",
    "epoch_day",
    "hash_uniform",
    "is_date_like",
    "seeded_digest",
    "stock_status",
    "whole",
]
