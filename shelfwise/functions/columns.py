"""Scalar column expressions used across the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.settings import DEFAULT, Settings

# A demand series is one product in one city.
KEYS = ["product_id", "city_name"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: Column | str) -> Column:
    """Truncate toward zero after rounding to 6 decimals.

    Rounding first makes quantities such as ``61 / 7 * 7`` come out as 61
    instead of 60, whatever order the sum was taken in.
    """
    return F.round(col(c), 6).cast("long")


def bround(c: Column | str, scale: int = 0) -> Column:
    """Round half to even."""
    return F.bround(col(c), scale)


def stock_status(stock: Column | str, settings: Settings = DEFAULT) -> Column:
    """URGENT below 10 units, LOW below 50, else OK (fixed bands)."""
    s = col(stock)
    return (
        F.when(s < settings.status_urgent_below, F.lit("URGENT"))
        .when(s < settings.status_low_below, F.lit("LOW"))
        .otherwise(F.lit("OK"))
    )


def is_date_like(product_id: Column | str) -> Column:
    """Junk ids: contain '-', are longer than 6 characters and hold a digit.

    This also catches ids such as ``SKU-0000001``.
    """
    p = col(product_id)
    return p.contains("-") & (F.length(p) > 6) & p.rlike("[0-9]")


def seeded_digest(seed: int, *parts: Column) -> Column:
    """md5 hex digest of ``seed|part1|part2|...``; dates as YYYY-MM-DD."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *parts))


def hash_uniform(digest: Column) -> Column:
    """First 8 hex digits of a digest as an integer, over 2^32: in [0, 1)."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def epoch_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def date_text(d: Column | str) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")
