"""Business thresholds and defaults, as one frozen record.

Settings can be loaded from a small YAML-like ``key: value`` file with
``Settings.from_file``; unknown keys raise so typos do not pass silently.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    # stock below this fraction of the three-day mean demand is urgent
    urgent_ratio: float = 0.2
    # days of cover a restock order should buy
    cover_days: int = 7
    # delivery estimate quoted in reorder messages
    eta_days: int = 7
    # trailing windows of the rolling demand means
    spans: tuple[int, ...] = (3, 7, 14)
    # top-n defaults for reports
    top_n: int = 5
    lookback_days: int = 7
    # fixed stock bands: URGENT below the first, LOW below the second
    status_urgent_below: float = 10.0
    status_low_below: float = 50.0
    # weekly need above these is HIGH / CRITICAL
    priority_high_above: float = 500.0
    priority_critical_above: float = 1000.0
    # order pricing: list price fallback, tax percent, discount fraction
    default_rate: Decimal = Decimal("100.00")
    tax_percent: int = 18
    discount_rate: Decimal = Decimal("0.01")
    order_expiry_days: int = 7
    default_hsn_code: str = "34019011"
    requested_by: str = "warehouse_agent_v1"
    # forecasting
    horizon: int = 7
    sequence_length: int = 14
    seasonal_min_rows: int = 15
    # zero-demand guard of days_of_stock
    zero_demand: float = 1e-6

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Read ``key: value`` lines; values are parsed as the field's type."""
        fields = {f.name: f for f in dataclasses.fields(cls)}
        values = {}
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                line = line.split("#", 1)[0].strip()
                if not line:
                    continue
                key, _, raw = line.partition(":")
                key, raw = key.strip(), raw.strip()
                if key not in fields:
                    raise KeyError(f"unknown setting {key!r}")
                default = getattr(cls(), key)
                if isinstance(default, tuple):
                    values[key] = tuple(int(v) for v in raw.strip("[]()").split(",") if v.strip())
                elif isinstance(default, Decimal):
                    values[key] = Decimal(raw)
                else:
                    values[key] = type(default)(raw)
        return cls(**values)


DEFAULT = Settings()
