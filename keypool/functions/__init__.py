"""Column expressions used by the operators."""

from keypool.functions.dates import (
    calendar_columns,
    request_day,
    utc_day,
    utc_window_filter,
    window_days,
)
from keypool.functions.stats import discrete_quantile, rounded

__all__ = [
    "calendar_columns",
    "discrete_quantile",
    "request_day",
    "rounded",
    "utc_day",
    "utc_window_filter",
    "window_days",
]
