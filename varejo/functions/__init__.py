"""Column functions: status rules, line measures, dates, labels and draws."""

from .columns import (
    EVENT_FACTORS,
    LIFECYCLE_WEIGHTS,
    REGIONS,
    SEGMENT_WEIGHTS,
    cost_from_price,
    day_key,
    day_label,
    is_status,
    line_profit,
    line_revenue,
    lookup,
    lookup_weight,
    money_label,
    month_index,
    month_of,
    percent_label,
    safe_ratio,
    short_label,
    status_key,
    thousands,
    uniform,
    uniform_between,
    valid_line,
    week_ending,
)

__all__ = [
    "EVENT_FACTORS", "LIFECYCLE_WEIGHTS", "REGIONS", "SEGMENT_WEIGHTS",
    "cost_from_price", "day_key", "day_label", "is_status", "line_profit",
    "line_revenue", "lookup", "lookup_weight", "money_label", "month_index",
    "month_of", "percent_label", "safe_ratio", "short_label", "status_key",
    "thousands", "uniform", "uniform_between", "valid_line", "week_ending",
]
