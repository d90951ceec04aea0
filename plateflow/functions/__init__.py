"""Shared column expressions: label cleaning, clock times, exact rounding, week labels, flags."""

from plateflow.functions.expressions import (
    DROP,
    NORMAL,
    SPIKE,
    anomaly_flag,
    cents,
    combine_datetime,
    idiv,
    mean_of_counts,
    minutes_between,
    monday_on_or_before,
    normalize_code,
    normalize_label,
    pct,
    round_ratio,
    seconds_between,
    sunday_week_label,
    to_scaled_decimal,
    two_decimals_text,
    valid_clock,
)

__all__ = [
    "DROP",
    "NORMAL",
    "SPIKE",
    "anomaly_flag",
    "cents",
    "combine_datetime",
    "idiv",
    "mean_of_counts",
    "minutes_between",
    "monday_on_or_before",
    "normalize_code",
    "normalize_label",
    "pct",
    "round_ratio",
    "seconds_between",
    "sunday_week_label",
    "to_scaled_decimal",
    "two_decimals_text",
    "valid_clock",
]
