"""Column expressions shared by the jobs."""

from martkit.functions.expressions import (
    SENTINEL,
    sentinel,
    is_current,
    trunc_div,
    rounded_ratio,
    rounded_mean,
    text_length,
    days_between,
    count_when,
    half_away,
    percent_drift,
    date_lit,
    ts_lit,
    parse_mdy,
    strip_suffix,
    distinct_estimate,
    edit_stamp,
)

__all__ = [
    "SENTINEL",
    "sentinel",
    "is_current",
    "trunc_div",
    "rounded_ratio",
    "rounded_mean",
    "text_length",
    "days_between",
    "count_when",
    "half_away",
    "percent_drift",
    "date_lit",
    "ts_lit",
    "parse_mdy",
    "strip_suffix",
    "distinct_estimate",
    "edit_stamp",
]
