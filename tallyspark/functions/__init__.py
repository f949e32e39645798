"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tallyspark.functions.columns import (
    CREATED_AT_PATTERN,
    active_flag,
    line_total,
    money,
    money_sum0,
    month_start,
    parse_created_at,
    sum0,
    week_start,
)

__all__ = [
    "CREATED_AT_PATTERN",
    "active_flag",
    "line_total",
    "money",
    "money_sum0",
    "month_start",
    "parse_created_at",
    "sum0",
    "week_start",
]
