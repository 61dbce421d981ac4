"""Column expressions and declared schemas shared by the jobs."""

from strata.functions.columns import (
    eq_flag,
    month_start,
    multiply,
    parse_wallclock,
    standard_status,
    tag_bands,
    trim_ws,
    truncate_day,
)

__all__ = [
    "eq_flag",
    "month_start",
    "multiply",
    "parse_wallclock",
    "standard_status",
    "tag_bands",
    "trim_ws",
    "truncate_day",
]
