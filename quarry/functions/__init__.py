"""Column expressions: parsing, dates, rounding and safe aggregates."""

from quarry.functions.aggregates import count_each, count_where, safe_corr
from quarry.functions.scalars import days_between, decode, flag, month_label, round_like_python

__all__ = [
    "count_each",
    "count_where",
    "days_between",
    "decode",
    "flag",
    "month_label",
    "round_like_python",
    "safe_corr",
]
