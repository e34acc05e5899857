"""Reusable relational operators."""

from quarry.operators.lookup import attach_by_key
from quarry.operators.quantiles import attach_median, attach_medians, grouped_median
from quarry.operators.relational import (
    case_flags,
    filter_present,
    join_dimensions,
    join_two_roles,
    project_rename,
    top_k,
)

__all__ = [
    "attach_by_key",
    "attach_median",
    "attach_medians",
    "case_flags",
    "filter_present",
    "grouped_median",
    "join_dimensions",
    "join_two_roles",
    "project_rename",
    "top_k",
]
