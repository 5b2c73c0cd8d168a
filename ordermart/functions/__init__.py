"""Column expressions shared by the operators: parsing, revenue, scores, text folding."""

from ordermart.functions.columns import (
    KEPT_STATUSES,
    MILESTONES,
    hours_between,
    days_between,
    line_revenue,
    month_text,
    parse_wall_clock,
    review_score_value,
    status_text,
    valid_score_text,
)
from ordermart.functions.text import fold_text

__all__ = [
    "KEPT_STATUSES",
    "MILESTONES",
    "hours_between",
    "days_between",
    "line_revenue",
    "month_text",
    "parse_wall_clock",
    "review_score_value",
    "status_text",
    "valid_score_text",
    "fold_text",
]
