"""Column expressions shared by the loads and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from starmart.functions.columns import (
    date_key, date_of_key, discount4, first_listed_id, full_name, line_gross, line_net,
    mean_rounded, pct, round_to_double, text_id,
)
from starmart.functions.calendar import calendar_columns

__all__ = [
    "calendar_columns", "date_key", "date_of_key", "discount4", "first_listed_id",
    "full_name", "line_gross", "line_net", "mean_rounded", "pct", "round_to_double", "text_id",
]
