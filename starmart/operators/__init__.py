"""Reusable table operators: keys, latest rows, merges, running totals and checks."""

from starmart.operators.keys import assign_keys
from starmart.operators.latest import latest_rows
from starmart.operators.checks import distinct_count, duplicate_keys, null_counts, orphan_count

__all__ = [
    "assign_keys", "distinct_count", "duplicate_keys", "latest_rows",
    "null_counts", "orphan_count",
]
