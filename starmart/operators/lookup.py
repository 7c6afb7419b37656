"""Lookups by key in tables that are small next to the rows that look them up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUP_ROWS = 4_000_000  # of a few numbers each: some hundred MB in an executor's memory


def small_lookup(table: DataFrame, rows: int = LOOKUP_ROWS) -> DataFrame:
    """``table``, to be broadcast in a join if it has at most ``rows`` rows.

    For tables of a few short columns. Their measured size passes Spark's broadcast
    threshold long before copying them costs as much as shuffling the other side. A
    session that has turned broadcasts off is left alone.
    """
    off = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return table if off or table.limit(rows + 1).count() > rows else F.broadcast(table)
