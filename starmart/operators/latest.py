"""Reduce a versioned extract to the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order_col: str, count_name: str) -> DataFrame:
    """The row with the greatest ``order_col`` per ``key``, plus a version count.

    Rows that share ``key`` and ``order_col`` must be identical copies, so
    ``distinct()`` leaves one row per version. Whole rows are shuffled once, by
    key and time, which serves both ``distinct`` and the join; a key with very
    many versions is spread by their times. The latest time per key is found
    from these two columns alone. No aggregation buffer holds text (which would
    force sort-based aggregation). ``count_name`` counts the distinct
    ``order_col`` values of the key.
    """
    versions = df.repartition(key, order_col).distinct()
    latest = df.select(key, order_col).distinct().groupBy(F.col(key).alias("_latest_key")).agg(
        F.max(order_col).alias("_latest_at"), F.count(F.lit(1)).alias(count_name))
    joined = versions.join(latest, (F.col(key) == F.col("_latest_key"))
                           & (F.col(order_col) == F.col("_latest_at")))
    return joined.select(*df.columns, count_name)
