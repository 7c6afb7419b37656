"""Dense surrogate keys at scale.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
changes with the partitioning. Instead rows are cut into key-range buckets
whose bounds come from approximate quantiles of the ordering column. Each
bucket is counted, the counts are turned into running offsets (a table with
one row per bucket, so it is small and its broadcast is bounded by the bucket
count), and rows are numbered inside their bucket. Offset plus position equals
the global position, so the keys are dense, increasing and independent of
how the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 250_000


def _bucket_bounds(probe: DataFrame, col: str) -> list[float]:
    rows = probe.count()
    buckets = max(2, math.ceil(rows / ROWS_PER_BUCKET))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = probe.select(F.col(col).cast("double").alias(col)).approxQuantile(
        col, probs, 1.0 / (4 * buckets))
    return sorted(set(b for b in bounds if b is not None and not math.isnan(b))) or [0.0]


def assign_keys(df: DataFrame, order_by: str | list[str], key: str, start: int = 1,
                probe: DataFrame | None = None) -> DataFrame:
    """Add ``key`` = start, start+1, ... in ascending ``order_by`` (NULLs first).

    The ``order_by`` columns must be unique together. Buckets are cut on the
    first, numeric, column, which must not be NULL. ``probe`` is an optional
    cheaper frame with that column (for example the raw extract) used only to
    choose bucket bounds; any bounds give the same keys.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    lead = order[0]
    bounds = _bucket_bounds(probe if probe is not None else df, lead)
    splits = [-math.inf] + bounds + [math.inf]
    keyed = df.withColumn("_sk_value", F.col(lead).cast("double"))
    keyed = Bucketizer(splits=splits, inputCol="_sk_value", outputCol="_sk_bucket",
                       handleInvalid="keep").transform(keyed).drop("_sk_value")
    counts = keyed.groupBy("_sk_bucket").agg(F.count(F.lit(1)).alias("_sk_n"))
    offsets = counts.select(
        "_sk_bucket",
        F.coalesce(F.sum("_sk_n").over(
            Window.orderBy("_sk_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_sk_offset"))
    within = Window.partitionBy("_sk_bucket").orderBy(*order)
    return (keyed.join(F.broadcast(offsets), "_sk_bucket")
            .withColumn(key, (F.col("_sk_offset") + F.row_number().over(within)
                              + (start - 1)).cast("long"))
            .drop("_sk_bucket", "_sk_offset"))
