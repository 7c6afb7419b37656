"""Data-quality checks that run before a snapshot is published."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (agg.unpivot([], columns, "column_name", "null_rows")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("null_rows").cast("long").alias("null_rows")))


def value_groups(df: DataFrame, key: str) -> DataFrame:
    """The different values of an integer column as ``_bits``, 64 neighbouring values in a row.

    Keys lie close together, so far fewer groups than rows are kept in memory and shuffled.
    """
    value = F.col(key).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)).cast("int"))
    return df.groupBy(F.shiftright(value, 6).alias("_group")).agg(F.bit_or(bit).alias("_bits"))


def distinct_count(df: DataFrame, key: str) -> int:
    """How many different values an integer column holds, NULL aside."""
    return value_groups(df, key).agg(F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0))).first()[0]


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by more than one row, with how many of those rows differ.

    ``distinct_rows`` = 1 means the repeats are exact copies. Rows are dealt by all
    their columns, so that a key with many different rows is spread over tasks, and
    into as many parts as keep the rows that a task holds at once few.
    """
    parts = math.ceil(df.count() / ROWS_PER_PART) or 1
    rows = (df.repartition(parts, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .select(key, "_copies").repartition(parts, key))
    return (rows.groupBy(key)
            .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .where("row_count > 1")
            .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                    "row_count", "distinct_rows"))


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, ``orphan_rows``: non-NULL child keys that have no parent row."""
    keys = parent.select(F.col(pk).alias("_parent_key")).distinct()
    orphans = (child.select(F.col(fk).alias("_child_key")).where(F.col("_child_key").isNotNull())
               .join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti"))
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
