"""Source extracts, read with their declared schemas.

Each extract is a Parquet table ``<location>/<name>.parquet``. Reading with an
explicit schema skips inference and keeps the scan prunable: later projections
and filters reach the Parquet reader as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import SOURCE_DEFAULTS, SOURCE_SCHEMAS


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One source extract with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(location, name))


def with_omitted_columns(extract: DataFrame, name: str) -> DataFrame:
    """An extract with all its declared columns; one that it lacks holds the declared default.

    A NULL in a column that the extract does have stays NULL.
    """
    defaults = SOURCE_DEFAULTS.get(name, {})
    return extract.select(*[
        (F.col(f.name) if f.name in extract.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in SOURCE_SCHEMAS[name].fields])


@dataclass
class Sources:
    """The raw extracts a star load reads, as lazy DataFrames."""

    suppliers: DataFrame
    products: DataFrame
    customers: DataFrame
    employees: DataFrame
    shippers: DataFrame
    order_headers: DataFrame
    order_details: DataFrame

    def replace(self, **frames: DataFrame) -> "Sources":
        values = {k: getattr(self, k) for k in self.__dataclass_fields__}
        values.update(frames)
        return Sources(**values)


def read_sources(spark: SparkSession, location: str) -> Sources:
    """All seven load extracts from one folder."""
    return Sources(**{name: read_source(spark, location, name)
                      for name in Sources.__dataclass_fields__})
