"""The star as a set of DataFrames, and load stamps."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def load_stamp(spark: SparkSession, load_ts: str | datetime | None = None) -> str:
    """``load_ts`` as text, by default the time now in the session time zone.

    A load of several steps takes its stamp once, so that all its rows carry the same.
    """
    return str(load_ts) if load_ts else spark.range(1).select(
        F.current_timestamp().cast("string")).first()[0]


def ts_column(value: str | datetime | Column | None) -> Column:
    """A load stamp as a timestamp column, read in the session time zone; by default
    the time at which the query starts."""
    if isinstance(value, Column):
        return value
    if value is None:
        return F.current_timestamp()
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(value))


@dataclass
class Star:
    """The six dimensions and the fact, as DataFrames."""

    dim_supplier: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_employee: DataFrame
    dim_shipper: DataFrame
    dim_date: DataFrame
    fact_order_lines: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}
