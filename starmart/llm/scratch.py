"""Working tables that outlive the executors which wrote them."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.star_store import work_root


class Scratch:
    """A new folder in the shared work folder."""

    def __init__(self, frame: DataFrame, name: str):
        self.spark = frame.sparkSession
        self.folder = f"{work_root(self.spark)}/{name}-{uuid.uuid4().hex}"
        self.tables = 0

    def keep(self, frame: DataFrame, compression: str = "snappy") -> DataFrame:
        """``frame`` computed once into a table and read back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        frame.write.option("compression", compression).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files behind tables that are already stored.

    Spark deletes them once the driver's JVM finds that nothing refers to them any
    more, which can take until its memory is full. Python's own references go first.
    """
    gc.collect()
    spark._jvm.System.gc()
