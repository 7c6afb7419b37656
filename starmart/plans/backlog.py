"""Open-order backlog from the current order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.plans.maintenance import line_amounts_of
from starmart.plans.orders import current_orders
from starmart.plans.refresh import published
from starmart.sources.tables import read_source

AGE_BUCKETS = [(7, "0-7"), (30, "8-30"), (90, "31-90")]
OVER_90 = ">90"


def backlog_by_age(orders: DataFrame, amounts: DataFrame, order_details: DataFrame,
                   as_of: str) -> DataFrame:
    """Unshipped orders by age bucket, with their lines and open net value.

    Lines are aggregated per order before they meet the open orders, so the
    join is order-to-order.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.to_date("order_date"))
    bucket = F.when(age <= AGE_BUCKETS[0][0], AGE_BUCKETS[0][1])
    for limit, name in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, name)
    bucket = bucket.otherwise(OVER_90)
    open_orders = (orders.where(F.col("shipped_date").isNull() & F.col("order_date").isNotNull())
                   .select(F.col("id").alias("order_id"), bucket.alias("bucket"),
                           F.to_date("order_date").alias("order_day")))
    per_order = (order_details.dropDuplicates(["line_id"]).select("line_id", "order_id")
                 .join(amounts, "line_id")
                 .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"),
                                          F.sum("net_amount").alias("_net")))
    return (open_orders.join(per_order, "order_id", "left")
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("open_orders"),
                 F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
                 F.coalesce(F.sum("_net"), F.lit(0)).cast("decimal(22,2)").alias("open_value"),
                 F.min("order_day").alias("oldest_order_date")))


def open_order_backlog(spark: SparkSession, source_dir: str, as_of: str = "2025-01-01"
                       ) -> DataFrame:
    """Backlog of unshipped current orders by age on ``as_of``."""
    details = read_source(spark, source_dir, "order_details")
    return backlog_by_age(current_orders(read_source(spark, source_dir, "order_headers")),
                          line_amounts_of(details), details, as_of)


def open_orders_per_day(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders open at the end of every calendar day, with those opened and shipped.

    Each order adds +1 on its order day and −1 on its ship day (when it ships
    later), the deltas are summed per day, and a running sum over the calendar
    gives the open count: the running window covers one row per day, never
    one row per order. The calendar starts on the first order day, so no
    delta falls before its first row.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("od"), F.to_date("shipped_date").alias("sd"))
    events = dated.select(F.explode(F.array(
        F.struct(F.col("od").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("shipped"),
                 F.when(F.col("sd").isNull() | (F.col("sd") > F.col("od")), 1).otherwise(0)
                 .alias("delta")),
        F.struct(F.col("sd").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("shipped"),
                 F.when(F.col("sd") > F.col("od"), -1).otherwise(0).alias("delta")),
    )).alias("e")).select("e.*").where(F.col("day").isNotNull())
    per_day = events.groupBy("day").agg(F.sum("opened").alias("opened"),
                                        F.sum("shipped").alias("shipped"),
                                        F.sum("delta").alias("delta"))
    days = calendar.select(F.col("full_date").alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(per_day, "day", "left")
    return filled.select(
        F.col("day").alias("full_date"),
        F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("open_orders"),
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("shipped", F.lit(0)).cast("long").alias("shipped"))


def daily_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at the end of each calendar day."""
    snap = published(spark, source_dir)
    return open_orders_per_day(snap.table(spark, "current_orders"),
                               snap.table(spark, "dim_date"))
