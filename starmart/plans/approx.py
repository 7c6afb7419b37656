"""Approximate reports with stated error bounds, for very large facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans.refresh import published
from starmart.plans.star import Star

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 1000
COUNTED_UP_TO = 150  # estimates; true counts up to 100 never exceed it


def approx_distinct_customers(star: Star) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per supplier (1% relative
    standard deviation); suppliers with few customers are counted exactly, and
    so are lines."""
    fact = star.fact_order_lines
    rough = fact.groupBy("supplier_key").agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("long").alias("rough"),
        F.count(F.lit(1)).alias("lines"))
    few = rough.where(F.col("rough") <= COUNTED_UP_TO).select("supplier_key")
    exact = (fact.join(few, "supplier_key", "left_semi").groupBy("supplier_key")
             .agg(F.count_distinct("customer_key").alias("exact")))
    agg = rough.join(exact, "supplier_key", "left").withColumn(
        "approx_customers", F.coalesce("exact", "rough"))
    return agg.join(star.dim_supplier.select("supplier_key",
                                             F.col("company_name").alias("supplier")),
                    "supplier_key").select("supplier_key", "supplier", "approx_customers",
                                           "lines")


def order_value_quantiles(star: Star) -> DataFrame:
    """Median, 90th and 99th percentile of order net per year; the rank error
    is at most 1/accuracy of the orders."""
    orders = R.fact_orders(star).select(R._year().alias("year"), "net")
    return orders.groupBy("year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("net", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q")
    ).select("year", "orders", *[F.col("_q")[i].cast("decimal(22,2)").alias(n)
                                 for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_hitter_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products that make up at least ``share`` of all units ordered.

    Units are summed exactly: partial sums per task leave one row per product to
    shuffle, so an estimate would save nothing.
    """
    units = star.fact_order_lines.groupBy("product_key").agg(
        F.sum(F.col("quantity").cast("long")).alias("est_units"))
    total = units.agg(F.sum("est_units").alias("total"))
    return (units.join(total, F.col("est_units") >= F.col("total") * share)
            .where("est_units > 0")
            .join(star.dim_product.select("product_key", "product_name"), "product_key")
            .select("product_key", "product_name", "est_units"))


def approx_distinct_customers_per_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per supplier."""
    return approx_distinct_customers(published(spark, source_dir).star(spark))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-value quantiles per year."""
    return order_value_quantiles(published(spark, source_dir).star(spark))


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy-hitter products by units ordered."""
    return heavy_hitter_products(published(spark, source_dir).star(spark))
