"""Stock and purchasing decisions: what can ship, what to order, and who could not be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import date_key, text_id
from starmart.plans.fact import unique_lines
from starmart.plans.jobs import latest_stock
from starmart.plans.orders import current_orders
from starmart.plans.refresh import published
from starmart.plans.star import Star
from starmart.sources.tables import read_source

# A listed supplier id: decimal digits, with white space around them and leading zeros put aside.
LISTED_ID = r"(?U)^\s*0*([0-9]+)\s*$"


# ------------------------------------------------------------ supply risk

def sole_suppliers(star: Star, products: DataFrame) -> DataFrame:
    """Per supplier its active products, those that nobody else offers, and the sales of these.

    ``products`` lists all suppliers of a product; items that name no loaded supplier,
    and repeats, don't count.
    """
    items = F.split(F.replace("supplier_ids", F.lit(";"), F.lit(",")), ",")
    listed = products.select(F.col("id").alias("product_id"), F.explode(items).alias("item")).select(
        "product_id", F.regexp_extract("item", LISTED_ID, 1).alias("listed_id"))
    active = star.dim_product.where("discontinued = 0").select("product_id", "product_key")
    suppliers = star.dim_supplier.select("supplier_key", "supplier_id", F.col("company_name").alias("supplier"),
                                         text_id("supplier_id").alias("listed_id"))
    offers = (listed.join(active, "product_id").join(suppliers.select("listed_id", "supplier_key"), "listed_id")
              .select("product_key", "supplier_key").distinct())
    sales = star.fact_order_lines.groupBy("product_key").agg(F.sum("net_amount").alias("net"))
    is_sole = F.count("*").over(Window.partitionBy("product_key")) == 1
    found = (offers.withColumn("is_sole", is_sole).join(sales, "product_key", "left").groupBy("supplier_key")
             .agg(F.count("*").alias("products"), F.count_if("is_sole").alias("sole_products"),
                  F.sum(F.when(F.col("is_sole"), F.col("net"))).alias("net")))
    return found.join(suppliers, "supplier_key").select(
        "supplier_id", "supplier", "products", "sole_products",
        F.coalesce("net", F.lit(0)).cast("decimal(22,2)").alias("sole_net_sales"))


def supplier_outage_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active products that only one supplier offers, and the sales lost if that supplier failed."""
    return sole_suppliers(published(spark, source_dir).star(spark), read_source(spark, source_dir, "products"))


# ------------------------------------------------------------ purchasing

def proposed_orders(star: Star, stock: DataFrame, demand_days: int = 90, cover_days: int = 30) -> DataFrame:
    """Units of each active product that bring its stock up to the reorder level plus ``cover_days`` of demand.

    Demand is what was ordered in the calendar's last ``demand_days`` days. Units already on
    order count as stock. Products that were never counted, or whose last count is NULL, are left out.
    """
    last_day = star.dim_date.agg(F.max("full_date")).first()[0]
    # A constant, so that the scan of the fact skips all earlier files and row groups.
    first_key = date_key(F.date_sub(F.lit(last_day).cast("date"), demand_days - 1))
    recent = (star.fact_order_lines.where(F.col("order_date_key") >= first_key)
              .groupBy("product_key").agg(F.sum("quantity").alias("recent")))
    demand = F.col("recent_units") * cover_days
    covered = F.expr("demand + pmod(-demand, demand_days)") / F.col("demand_days")  # a whole number: rounded up
    needed = (F.coalesce("reorder_level", F.lit(0)).cast("long") + covered.cast("long")
              - F.col("units_in_stock") - F.coalesce("units_on_order", F.lit(0)))
    products = (star.dim_product.where("discontinued = 0").drop("units_in_stock", "units_on_order")
                .join(stock.where("units_in_stock is not null"), "product_id").join(recent, "product_key", "left")
                .withColumn("recent_units", F.coalesce("recent", F.lit(0)).cast("long"))
                .withColumns({"demand": demand, "demand_days": F.lit(demand_days).cast("long")})
                .withColumn("order_units", needed.cast("long")).where("order_units > 0"))
    suppliers = star.dim_supplier.select("supplier_key", "supplier_id", F.col("company_name").alias("supplier"))
    return products.join(suppliers, "supplier_key").select(
        "product_id", "product_name", "supplier_id", "supplier", "units_in_stock", "recent_units", "order_units")


def purchase_proposal(spark: SparkSession, source_dir: str, demand_days: int = 90, cover_days: int = 30) -> DataFrame:
    """How many units of each active product to order from its supplier now."""
    return proposed_orders(published(spark, source_dir).star(spark),
                           latest_stock(read_source(spark, source_dir, "stock_counts")), demand_days, cover_days)


# ------------------------------------------------------------ shipping

def allocated_stock(order_headers: DataFrame, order_details: DataFrame, stock: DataFrame) -> DataFrame:
    """Open orders with the units that the counted stock gives them, oldest orders first.

    What earlier lines take is summed up by product and day, with the days before added. So a
    product that most orders ask for is spread over its days.
    """
    waiting = current_orders(order_headers).where("shipped_date is null and order_date is not null").select(
        F.col("id").alias("order_id"), "order_date", F.to_date("order_date").alias("day"))
    lines = (unique_lines(order_details).where("quantity > 0").select("line_id", "order_id", "product_id", "quantity")
             .join(waiting, "order_id"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    on_stock = F.greatest(F.coalesce("units_in_stock", F.lit(0)), F.lit(0)).cast("long")
    days = (lines.groupBy("product_id", "day").agg(F.sum("quantity").alias("units"))
            .withColumn("taken", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
            .join(stock.select("product_id", "units_in_stock"), "product_id", "left")
            .select("product_id", "day", (on_stock - F.col("taken")).alias("left_over")))
    so_far = F.sum("quantity").over(Window.partitionBy("product_id", "day").orderBy("order_date", "order_id", "line_id")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    quantity = F.col("quantity").cast("long")
    given = F.greatest(F.lit(0), F.least(quantity, F.col("left_over") - F.col("so_far") + quantity))
    served = (lines.withColumn("so_far", so_far).join(days, ["product_id", "day"])
              .withColumn("given", given).withColumn("covered", F.col("given") == quantity))
    return served.groupBy("order_id", "order_date").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units_ordered"), F.sum("given").alias("units_allocated"),
        F.count_if("covered").alias("lines_covered"), F.every("covered").alias("can_ship"))


def allocate_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which open orders can be shipped from the stock as counted."""
    headers, details, counts = [read_source(spark, source_dir, n) for n in ("order_headers", "order_details", "stock_counts")]
    return allocated_stock(headers, details, latest_stock(counts))
