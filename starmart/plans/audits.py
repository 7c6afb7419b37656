"""Audits of orders, stock and master data: what is bought together, entered twice or missing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import date_of_key, pct
from starmart.plans.fact import unique_lines
from starmart.plans.orders import current_orders
from starmart.plans.refresh import published
from starmart.plans.star import Star
from starmart.sources.tables import read_source

PAIRS_HELD = 1_000_000


def _money(c: Column) -> Column:
    return c.cast("decimal(22,2)")


# ------------------------------------------------------------ bought together

def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Orders that hold both products of a pair, summed over a bounded number of pairs.

    Rows come sorted by order and product. The products at one distance from each other in this
    order are paired at a time, for all orders of a batch together.
    """
    parts: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0

    def sums() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate([np.stack(p, axis=1) for p in parts]), axis=0, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(n)], names=["a", "b", "n"])

    rest = np.empty((2, 0), np.int64)  # the batch's last order may go on in the next one
    for batch in (*batches, None):
        if batch is None:
            order, product = rest
        else:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            (order, product), rest = rows[:, :last], rows[:, last:]
        apart = 1
        while (same := order[apart:] == order[:-apart]).any():
            parts.append((product[:-apart][same], product[apart:][same]))
            held += len(parts[-1][0])
            apart += 1
            if held > PAIRS_HELD:
                yield sums()
                parts, held = [], 0
    if parts:
        yield sums()


def product_pairs(star: Star, min_pair_orders: int = 20) -> DataFrame:
    """Pairs of products bought in at least ``min_pair_orders`` orders, with confidence and lift.

    A product in fewer orders can't be part of such a pair and is left out first. Pairs are
    counted inside the tasks, so that only sums of them are shuffled.
    """
    bought = star.fact_order_lines.select("order_id", "product_key").distinct()
    orders = bought.groupBy("product_key").agg(F.count("*").alias("orders"))
    frequent = orders.where(F.col("orders") >= min_pair_orders)
    pairs = (bought.join(frequent, "product_key", "left_semi").select("order_id", "product_key")
             .repartition("order_id").sortWithinPartitions("order_id", "product_key")
             .mapInArrow(_pair_counts, "a long, b long, n long")
             .groupBy("a", "b").agg(F.sum("n").alias("pair_orders")).where(F.col("pair_orders") >= min_pair_orders))
    total = star.fact_order_lines.select("order_id").distinct().count()
    both, a, b = (F.col(c).cast("double") for c in ("pair_orders", "orders_a", "orders_b"))
    return (pairs.join(frequent.toDF("a", "orders_a"), "a").join(frequent.toDF("b", "orders_b"), "b")
            .select(F.col("a").alias("product_key_a"), F.col("b").alias("product_key_b"), "pair_orders", "orders_a",
                    "orders_b", (both / a).alias("confidence_a_b"), (both / b).alias("confidence_b_a"),
                    (both * total / (a * b)).alias("lift")))


def product_pair_affinity(spark: SparkSession, source_dir: str, min_pair_orders: int = 20) -> DataFrame:
    """Products that customers buy in the same orders."""
    return product_pairs(published(spark, source_dir).star(spark), min_pair_orders)


# ------------------------------------------------------------ entered twice

LINE = ["product_key", "quantity", "unit_price", "discount"]


def repeated_orders(star: Star, max_days: int = 3) -> DataFrame:
    """Orders whose customer ordered exactly the same lines at most ``max_days`` days before.

    Orders meet by a fingerprint that the sequence of their lines doesn't change. The order
    before in time is then compared line by line.
    """
    # Dealt by order once, lines need no further shuffle to be counted and summed up.
    lines = star.fact_order_lines.select("order_id", "customer_key", "order_date_key", *LINE, "net_amount").repartition(
        "order_id").groupBy("order_id", "customer_key", "order_date_key", *LINE).agg(
        F.count("*").alias("times"), F.sum("net_amount").alias("net"))
    prints = [F.sum(F.xxhash64(F.lit(seed), *LINE, "times").cast("decimal(38,0)")).alias(f"print_{seed}") for seed in (1, 2)]
    orders = lines.groupBy("order_id", "customer_key", "order_date_key").agg(
        F.sum("times").alias("line_count"), F.count("*").alias("kinds"), _money(F.sum("net")).alias("net_total"), *prints)
    alike = Window.partitionBy("customer_key", "print_1", "print_2", "kinds").orderBy("order_date_key", "order_id")
    days = F.datediff(date_of_key("order_date_key"), date_of_key("earlier_date_key"))
    found = (orders.withColumn("earlier_order_id", F.lag("order_id").over(alike))
             .withColumn("earlier_date_key", F.lag("order_date_key").over(alike))
             .withColumn("days_apart", days).where(F.col("days_apart") <= max_days))
    pairs = found.select("order_id", "earlier_order_id")
    own = lines.select("order_id", *LINE, "times").join(pairs, "order_id")
    earlier = lines.select(F.col("order_id").alias("earlier_order_id"), *LINE, "times")
    shared = (own.join(earlier, ["earlier_order_id", *LINE, "times"]).groupBy("order_id")
              .agg(F.count("*").alias("shared")))
    return (found.join(shared, "order_id").where(F.col("shared") == F.col("kinds"))
            .select("order_id", "customer_key", date_of_key("order_date_key").alias("order_date"), "earlier_order_id",
                    "days_apart", "line_count", "net_total"))


def suspected_duplicate_orders(spark: SparkSession, source_dir: str, max_days: int = 3) -> DataFrame:
    """Orders that were probably entered twice."""
    return repeated_orders(published(spark, source_dir).star(spark), max_days)


# ------------------------------------------------------------ stock

def reconciled_stock(stock_counts: DataFrame, order_headers: DataFrame, order_details: DataFrame) -> DataFrame:
    """Units that came in or went missing between each stock count of a product and the one before.

    Shipments are summed up along time, by product and month with what earlier months
    shipped added. So a product with many shipments is spread over its months.
    """
    counts = (stock_counts.where("units_in_stock is not null").dropDuplicates(["product_id", "counted_at"])
              .select("product_id", "counted_at", "units_in_stock"))
    shipped = (unique_lines(order_details).select("order_id", "product_id", "quantity")
               .join(current_orders(order_headers).where("shipped_date is not null")
                     .select(F.col("id").alias("order_id"), "shipped_date"), "order_id")
               .groupBy("product_id", F.col("shipped_date").alias("at")).agg(F.sum("quantity").alias("units")))
    # At one moment shipments come before the count, which includes them.
    events = (shipped.select("product_id", "at", "units", F.lit(None).cast("int").alias("stock"), F.lit(0).alias("is_count"))
              .unionByName(counts.select("product_id", F.col("counted_at").alias("at"), F.lit(0).cast("long").alias("units"),
                                         F.col("units_in_stock").alias("stock"), F.lit(1).alias("is_count")))
              .withColumn("month", F.trunc("at", "month")))
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (events.groupBy("product_id", "month").agg(F.sum("units").alias("units"))
              .select("product_id", "month", F.coalesce(F.sum("units").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("product_id", "month").orderBy("at", "is_count").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = (events.withColumn("so_far", F.sum("units").over(within)).where("is_count = 1")
               .join(months, ["product_id", "month"]).withColumn("so_far", F.col("so_far") + F.col("earlier")))
    by_time = Window.partitionBy("product_id").orderBy("at")
    units = (F.col("so_far") - F.lag("so_far").over(by_time)).alias("units_shipped")
    steps = running.select("product_id", F.col("at").alias("counted_at"), F.lag("at").over(by_time).alias("previous_counted_at"),
                           F.lag("stock").over(by_time).alias("stock_before"), F.col("stock").alias("stock_after"), units)
    return steps.where("previous_counted_at is not null").withColumn(
        "net_received", F.col("stock_after").cast("long") - F.col("stock_before") + F.col("units_shipped"))


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock counts reconciled with shipments."""
    return reconciled_stock(*[read_source(spark, source_dir, n) for n in ("stock_counts", "order_headers", "order_details")])


# ------------------------------------------------------------ one company, several spellings

@F.pandas_udf(StringType())
def match_name(names: pd.Series) -> pd.Series:
    """Letters and digits of a name without accents and case; NULL if there is none."""
    def plain(name: str | None) -> str | None:
        kept = [c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c)[0] in "LN"]
        return "".join(kept) or None

    return names.map(plain)


def same_companies(star: Star) -> DataFrame:
    """Suppliers, and customers, that share a company name once spelling is put aside, with their sales."""
    def groups(party: str, dim: DataFrame) -> DataFrame:
        key = f"{party}_key"
        names = dim.select("company_name").distinct().withColumn("name", match_name("company_name")).where("name is not null")
        sales = star.fact_order_lines.groupBy(key).agg(F.sum("net_amount").alias("net"))
        rows = (dim.select(key, F.col(f"{party}_id").cast("long").alias("party_id"), "company_name")
                .join(names, "company_name").join(sales, key, "left")
                .withColumn("net_sales", _money(F.coalesce("net", F.lit(0)))))
        found = rows.groupBy("name").agg(
            F.min("party_id").alias("group_id"), F.count("*").alias("group_size"),
            _money(F.sum("net_sales")).alias("group_net_sales")).where("group_size > 1")
        return rows.join(found, "name").select(F.lit(party).alias("party"), "party_id", "company_name", "group_id",
                                               "group_size", "net_sales", "group_net_sales")

    return groups("supplier", star.dim_supplier).unionByName(groups("customer", star.dim_customer))


def duplicate_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies recorded more than once under different spellings."""
    return same_companies(published(spark, source_dir).star(spark))


# ------------------------------------------------------------ late entries

def completeness(star: Star, order_headers: DataFrame) -> DataFrame:
    """Share of each order month's sales that was known some months later.

    An order is known from the month of its first entry on, with its present values.
    """
    entered = order_headers.groupBy(F.col("id").alias("order_id")).agg(F.trunc(F.min("entered_at"), "month").alias("entry_month"))
    month = F.trunc(date_of_key("order_date_key"), "month")
    orders = star.fact_order_lines.groupBy("order_id", month.alias("order_month")).agg(F.sum("net_amount").alias("net"))
    late = (12 * (F.year("entry_month") - F.year("order_month")) + F.month("entry_month") - F.month("order_month")).cast("int")
    found = (orders.join(entered, "order_id").groupBy("order_month", late.alias("months_late"))
             .agg(F.count("*").alias("orders"), _money(F.sum("net")).alias("net_sales")))
    of_month = Window.partitionBy("order_month")
    so_far = F.sum("net_sales").over(of_month.orderBy("months_late").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return found.select("order_month", "months_late", "orders", "net_sales", _money(so_far).alias("known_net_sales"),
                        pct(so_far, F.sum("net_sales").over(of_month)).alias("known_pct"))


def sales_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete a month's reported sales are after some months."""
    return completeness(published(spark, source_dir).star(spark), read_source(spark, source_dir, "order_headers"))
