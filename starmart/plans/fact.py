"""The order-line fact load.

What an order refers to (customer, employee, shipper, day) is looked up once per
order. Lines are then shuffled once, by order, to collapse repeats and meet their
order, and look up their product. Only the columns that the fact or its rejects
need are carried along, dates without their time of day. Dimension joins are plain
equi-joins: adaptive execution broadcasts a dimension only once its measured size
is under the broadcast threshold and keeps a sort-merge join otherwise. The product
and customer lookups, two or three short columns, are broadcast up to a fixed number
of rows, since the other way shuffles all lines or orders once more.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, discount4, line_gross, line_net, text_id
from starmart.operators.keys import assign_keys
from starmart.operators.lookup import small_lookup
from starmart.plans.dimensions import REASONS, split_rejects
from starmart.schema import FACT_ORDER_LINES

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767
AMOUNT_MAX = Decimal("9999999999.99")  # the largest decimal(12,2)
DISCOUNT_END = 9.99995  # from here on a discount rounds to more than a decimal(5,4) holds


def unique_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with exact repeats collapsed (rows sharing line_id are copies)."""
    return order_details.dropDuplicates(["line_id"])


def checked_lines(order_details: DataFrame, orders: DataFrame, dim_product: DataFrame,
                  dim_customer: DataFrame, dim_employee: DataFrame, dim_shipper: DataFrame,
                  dim_date: DataFrame) -> DataFrame:
    """Every unique source line with its dimension keys and rejection reasons.

    Copies of a line share its order, so they meet where lines are dealt by order.
    """
    o = orders.select(
        F.col("id").alias("_oid"), "customer_id", "employee_id", "shipper_id",
        *[F.to_date(d).alias(d) for d in ("order_date", "required_date", "shipped_date")],
        "shipping_fee", F.lit(True).alias("_order_found"))

    customers = dim_customer.select(F.col("customer_id").alias("_cid"), "customer_key")
    o = o.join(small_lookup(customers), text_id("customer_id") == F.col("_cid"), "left").drop("_cid", "customer_id")

    employees = dim_employee.select(F.col("employee_id").alias("_eid"), "employee_key")
    o = o.join(employees, F.col("employee_id") == F.col("_eid"), "left").drop("_eid", "employee_id")

    shippers = dim_shipper.select(F.col("shipper_id").alias("_sid"), "shipper_key")
    o = o.join(shippers, F.col("shipper_id") == F.col("_sid"), "left").drop("_sid", "shipper_id")

    days = dim_date.select(F.col("full_date").alias("_day"), F.lit(True).alias("_in_calendar"))
    o = o.join(days, F.col("order_date") == F.col("_day"), "left").drop("_day")

    lines = (order_details.select("line_id", "order_id", "product_id", "quantity", "unit_price", "discount")
             .repartition("order_id").dropDuplicates(["order_id", "line_id"]))
    joined = lines.join(o, F.col("order_id") == F.col("_oid"), "left").drop("_oid")

    products = dim_product.select(F.col("product_id").alias("_pid"), "product_key",
                                  "supplier_key")
    joined = joined.join(small_lookup(products), F.col("product_id") == F.col("_pid"), "left").drop("_pid", "product_id")

    found = F.col("_order_found").isNotNull()
    fits = F.col("quantity").between(SMALLINT_MIN, SMALLINT_MAX)
    far_off = F.abs("discount") >= DISCOUNT_END
    gross, net = (line_gross("unit_price", "quantity"),
                  line_net("unit_price", "quantity", discount4("discount")))
    # Amounts are looked at only where their factors can be stored.
    amount = F.when(fits & ~far_off, F.greatest(F.abs(gross), F.abs(net)))
    reasons = F.filter(F.array(
        F.when(~found, F.lit("unknown_order")),
        F.when(found & F.col("_in_calendar").isNull(), F.lit("outside_calendar")),
        F.when(found & F.col("customer_key").isNull(), F.lit("unknown_customer")),
        F.when(found & F.col("employee_key").isNull(), F.lit("unknown_employee")),
        F.when(F.col("product_key").isNull(), F.lit("unknown_product")),
        F.when(F.col("unit_price").isNull(), F.lit("null:unit_price")),
        F.when(F.col("discount").isNull(), F.lit("null:discount")),
        F.when(~fits, F.lit("out_of_range:quantity")),
        F.when(far_off, F.lit("out_of_range:discount")),
        F.when(amount > F.lit(AMOUNT_MAX), F.lit("out_of_range:amount")),
    ), lambda r: r.isNotNull())
    # Nearly all lines load. Their exact amounts and a list of reasons are not worked out here:
    # plain comparisons, the last one on the safe side, find the few lines that may have one.
    about = F.abs(F.col("unit_price").cast("double") * F.col("quantity")) * (F.abs("discount") + 1)
    doubtful = (~found | F.col("_in_calendar").isNull() | F.col("customer_key").isNull()
                | F.col("employee_key").isNull() | F.col("product_key").isNull() | F.col("unit_price").isNull()
                | F.col("discount").isNull() | ~fits | far_off | (about > float(AMOUNT_MAX) * 0.9))
    reasons = F.when(doubtful, reasons).otherwise(F.array().cast("array<string>"))
    return joined.withColumn(REASONS, reasons).drop("_order_found", "_in_calendar")


def fact_rows(loaded: DataFrame, *keep: str) -> DataFrame:
    """Fact columns (without the line key) of lines that passed every check;
    ``keep`` names extra columns to carry along unchanged."""
    disc = discount4("discount")
    return loaded.select(
        *keep,
        "line_id",
        "order_id",
        "product_key",
        "customer_key",
        "employee_key",
        "supplier_key",
        "shipper_key",
        date_key("order_date").alias("order_date_key"),
        date_key("required_date").alias("required_date_key"),
        date_key("shipped_date").alias("shipped_date_key"),
        F.col("order_id").alias("order_id_dd"),
        "unit_price",
        F.col("quantity").try_cast("smallint").alias("quantity"),
        disc.alias("discount"),
        line_gross("unit_price", "quantity").cast("decimal(12,2)").alias("gross_amount"),
        line_net("unit_price", "quantity", disc).cast("decimal(12,2)").alias("net_amount"),
        F.col("shipping_fee").alias("freight"),
    )


def fact_order_lines(checked: DataFrame, line_id_probe: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Split checked lines into the fact (keyed 1..N by line_id) and rejects."""
    loaded, rejects = split_rejects(checked, "order_details", "line_id")
    # Derived columns come after the numbering, so that its shuffle does not carry them.
    fact = fact_rows(assign_keys(loaded, "line_id", "order_line_key", probe=line_id_probe), "order_line_key")
    # Stored for later incremental loads; readers take the declared columns alone.
    return fact.select("line_id", *FACT_ORDER_LINES.columns), rejects
