"""Streaming jobs over the order, line and stock extracts.

Order headers arrive as versions and lines may arrive before their order, so
no row is dropped for lateness: all batches merge into the stored state (the
current order rows with the entry times seen per order, and the distinct
lines), and the sink tables are derived from that state with the same plans
the batch load uses. The final sink content therefore equals a batch load of
the whole input, whatever the arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans.dimensions import split_rejects
from starmart.plans.dimensions import dim_date as calendar_of
from starmart.plans.fact import checked_lines, fact_rows
from starmart.plans.orders import ORDER_COLUMNS
from starmart.plans.refresh import published
from starmart.plans.star import Star
from starmart.schema import FACT_ORDER_LINES, SOURCE_SCHEMAS
from starmart.sources import star_store as store
from starmart.streaming.merge import latest_sink, run_merge_stream, stream_home, stream_source

STOCK_COLUMNS = ["product_id", "counted_at", "units_in_stock", "units_on_order"]
# What the fact needs of a line. Without text, lines are told apart by hashing, not by sorting.
LINE_COLUMNS = ["line_id", "order_id", "product_id", "quantity", "unit_price", "discount"]


def merge_latest(previous: DataFrame | None, batch: DataFrame, key: str, order_col: str,
                 columns: list[str]) -> DataFrame:
    """Keep the latest row per key, and every distinct ``order_col`` seen for it.

    State rows are (columns..., seen); the newest ``order_col`` wins whatever
    the arrival order, and repeats of a seen version change nothing.
    """
    incoming = batch.select(*columns, F.array(F.col(order_col)).alias("seen"))
    rows = incoming if previous is None else previous.select(*columns, "seen").unionByName(incoming)
    latest = rows.groupBy(F.col(key).alias("_k")).agg(
        F.max(order_col).alias("_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("_seen"))
    current = rows.select(*columns).repartition(key, order_col).distinct()
    # Never broadcast: a key's times are many more than the stored table's size suggests.
    return (current.join(latest.hint("merge"), (F.col(key) == F.col("_k")) & (F.col(order_col) == F.col("_at")))
            .select(*columns, F.col("_seen").alias("seen")))


def _home(spark: SparkSession, job: str, source_dir: str) -> str:
    return stream_home(spark, job, source_dir)


def stream_order_state_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order table kept up to date from the stream of header versions."""
    home = _home(spark, "order_state", source_dir)
    state = run_merge_stream(
        stream_source(spark, source_dir, "order_headers"), home,
        lambda prev, batch: merge_latest(prev, batch, "id", "entered_at", ORDER_COLUMNS))
    return state.select(*ORDER_COLUMNS, F.size("seen").cast("long").alias("versions"))


def stream_stock_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock count per product kept current from the stock-count stream."""
    home = _home(spark, "stock_latest", source_dir)
    state = run_merge_stream(
        stream_source(spark, source_dir, "stock_counts"), home,
        lambda prev, batch: merge_latest(prev, batch, "product_id", "counted_at",
                                         STOCK_COLUMNS))
    return state.select(*STOCK_COLUMNS, F.size("seen").cast("long").alias("counts"))


# ------------------------------------------------------------ order lines into the fact

def _tagged(df: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Headers and lines share one stream: a kind tag plus both column sets."""
    types = {f.name: f.dataType for t in ("order_details", "order_headers") for f in SOURCE_SCHEMAS[t].fields}
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(c) if c in columns else F.lit(None).cast(types[c])).alias(c) for c in ORDER_COLUMNS + LINE_COLUMNS])


def _merge_orders_and_lines(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """State of the fact streams: current order rows and distinct lines, one table."""
    is_order, is_line = F.col("kind") == "order", F.col("kind") == "line"
    orders = merge_latest(None if previous is None else previous.where(is_order), batch.where(is_order),
                          "id", "entered_at", ORDER_COLUMNS)
    lines = batch.where(is_line).select(*LINE_COLUMNS)
    if previous is not None:
        lines = previous.where(is_line).select(*LINE_COLUMNS).unionByName(lines)
    return orders.withColumn("kind", F.lit("order")).unionByName(
        lines.dropDuplicates(["line_id"]).withColumn("kind", F.lit("line")), allowMissingColumns=True)


def _lines_from_state(state: DataFrame, star: Star) -> DataFrame:
    """Every line of the state, checked against the orders that have arrived."""
    orders = state.where(F.col("kind") == "order").select(*ORDER_COLUMNS)
    lines = state.where(F.col("kind") == "line").select(*LINE_COLUMNS)
    calendar = calendar_of(orders)
    return checked_lines(lines, orders, star.dim_product, star.dim_customer,
                         star.dim_employee, star.dim_shipper, calendar)


def _fact_from_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    loaded, rejects = split_rejects(checked, "order_details", "line_id")
    fact = (fact_rows(loaded).withColumnRenamed("line_id", "order_line_key")
            .select(*FACT_ORDER_LINES.columns))
    return fact, rejects


def _run_fact_stream(spark: SparkSession, source_dir: str, job: str, derive_from_fact
                     ) -> DataFrame:
    star = published(spark, source_dir).star(spark)
    headers = _tagged(stream_source(spark, source_dir, "order_headers"), "order",
                      ORDER_COLUMNS)
    lines = _tagged(stream_source(spark, source_dir, "order_details"), "line", LINE_COLUMNS)
    home = _home(spark, job, source_dir)
    stored: list[str] = []

    def derive(state: DataFrame) -> dict[str, DataFrame]:
        # Both sinks need the checked lines, which are worked out once.
        stored.append(store.stage(_lines_from_state(state, star), f"{home}/checked", uuid.uuid4().hex))
        fact, rejects = _fact_from_lines(store.read_staged(spark, stored[0]))
        return {"result": derive_from_fact(fact, star), "rejects": rejects}

    run_merge_stream(headers.unionByName(lines), home, _merge_orders_and_lines, derive)
    for path in stored:
        store._Fs(spark, path).remove_made(path)
    return latest_sink(spark, home, "result")


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact kept current as order headers and lines stream in; the line key
    is the source line id, unique and stable across batches."""
    return _run_fact_stream(spark, source_dir, "fact_append", lambda fact, star: fact)


def stream_daily_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net sales by order date, kept current from the streams."""
    def daily(fact: DataFrame, star: Star) -> DataFrame:
        return fact.groupBy(R.date_of_key("order_date_key").alias("order_date")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
            F.sum("net_amount").cast("decimal(22,2)").alias("net_sales"))
    return _run_fact_stream(spark, source_dir, "daily_net_sales", daily)


def stream_supplier_spend_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running net spend, orders and lines per supplier from the streams."""
    def totals(fact: DataFrame, star: Star) -> DataFrame:
        return fact.groupBy("supplier_key").agg(
            F.sum("net_amount").cast("decimal(22,2)").alias("total_net_spend"),
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("line_item_count"))
    return _run_fact_stream(spark, source_dir, "supplier_spend_totals", totals)
