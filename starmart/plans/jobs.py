"""Runnable jobs: each takes a Spark session and the folder of source extracts.

These are the entry points a scheduler or the command line calls. Report jobs
read the published star of the extracts (refreshing it first when the
extracts have no published snapshot yet) and run one report on it; Catalyst
prunes every stored column the report does not need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.latest import latest_rows
from starmart.plans import dimensions as D
from starmart.plans import reports as R
from starmart.plans.orders import current_orders
from starmart.plans.refresh import published, refresh, row_counts
from starmart.plans.star import Star, ts_column
from starmart.sources import star_store as store
from starmart.sources.tables import read_source


def report_star(spark: SparkSession, source_dir: str) -> Star:
    """The published star of these extracts, refreshed first when there is none.

    Reports read the stored snapshot, so a session running many reports pays
    for the star build once.
    """
    return published(spark, source_dir).star(spark)


def star_refresh(spark: SparkSession, source_dir: str, load_ts: str | None = None,
                 warehouse: str | None = None) -> DataFrame:
    """Full refresh into a new published snapshot; rows per star table."""
    return row_counts(spark, refresh(spark, source_dir, load_ts, warehouse))


def _stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return published(spark, source_dir).table(spark, table)


def _load(spark: SparkSession, name: str,
          built: tuple[DataFrame, DataFrame | None]) -> DataFrame:
    """Stage one dimension, and its rejected rows beside it, in a new folder."""
    folder = f"{store.default_warehouse(spark)}/loads/{uuid.uuid4().hex}"
    loaded, rejects = built
    path = store.stage(loaded, folder, name, sort_within=store.SORT_WITHIN.get(name))
    if rejects is not None:
        store.stage(rejects, folder, "rejects")
    return store.read_staged(spark, path, name)


def load_dim_supplier(spark: SparkSession, source_dir: str,
                        load_ts: str | None = None) -> DataFrame:
    """Build and stage the supplier dimension from the suppliers extract alone."""
    return _load(spark, "dim_supplier", D.dim_supplier(
        read_source(spark, source_dir, "suppliers"), ts_column(load_ts)))


def load_dim_product(spark: SparkSession, source_dir: str,
                       load_ts: str | None = None) -> DataFrame:
    """Build and stage the product dimension from the products extract and suppliers alone."""
    stamp = ts_column(load_ts)
    suppliers, _ = D.dim_supplier(read_source(spark, source_dir, "suppliers"), stamp)
    return _load(spark, "dim_product", D.dim_product(
        read_source(spark, source_dir, "products"), suppliers, stamp))


def load_dim_customer(spark: SparkSession, source_dir: str,
                        load_ts: str | None = None) -> DataFrame:
    """Build and stage the customer dimension from the customers extract alone."""
    return _load(spark, "dim_customer", D.dim_customer(
        read_source(spark, source_dir, "customers"), ts_column(load_ts)))


def load_dim_employee(spark: SparkSession, source_dir: str,
                        load_ts: str | None = None) -> DataFrame:
    """Build and stage the employee dimension from the employees extract alone."""
    return _load(spark, "dim_employee", D.dim_employee(
        read_source(spark, source_dir, "employees"), ts_column(load_ts)))


def load_dim_shipper(spark: SparkSession, source_dir: str,
                       load_ts: str | None = None) -> DataFrame:
    """Build and stage the shipper dimension from the shippers extract alone."""
    return _load(spark, "dim_shipper", D.dim_shipper(
        read_source(spark, source_dir, "shippers"), ts_column(load_ts)))


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and stage the calendar from the order headers alone."""
    orders = current_orders(read_source(spark, source_dir, "order_headers"))
    return _load(spark, "dim_date", (D.dim_date(orders), None))


def load_fact_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact as the refresh stores it."""
    return _stored(spark, source_dir, "fact_order_lines")


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source row the load left out, with each reason."""
    return _stored(spark, source_dir, "rejects").distinct()


def latest_stock(stock_counts: DataFrame) -> DataFrame:
    """The most recent stock count per product (rows sharing product and time are copies)."""
    return latest_rows(stock_counts.select("product_id", "counted_at", "units_in_stock",
                                           "units_on_order"),
                       "product_id", "counted_at", "counts")


# ------------------------------------------------------------ source-level jobs

def order_header_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order: its latest version, with a version count."""
    return current_orders(read_source(spark, source_dir, "order_headers"))


def latest_stock_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock count per product, the input of reorder-risk reporting."""
    return latest_stock(read_source(spark, source_dir, "stock_counts"))


# ------------------------------------------------------------ reports on the star

def supplier_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net spend per supplier with share and running share of total spend."""
    return R.supplier_spend(report_star(spark, source_dir))


def category_qoq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter-over-quarter category spend and units."""
    return R.category_qoq(report_star(spark, source_dir))


def supplier_ship_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment per supplier."""
    return R.supplier_ship_days(report_star(spark, source_dir))


def product_reorder_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active products with reorder level and order volume."""
    return R.product_reorder_review(report_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The top products by net revenue."""
    return R.top_products(report_star(spark, source_dir), n)


def customer_segments(spark: SparkSession, source_dir: str, min_spend: float = 10000,
                      min_orders: int = 10) -> DataFrame:
    """Customers labelled by spend and order frequency."""
    return R.customer_segments(report_star(spark, source_dir), min_spend, min_orders)


def employee_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per rep and year with year-over-year growth."""
    return R.employee_yoy(report_star(spark, source_dir))


def late_shipment_rate(spark: SparkSession, source_dir: str, sla_days: int = 7) -> DataFrame:
    """Late-shipment rate per supplier."""
    return R.late_shipment_rate(report_star(spark, source_dir), sla_days)


def reorder_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active products at or below their reorder level by latest stock count."""
    stock = latest_stock(read_source(spark, source_dir, "stock_counts"))
    return R.reorder_risk(report_star(spark, source_dir), stock)


def discount_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue given away in discounts per product."""
    return R.discount_leakage(report_star(spark, source_dir))


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, shipping and leakage per supplier in one row."""
    return R.supplier_scorecard(report_star(spark, source_dir))


def pareto_suppliers(spark: SparkSession, source_dir: str, share: float = 80.0) -> DataFrame:
    """Fewest top suppliers making up ``share`` percent of spend."""
    return R.pareto_suppliers(report_star(spark, source_dir), share)


def category_supplier_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier concentration index per category."""
    return R.category_supplier_hhi(report_star(spark, source_dir))


def monthly_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales series."""
    return R.monthly_net_sales(report_star(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per fact order."""
    return R.order_totals(report_star(spark, source_dir))


def shipper_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, freight and punctuality per carrier."""
    return R.shipper_performance(report_star(spark, source_dir))


def customer_country_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per customer country."""
    return R.customer_country_spend(report_star(spark, source_dir))


def supplier_country_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net spend per supplier country and year."""
    return R.supplier_country_spend(report_star(spark, source_dir))


def employee_rank_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reps ranked within each year."""
    return R.employee_rank_by_year(report_star(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly customer cohorts and their retention."""
    return R.customer_cohort_retention(report_star(spark, source_dir))


def customer_order_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive order dates per customer."""
    return R.customer_order_intervals(report_star(spark, source_dir))


def price_variance_vs_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Charged prices against list prices per product."""
    return R.price_variance_vs_list(report_star(spark, source_dir))


def discount_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per discount level."""
    return R.discount_band_distribution(report_star(spark, source_dir))


def rolling_12m_supplier_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month spend per supplier and month."""
    return R.rolling_12m_supplier_spend(report_star(spark, source_dir))


def employee_ytd_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date sales per rep and month."""
    return R.employee_ytd_sales(report_star(spark, source_dir))


def spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend rolled up from category and quarter to the grand total."""
    return R.spend_rollup(report_star(spark, source_dir))


def category_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year category spend."""
    return R.category_yoy(report_star(spark, source_dir))


def order_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per year in value bands."""
    return R.order_size_distribution(report_star(spark, source_dir))


def weekday_weekend_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by day of week."""
    return R.weekday_weekend_sales(report_star(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend quintile scores per customer."""
    return R.customer_rfm_scores(report_star(spark, source_dir))


def landed_cost_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue plus allocated freight per product."""
    return R.landed_cost_by_product(report_star(spark, source_dir))


def stock_below_reorder_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each product's counted stock was at or below its reorder level."""
    products = read_source(spark, source_dir, "products").where(
        F.col("reorder_level").isNotNull()).select(F.col("id").alias("product_id"),
                                                    "reorder_level")
    counts = (read_source(spark, source_dir, "stock_counts")
              .dropDuplicates(["product_id", "counted_at"])
              .where(F.col("units_in_stock").isNotNull())
              .select("product_id", "counted_at", "units_in_stock"))
    return R.stock_below_reorder(products, counts)
