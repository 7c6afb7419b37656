"""Dimension loads: map source columns, reject invalid rows, assign keys.

Every builder returns ``(dimension, rejects)``. A source row is rejected when
a NOT NULL warehouse column would be NULL or a text is longer than the column
allows; rejects carry ``(source_table, source_id, reason)`` so loaded plus
rejected rows account for every source id. Text is copied exactly: no
trimming, case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import calendar_columns, first_listed_id, full_name, text_id
from starmart.operators.keys import assign_keys
from starmart.schema import (
    DIM_CUSTOMER, DIM_DATE, DIM_EMPLOYEE, DIM_PRODUCT, DIM_SHIPPER, DIM_SUPPLIER, TableSpec,
)

REASONS = "_reasons"


def reason_list(spec: TableSpec, extra: list[Column] | None = None) -> Column:
    """Array of rejection reasons of a mapped row; empty when the row loads."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.not_null]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}"))
               for c, n in spec.max_length.items()]
    checks += extra or []
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def split_rejects(mapped: DataFrame, source_table: str, source_id: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Split a frame with a reasons column into loadable rows and reject rows."""
    loaded = mapped.where(F.size(REASONS) == 0).drop(REASONS)
    rejects = (mapped.where(F.size(REASONS) > 0)
               .select(F.lit(source_table).alias("source_table"),
                       F.col(source_id).cast("long").alias("source_id"),
                       F.explode(REASONS).alias("reason")))
    return loaded, rejects


def _audit(load_ts: Column) -> list[Column]:
    return [load_ts.alias("created_at"), load_ts.alias("updated_at")]


def map_supplier(suppliers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Supplier extract rows renamed to dimension columns (no key, no audit);
    ``keep`` names extra columns to carry along unchanged."""
    id_col = "supplier_id" if "supplier_id" in suppliers.columns else "id"
    return suppliers.select(
        *keep,
        F.col(id_col).alias("supplier_id"),
        F.col("company").alias("company_name"),
        full_name("first_name", "last_name").alias("contact_name"),
        F.col("job_title").alias("contact_title"),
        F.col("country_region").alias("country"),
        F.col("state_province").alias("region"),
        "city",
        F.col("business_phone").alias("phone"),
        F.col("fax_number").alias("fax"),
        F.col("web_page").alias("home_page"),
    )


def checked_suppliers(suppliers: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    mapped = map_supplier(suppliers, keep)
    return mapped.withColumn(REASONS, reason_list(DIM_SUPPLIER))


def dim_supplier(suppliers: DataFrame, load_ts: Column) -> tuple[DataFrame, DataFrame]:
    loaded, rejects = split_rejects(checked_suppliers(suppliers), "suppliers", "supplier_id")
    dim = assign_keys(loaded, "supplier_id", "supplier_key", probe=suppliers.select(
        F.col("id").alias("supplier_id")))
    return dim.select(*[c for c in DIM_SUPPLIER.columns if c not in ("created_at", "updated_at")],
                      *_audit(load_ts)), rejects


def map_product(products: DataFrame, dim_sup: DataFrame) -> DataFrame:
    """Product rows renamed, with the first listed supplier resolved to its key.

    The first id is compared as text with the plain decimal form of loaded
    supplier ids, so the lookup is an equi-join on a string, not a list search.
    """
    id_col = "product_id" if "product_id" in products.columns else "id"
    suppliers = dim_sup.select(text_id("supplier_id").alias("_first_supplier"), "supplier_key")
    mapped = products.select(
        F.col(id_col).alias("product_id"),
        "product_name",
        F.lit(None).cast("long").alias("category_id"),
        F.col("category").alias("category_name"),
        F.lit(None).cast("string").alias("category_description"),
        "quantity_per_unit",
        F.col("list_price").alias("unit_price"),
        F.lit(None).cast("int").alias("units_in_stock"),
        F.lit(None).cast("int").alias("units_on_order"),
        "reorder_level",
        "discontinued",
        first_listed_id("supplier_ids").alias("_first_supplier"),
    )
    return mapped.join(suppliers, "_first_supplier", "left").drop("_first_supplier")


def checked_products(products: DataFrame, dim_sup: DataFrame) -> DataFrame:
    no_supplier = F.when(F.col("supplier_key").isNull(), F.lit("no_supplier"))
    return map_product(products, dim_sup).withColumn(REASONS, reason_list(DIM_PRODUCT, [no_supplier]))


def dim_product(products: DataFrame, dim_sup: DataFrame, load_ts: Column
                ) -> tuple[DataFrame, DataFrame]:
    loaded, rejects = split_rejects(checked_products(products, dim_sup), "products", "product_id")
    dim = assign_keys(loaded, "product_id", "product_key",
                      probe=products.select(F.col("id").alias("product_id")))
    return dim.select(*[c for c in DIM_PRODUCT.columns if c not in ("created_at", "updated_at")],
                      *_audit(load_ts)), rejects


def map_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("id").alias("_id"),
        text_id("id").alias("customer_id"),
        F.col("company").alias("company_name"),
        full_name("first_name", "last_name").alias("contact_name"),
        F.col("job_title").alias("contact_title"),
        F.col("country_region").alias("country"),
        F.col("state_province").alias("region"),
        "city",
        F.col("zip_postal_code").alias("postal_code"),
        F.col("business_phone").alias("phone"),
        F.col("fax_number").alias("fax"),
    )


def dim_customer(customers: DataFrame, load_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Customer dimension; exact repeated extract rows count once."""
    unique = customers.dropDuplicates(["id"])
    mapped = map_customer(unique).withColumn(REASONS, reason_list(DIM_CUSTOMER))
    loaded, rejects = split_rejects(mapped, "customers", "_id")
    dim = assign_keys(loaded, "_id", "customer_key", probe=customers.select(
        F.col("id").alias("_id")))
    return dim.select(*[c for c in DIM_CUSTOMER.columns if c not in ("created_at", "updated_at")],
                      *_audit(load_ts)), rejects


def map_employee(employees: DataFrame) -> DataFrame:
    return employees.select(
        F.col("id").alias("employee_id"),
        full_name("first_name", "last_name").alias("full_name"),
        F.col("job_title").alias("title"),
        F.lit(None).cast("string").alias("title_of_courtesy"),
        F.lit(None).cast("date").alias("hire_date"),
        "city",
        F.col("country_region").alias("country"),
        F.lit(None).cast("long").alias("reports_to_id"),
    )


def dim_employee(employees: DataFrame, load_ts: Column) -> tuple[DataFrame, DataFrame]:
    mapped = map_employee(employees).withColumn(REASONS, reason_list(DIM_EMPLOYEE))
    loaded, rejects = split_rejects(mapped, "employees", "employee_id")
    dim = assign_keys(loaded, "employee_id", "employee_key")
    return dim.select(*[c for c in DIM_EMPLOYEE.columns if c not in ("created_at", "updated_at")],
                      *_audit(load_ts)), rejects


def map_shipper(shippers: DataFrame) -> DataFrame:
    return shippers.select(F.col("id").alias("shipper_id"),
                           F.col("company").alias("company_name"),
                           F.col("business_phone").alias("phone"))


def dim_shipper(shippers: DataFrame, load_ts: Column) -> tuple[DataFrame, DataFrame]:
    mapped = map_shipper(shippers).withColumn(REASONS, reason_list(DIM_SHIPPER))
    loaded, rejects = split_rejects(mapped, "shippers", "shipper_id")
    dim = assign_keys(loaded, "shipper_id", "shipper_key")
    return dim.select(*[c for c in DIM_SHIPPER.columns if c not in ("created_at", "updated_at")],
                      *_audit(load_ts)), rejects


def calendar_bounds(orders: DataFrame) -> DataFrame:
    """One row: the first order date and the last ship date (date parts)."""
    return orders.agg(F.min(F.to_date("order_date")).alias("lo"),
                      F.max(F.to_date("shipped_date")).alias("hi"))


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per day from the first order date to the last ship date.

    A missing or earlier last ship date gives a single day; no dated order
    gives no rows. The series is generated from one aggregate row, so the
    only data-sized work is that aggregate.
    """
    days = calendar_bounds(orders).select(
        F.explode(F.sequence("lo", F.greatest("lo", "hi"))).alias("d"))
    return days.select(*calendar_columns(F.col("d"))).select(*DIM_DATE.columns)
