"""Declared schemas of the source extracts and of the star tables.

Source schemas are applied on read so a drifting file fails loudly instead of
silently changing types. Warehouse specs carry the rules the loads enforce:
which columns may not be NULL, the longest text each column accepts, and which
columns a type-1 merge overwrites.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampNTZType()
DEC10_2 = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def _strings(*names: str) -> list[tuple[str, T.DataType]]:
    return [(n, T.StringType()) for n in names]


# ---------------------------------------------------------------- sources

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "suppliers": _struct(
        ("id", T.LongType()),
        *_strings("company", "first_name", "last_name", "job_title", "country_region",
                  "state_province", "city", "business_phone", "fax_number", "web_page"),
    ),
    "products": _struct(
        ("id", T.LongType()),
        *_strings("product_name", "category", "quantity_per_unit"),
        ("list_price", DEC10_2),
        ("reorder_level", T.IntegerType()),
        ("discontinued", T.IntegerType()),
        ("supplier_ids", T.StringType()),
    ),
    "customers": _struct(
        ("id", T.LongType()),
        *_strings("company", "first_name", "last_name", "job_title", "country_region",
                  "state_province", "city", "zip_postal_code", "business_phone", "fax_number"),
    ),
    "employees": _struct(
        ("id", T.LongType()),
        *_strings("first_name", "last_name", "job_title", "city", "country_region"),
    ),
    "shippers": _struct(
        ("id", T.LongType()),
        *_strings("company", "business_phone"),
    ),
    "order_headers": _struct(
        ("id", T.LongType()),
        ("customer_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("shipper_id", T.LongType()),
        ("order_date", TS),
        ("required_date", TS),
        ("shipped_date", TS),
        ("shipping_fee", DEC10_2),
        ("payment_type", T.StringType()),
        ("status", T.StringType()),
        ("entered_at", TS),
    ),
    "order_details": _struct(
        ("line_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", DEC10_2),
        ("discount", T.DoubleType()),
        ("status", T.StringType()),
    ),
    "stock_counts": _struct(
        ("product_id", T.LongType()),
        ("counted_at", TS),
        ("units_in_stock", T.IntegerType()),
        ("units_on_order", T.IntegerType()),
    ),
    "product_changes": _struct(
        ("product_id", T.LongType()),
        ("changed_at", TS),
        *_strings("product_name", "category", "quantity_per_unit"),
        ("list_price", DEC10_2),
        ("reorder_level", T.IntegerType()),
        ("discontinued", T.IntegerType()),
        ("supplier_ids", T.StringType()),
    ),
    "supplier_changes": _struct(
        ("supplier_id", T.LongType()),
        ("changed_at", TS),
        *_strings("company", "first_name", "last_name", "job_title", "country_region",
                  "state_province", "city", "business_phone", "fax_number", "web_page"),
    ),
}

# What a row takes in a column that its whole extract lacks; other columns take NULL.
SOURCE_DEFAULTS = {"products": {"discontinued": 0}, "order_details": {"discount": 0.0}}

# The tables one full star load reads.
LOAD_SOURCES = ("suppliers", "products", "customers", "employees", "shippers",
                "order_headers", "order_details")

# Natural key of each source extract; its first column.
SOURCE_KEYS = {
    "suppliers": "id", "products": "id", "customers": "id", "employees": "id",
    "shippers": "id", "order_headers": "id", "order_details": "line_id",
    "stock_counts": "product_id", "product_changes": "product_id",
    "supplier_changes": "supplier_id",
}

# ---------------------------------------------------------------- warehouse

AUDIT = [("created_at", T.TimestampType()), ("updated_at", T.TimestampType())]


@dataclass(frozen=True)
class TableSpec:
    """A star table: its schema and the rules a load enforces on it."""

    name: str
    schema: T.StructType
    key: str                      # surrogate (or date) key, the first column
    natural_key: str | None       # business key merges match on
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    update_cols: tuple[str, ...] = ()   # columns a type-1 merge overwrites

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DIM_SUPPLIER = TableSpec(
    "dim_supplier",
    _struct(("supplier_key", T.LongType()), ("supplier_id", T.LongType()),
            *_strings("company_name", "contact_name", "contact_title", "country", "region",
                      "city", "phone", "fax", "home_page"), *AUDIT),
    key="supplier_key", natural_key="supplier_id",
    not_null=("supplier_id", "company_name"),
    max_length={"company_name": 100, "contact_name": 100, "contact_title": 50, "country": 50,
                "region": 50, "city": 50, "phone": 30, "fax": 30, "home_page": 255},
    update_cols=("company_name", "contact_name", "contact_title", "country"),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    _struct(("product_key", T.LongType()), ("product_id", T.LongType()),
            ("product_name", T.StringType()), ("category_id", T.LongType()),
            ("category_name", T.StringType()), ("category_description", T.StringType()),
            ("quantity_per_unit", T.StringType()), ("unit_price", DEC10_2),
            ("units_in_stock", T.IntegerType()), ("units_on_order", T.IntegerType()),
            ("reorder_level", T.IntegerType()), ("discontinued", T.IntegerType()),
            ("supplier_key", T.LongType()), *AUDIT),
    key="product_key", natural_key="product_id",
    not_null=("product_id", "product_name"),
    max_length={"product_name": 100, "category_name": 50, "quantity_per_unit": 50},
    update_cols=("unit_price", "discontinued"),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    _struct(("customer_key", T.LongType()), ("customer_id", T.StringType()),
            *_strings("company_name", "contact_name", "contact_title", "country", "region",
                      "city", "postal_code", "phone", "fax"), *AUDIT),
    key="customer_key", natural_key="customer_id",
    not_null=("customer_id", "company_name"),
    max_length={"company_name": 100, "contact_name": 100, "contact_title": 50, "country": 50,
                "region": 50, "city": 50, "postal_code": 20, "phone": 30, "fax": 30},
    update_cols=("company_name", "contact_name"),
)

DIM_EMPLOYEE = TableSpec(
    "dim_employee",
    _struct(("employee_key", T.LongType()), ("employee_id", T.LongType()),
            ("full_name", T.StringType()), ("title", T.StringType()),
            ("title_of_courtesy", T.StringType()), ("hire_date", T.DateType()),
            ("city", T.StringType()), ("country", T.StringType()),
            ("reports_to_id", T.LongType()), *AUDIT),
    key="employee_key", natural_key="employee_id",
    not_null=("employee_id", "full_name"),
    max_length={"full_name": 100, "title": 50, "city": 50, "country": 50},
    update_cols=("full_name", "title"),
)

DIM_SHIPPER = TableSpec(
    "dim_shipper",
    _struct(("shipper_key", T.LongType()), ("shipper_id", T.LongType()),
            ("company_name", T.StringType()), ("phone", T.StringType()), *AUDIT),
    key="shipper_key", natural_key="shipper_id",
    not_null=("shipper_id", "company_name"),
    max_length={"company_name": 50, "phone": 30},
    update_cols=("company_name",),
)

DIM_DATE = TableSpec(
    "dim_date",
    _struct(("date_key", T.IntegerType()), ("full_date", T.DateType()),
            ("year", T.IntegerType()), ("quarter", T.IntegerType()),
            ("month_num", T.IntegerType()), ("month_name", T.StringType()),
            ("week_of_year", T.IntegerType()), ("day_of_week", T.IntegerType()),
            ("day_name", T.StringType()), ("is_weekend", T.IntegerType()),
            ("fiscal_year", T.IntegerType()), ("fiscal_quarter", T.IntegerType())),
    key="date_key", natural_key="date_key",
    not_null=("date_key", "full_date", "year", "quarter", "month_num", "month_name",
              "week_of_year", "day_of_week", "day_name"),
)

FACT_ORDER_LINES = TableSpec(
    "fact_order_lines",
    _struct(("order_line_key", T.LongType()), ("order_id", T.LongType()),
            ("product_key", T.LongType()), ("customer_key", T.LongType()),
            ("employee_key", T.LongType()), ("supplier_key", T.LongType()),
            ("shipper_key", T.LongType()), ("order_date_key", T.IntegerType()),
            ("required_date_key", T.IntegerType()), ("shipped_date_key", T.IntegerType()),
            ("order_id_dd", T.LongType()), ("unit_price", DEC10_2),
            ("quantity", T.ShortType()), ("discount", T.DecimalType(5, 4)),
            ("gross_amount", T.DecimalType(12, 2)), ("net_amount", T.DecimalType(12, 2)),
            ("freight", DEC10_2)),
    key="order_line_key", natural_key=None,
    not_null=("order_line_key", "order_id", "product_key", "customer_key", "employee_key",
              "supplier_key", "order_date_key", "order_id_dd", "unit_price", "quantity",
              "discount"),
)

DIMENSIONS = (DIM_SUPPLIER, DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, DIM_SHIPPER, DIM_DATE)
STAR_TABLES = DIMENSIONS + (FACT_ORDER_LINES,)
STAR_SPECS = {t.name: t for t in STAR_TABLES}

# Foreign-key edges of the star: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("dim_product", "supplier_key", "dim_supplier", "supplier_key"),
    ("fact_order_lines", "product_key", "dim_product", "product_key"),
    ("fact_order_lines", "customer_key", "dim_customer", "customer_key"),
    ("fact_order_lines", "employee_key", "dim_employee", "employee_key"),
    ("fact_order_lines", "supplier_key", "dim_supplier", "supplier_key"),
    ("fact_order_lines", "shipper_key", "dim_shipper", "shipper_key"),
    ("fact_order_lines", "order_date_key", "dim_date", "date_key"),
    ("fact_order_lines", "required_date_key", "dim_date", "date_key"),
    ("fact_order_lines", "shipped_date_key", "dim_date", "date_key"),
)

# Edges whose orphans are reported but do not block publishing a snapshot.
REPORT_ONLY_EDGES = {("fact_order_lines", "required_date_key"),
                     ("fact_order_lines", "shipped_date_key")}

REJECTS_SCHEMA = _struct(("source_table", T.StringType()), ("source_id", T.LongType()),
                         ("reason", T.StringType()))
