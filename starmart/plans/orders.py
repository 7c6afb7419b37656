"""Current state of each order from the versioned order-header extract."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.latest import latest_rows

ORDER_COLUMNS = ["id", "customer_id", "employee_id", "shipper_id", "order_date",
                 "required_date", "shipped_date", "shipping_fee", "payment_type", "status",
                 "entered_at"]


def current_orders(order_headers: DataFrame) -> DataFrame:
    """One row per order id: its latest version by ``entered_at``, plus ``versions``.

    Exact repeats collapse first, so ``versions`` counts distinct entry times.
    """
    latest = latest_rows(order_headers.select(*ORDER_COLUMNS), "id", "entered_at", "versions")
    return latest.select(*ORDER_COLUMNS, "versions")
