"""Stock and purchasing decisions, version keys and standard labels, against SQL, brute force and stated answers."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmart.plans import planning
from starmart.plans.refresh import PublishRefused, published
from starmart.plans.star import Star


def small_star(spark, products, suppliers, lines=()):
    return Star(
        dim_supplier=spark.createDataFrame(suppliers, "supplier_key long, supplier_id long, company_name string, country string"),
        dim_product=spark.createDataFrame(products, "product_key long, product_id long, product_name string, category_name string, "
                                          "discontinued int, reorder_level int, supplier_key long, units_in_stock int, units_on_order int"),
        dim_customer=spark.createDataFrame([(1, "Perú"), (2, None)], "customer_key long, country string"),
        dim_employee=None, dim_shipper=None,
        dim_date=spark.createDataFrame([(date(2024, 3, 1),), (date(2024, 3, 31),)], "full_date date"),
        fact_order_lines=spark.createDataFrame(lines, "product_key long, order_date_key int, quantity int, net_amount decimal(12,2)"))


def test_listed_suppliers_are_told_from_other_items(spark):
    star = small_star(spark, [(k, k + 10, "p", None, int(k == 4), 0, 1, None, None) for k in (1, 2, 3, 4)],
                      [(1, 5, "A", None), (2, 6, "A", None), (3, 7, "B", None)],
                      [(1, 20240301, 1, Decimal("2.50")), (1, 20240302, 1, Decimal("1.00")), (2, 20240302, 1, Decimal("9.00"))])
    listed = spark.createDataFrame(
        [(11, "; 005 ,5;x5;99;"), (12, "5,6"), (13, "06"), (14, "7"), (15, None)], "id long, supplier_ids string")
    got = planning.sole_suppliers(star, listed).collect()
    assert {tuple(r) for r in got} == {(5, "A", 2, 1, Decimal("3.50")), (6, "A", 2, 1, Decimal("0.00"))}


def test_proposed_units_are_rounded_up_once(spark):
    star = small_star(spark, [(1, 11, "a", None, 0, None, 1, None, None), (2, 12, "b", None, 0, 5, 1, None, None),
                              (3, 13, "c", None, 0, 5, 1, None, None)], [(1, 5, "A", None)],
                      [(1, 20240331, 4, None), (1, 20240321, 100, None), (2, 20240322, -1, None)])
    stock = spark.createDataFrame([(11, -1, None), (12, 1, 4), (13, None, 0)], "product_id long, units_in_stock int, units_on_order int")
    got = planning.proposed_orders(star, stock, demand_days=10, cover_days=3).collect()
    assert [tuple(r) for r in got] == [(11, "a", 5, "A", -1, 4, 3)]  # 4 * 3 / 10 is 2 units, and one is owed


def test_oldest_orders_are_served_first(spark):
    def order(key, day, hour, shipped=None):
        at = datetime(2024, 1, day, hour)
        return (key, 1, 1, 1, at, None, shipped, None, None, "New", at)

    headers = spark.createDataFrame(
        [order(1, 2, 9), order(2, 2, 8), order(3, 1, 20), order(4, 1, 1, datetime(2024, 1, 3))],
        "id long, customer_id long, employee_id long, shipper_id long, order_date timestamp_ntz, required_date timestamp_ntz, "
        "shipped_date timestamp_ntz, shipping_fee decimal(10,2), payment_type string, status string, entered_at timestamp_ntz")
    details = spark.createDataFrame(
        [(1, 1, 7, 5), (2, 2, 7, 5), (2, 2, 7, 5), (3, 3, 7, 4), (4, 4, 7, 90), (5, 3, 8, 1), (6, 1, 9, 0)],
        "line_id long, order_id long, product_id long, quantity int")
    stock = spark.createDataFrame([(7, 11), (8, -3)], "product_id long, units_in_stock int")
    got = planning.allocated_stock(headers, details, stock).drop("order_date").collect()
    assert {tuple(r) for r in got} == {(3, 2, 5, 4, 1, False), (2, 1, 5, 5, 1, True), (1, 1, 5, 2, 0, False)}
