"""Approximate reports against brute-force exact answers on the same star."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans import approx as A
from starmart.plans import reports as R
from starmart.plans.refresh import published
from tests.conftest import data_dir


def _star(spark):
    return published(spark, data_dir("sf0.01")).star(spark)


def test_distinct_customers_within_bounds(spark):
    star = _star(spark)
    est = {r["supplier_key"]: r["approx_customers"]
           for r in A.approx_distinct_customers(star).collect()}
    exact = {r["supplier_key"]: r["n"] for r in star.fact_order_lines.groupBy("supplier_key")
             .agg(F.count_distinct("customer_key").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.10 * n
        if n <= 100:
            assert est[k] == n


def test_quantiles_rank_error(spark):
    star = _star(spark)
    got = {r["year"]: r for r in A.order_value_quantiles(star).collect()}
    orders = R.fact_orders(star).select(R._year().alias("year"), "net").collect()
    by_year: dict[int, list] = {}
    for r in orders:
        by_year.setdefault(r["year"], []).append(r["net"])
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        assert got[year]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[year][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_heavy_hitters_match_exact_units(spark):
    star = _star(spark)
    exact = {r["product_key"]: r["u"] for r in star.fact_order_lines.groupBy("product_key")
             .agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = {r["product_key"]: r["est_units"]
           for r in A.heavy_hitter_products(star).collect()}
    for k, u in exact.items():
        if u >= 0.01 * total:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.005 * total
        assert abs(est - exact[k]) <= 0.001 * total
