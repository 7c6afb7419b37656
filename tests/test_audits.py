"""Audits against their reference SQL, and on small hand-written rows."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from starmart.operators import checks
from starmart.plans import audit_sql, audits
from starmart.plans.star import Star
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "pairs": (audits.product_pair_affinity, audit_sql.PRODUCT_PAIR_AFFINITY_SQL),
    "repeated orders": (audits.suspected_duplicate_orders, audit_sql.SUSPECTED_DUPLICATE_ORDERS_SQL),
    "stock": (audits.stock_reconciliation, audit_sql.STOCK_RECONCILIATION_SQL),
    "completeness": (audits.sales_completeness, audit_sql.SALES_COMPLETENESS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    got, want = job(spark, data_dir(folder)), duck(data_dir(folder)).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall())


def star(spark, lines, suppliers=(), customers=()):
    fact = spark.createDataFrame(lines, "order_id long, customer_key long, supplier_key long, order_date_key int, product_key long, "
                                 "quantity int, unit_price decimal(10,2), discount decimal(5,4), net_amount decimal(12,2)")
    return Star(spark.createDataFrame(suppliers, "supplier_key long, supplier_id long, company_name string"), None,
                spark.createDataFrame(customers, "customer_key long, customer_id string, company_name string"), None, None, None, fact)


def line(order, day, product, quantity=1, customer=1):
    return (order, customer, 1, 20240100 + day, product, quantity, None, None, None)


def test_repeated_lines_tell_orders_apart(spark):
    lines = [line(1, 1, 7), line(1, 1, 7), line(1, 1, 8), line(2, 2, 8), line(2, 2, 7), line(2, 2, 7),
             line(3, 3, 7), line(3, 3, 8), line(3, 3, 8),  # other repeats
             line(4, 4, 7), line(4, 4, 8), line(4, 4, 7), line(5, 2, 7, customer=2), line(6, 9, 7), line(6, 9, 7), line(6, 9, 8)]
    lines = [(*r[:6], Decimal(1), Decimal(0), Decimal(1)) for r in lines]
    got = audits.repeated_orders(star(spark, lines)).collect()
    assert {(r.order_id, r.earlier_order_id, r.days_apart, r.line_count) for r in got} == {(2, 1, 1, 3), (4, 2, 2, 3)}


def test_lines_are_dealt_by_order_once(spark, capsys):
    lines = [(*line(1, 1, 7)[:6], Decimal(1), Decimal(0), Decimal(1))]
    audits.repeated_orders(star(spark, lines)).explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(order_id#\d+L, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(order_id#\d+L, customer_key", plan)


def test_copies_and_conflicts_of_a_key_are_told_apart_in_parts(spark, monkeypatch):
    monkeypatch.setattr(checks, "ROWS_PER_PART", 2)
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, None), (2, None), (3, "c"), (4, None)], "id long, note string")
    found = checks.duplicate_keys(rows, "notes", "id")
    assert sorted(tuple(r) for r in found.collect()) == [("notes", 1, 2, 1), ("notes", 2, 3, 2)]


def test_pairs_of_a_large_order_count(spark):
    lines = [line(o, 1, p) for o in range(20) for p in range(150)] + [line(50, 1, 3), line(50, 1, 4), line(50, 1, 4)]
    got = audits.product_pairs(star(spark, lines)).collect()
    assert len(got) == 150 * 149 // 2
    assert {(r.product_key_a, r.product_key_b): r.pair_orders for r in got}[3, 4] == 21


def test_spellings_of_one_company(spark):
    suppliers = [(1, 5, "Café du Nord"), (2, 3, "CAFE DU-NORD."), (3, 9, "Søn"), (4, 10, "Son"), (5, 11, "!!"), (6, 12, "?")]
    customers = [(1, "8", "cafe du nord")]
    got = audits.same_companies(star(spark, [], suppliers, customers)).collect()
    assert {(r.party, r.party_id, r.group_id, r.group_size) for r in got} == {("supplier", 5, 3, 2), ("supplier", 3, 3, 2)}
