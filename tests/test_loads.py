"""Loads, keys and publishing on small hand-written extracts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import keys
from starmart.operators.checks import distinct_count, value_groups
from starmart.operators.latest import latest_rows
from starmart.operators.lookup import small_lookup
from starmart.plans import approx, fact, jobs, refresh
from starmart.plans.star import Star, load_stamp
from starmart.schema import SOURCE_SCHEMAS, STAR_SPECS
from starmart.sources import star_store as store


def test_keys_are_dense_over_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_BUCKET", 7)
    rows = spark.range(100).select((F.col("id") * F.col("id")).alias("n")).repartition(5)
    got = keys.assign_keys(rows, "n", "k", start=3).orderBy("n").collect()
    assert [(r.n, r.k) for r in got] == [(i * i, i + 3) for i in range(100)]
    assert keys.assign_keys(rows.limit(0), "n", "k").count() == 0


def test_shipper_load_reads_shippers_alone(spark, tmp_path):
    shippers = [(7, "North", "1"), (3, "South", None), (5, None, "2")]
    spark.createDataFrame(shippers, SOURCE_SCHEMAS["shippers"]).write.parquet(
        str(tmp_path / "shippers.parquet"))
    got = jobs.load_dim_shipper(spark, str(tmp_path), "2024-05-06 07:08:09").orderBy("shipper_key").collect()
    assert [(r.shipper_key, r.shipper_id, r.company_name) for r in got] == [(1, 3, "South"), (2, 7, "North")]
    assert str(got[0].created_at) == str(got[0].updated_at) == "2024-05-06 07:08:09"


def test_default_stamp_is_the_time_of_the_first_start(spark, tmp_path):
    spark.createDataFrame([(7, "North", "1")], SOURCE_SCHEMAS["shippers"]).write.parquet(
        str(tmp_path / "shippers.parquet"))
    before = load_stamp(spark)
    stored = str(jobs.load_dim_shipper(spark, str(tmp_path)).first().created_at)
    assert before <= stored <= load_stamp(spark)
    warehouse = str(tmp_path / "warehouse")
    assert store.first_start(spark, warehouse, f"{warehouse}/runs/a", "early") == "early"
    assert store.first_start(spark, warehouse, f"{warehouse}/runs/a", "late") == "early"
    assert store.first_start(spark, warehouse, f"{warehouse}/runs/b", "late") == "late"


def small_fact(spark, rows, schema):
    """A star of which only the fact, products and suppliers are looked at."""
    products = spark.createDataFrame([(k, f"p{k}") for k in range(60)], "product_key long, product_name string")
    suppliers = spark.createDataFrame([(k, f"s{k}") for k in range(60)], "supplier_key long, company_name string")
    return Star(suppliers, products, None, None, None, None, spark.createDataFrame(rows, schema))


def test_heavy_hitters_with_returns(spark):
    rows = [(1, 100), (1, -60), (2, 5000), (2, -5000), (3, 59), (4, 1), (5, -30)]
    star = small_fact(spark, rows, "product_key long, quantity int")
    got = {r.product_key: r.est_units for r in approx.heavy_hitter_products(star, share=0.1).collect()}
    assert got == {1: 40, 3: 59}


def test_up_to_a_hundred_customers_are_counted_exactly(spark):
    rows = [(s, c * 7919 + s) for s in range(50) for c in range(100 - s)] * 2
    star = small_fact(spark, rows, "supplier_key long, customer_key long")
    got = {r.supplier_key: (r.approx_customers, r.lines) for r in approx.approx_distinct_customers(star).collect()}
    assert got == {s: (100 - s, 200 - 2 * s) for s in range(50)}


def test_reports_stay_on_the_last_snapshot_when_extracts_are_refused(spark, tmp_path, monkeypatch):
    warehouse = str(tmp_path / "warehouse")
    store.publish(spark, warehouse, "other", {"dim_date": "y"}, extra={"source": "elsewhere"})
    store.publish(spark, warehouse, "old", {"dim_date": "x"}, extra={"source": "here", "extracts": "old"})

    def refused(*args, **kwargs):
        raise refresh.PublishRefused("made up for the test")

    monkeypatch.setattr(refresh, "refresh", refused)
    monkeypatch.setattr(refresh, "extracts_id", lambda *args: "new")
    assert refresh.published(spark, "here", warehouse=warehouse).paths == {"dim_date": "x"}
    with pytest.raises(refresh.PublishRefused):
        refresh.published(spark, "nowhere", warehouse=warehouse)


def test_amounts_that_do_not_fit_are_rejected(spark):
    day, price = datetime(2024, 1, 1), Decimal("99999999.99")
    orders = spark.createDataFrame(
        [(1, 1, 1, None, day, None, None, None)], "id long, customer_id long, employee_id long, shipper_id long, "
        "order_date timestamp_ntz, required_date timestamp_ntz, shipped_date timestamp_ntz, shipping_fee decimal(10,2)")
    lines = [(1, 100, price, 0.0), (2, 101, price, 0.0), (3, -101, price, 0.5), (4, 100, price, -0.5), (5, 40000, price, 0.0),
             (6, 1, Decimal(1), 12.0), (7, 101, price, None), (8, 1, None, 0.0)]
    details = spark.createDataFrame([(i, 1, 1, q, p, d) for i, q, p, d in lines], "line_id long, order_id long, product_id long, "
                                    "quantity int, unit_price decimal(10,2), discount double")
    dims = [spark.createDataFrame([row], schema) for row, schema in (
        ((1, 1, 1), "product_id long, product_key long, supplier_key long"), (("1", 1), "customer_id string, customer_key long"),
        ((1, 1), "employee_id long, employee_key long"), ((1, 1), "shipper_id long, shipper_key long"),
        ((date(2024, 1, 1),), "full_date date"))]
    loaded, rejects = fact.fact_order_lines(fact.checked_lines(details, orders, *dims), details.select("line_id"))
    assert [(r.line_id, r.gross_amount) for r in loaded.collect()] == [(1, Decimal("9999999999.00"))]
    assert sorted((r.source_id, r.reason) for r in rejects.collect()) == [
        (2, "out_of_range:amount"), (3, "out_of_range:amount"), (4, "out_of_range:amount"), (5, "out_of_range:quantity"),
        (6, "out_of_range:discount"), (7, "null:discount"), (8, "null:unit_price")]


def shuffles_of(df, column, capsys) -> int:
    """How many shuffles of the plan carry ``column``."""
    capsys.readouterr()
    df.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    return sum(") Exchange" in s and f"{column}#" in s.partition("Input")[2].partition("\n")[0] for s in steps)


def test_lines_are_shuffled_for_their_order_and_product_only(spark, capsys):
    day, shown = datetime(2024, 1, 1), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    orders = spark.createDataFrame([(1, 1, 1, None, day, None, None, None), (2, 7, 1, None, day, None, None, None)],
        "id long, customer_id long, employee_id long, shipper_id long, order_date timestamp_ntz, "
        "required_date timestamp_ntz, shipped_date timestamp_ntz, shipping_fee decimal(10,2)")
    lines = [(1, 1, 1, 3, Decimal(2), 0.0), (1, 1, 1, 3, Decimal(2), 0.0), (2, 2, 1, 3, Decimal(2), 0.0), (3, 9, 1, 3, Decimal(2), 0.0)]
    details = spark.createDataFrame(lines, "line_id long, order_id long, product_id long, quantity int, "
                                    "unit_price decimal(10,2), discount double")
    dims = [spark.createDataFrame([row], schema) for row, schema in (
        ((1, 1, 1), "product_id long, product_key long, supplier_key long"), (("1", 1), "customer_id string, customer_key long"),
        ((1, 1), "employee_id long, employee_key long"), ((1, 1), "shipper_id long, shipper_key long"),
        ((date(2024, 1, 1),), "full_date date"))]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = fact.checked_lines(details, orders, *dims)
        assert shuffles_of(checked, "line_id", capsys) == 2
        # Once looked up, a customer's id is left behind.
        assert shuffles_of(checked, "customer_id", capsys) == 1
        assert sorted((r.line_id, r._reasons) for r in checked.collect()) == [
            (1, []), (2, ["unknown_customer"]), (3, ["unknown_order"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", shown)


def test_orphans_are_counted_per_foreign_key(spark, tmp_path):
    def stored(name: str, rows: list[dict]) -> str:
        schema = STAR_SPECS[name].schema
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    keys_of = ["product_key", "customer_key", "employee_key", "supplier_key", "shipper_key"]
    line = dict.fromkeys([*keys_of, "order_date_key"], 1)
    rows = {n: [{STAR_SPECS[n].key: 1, "supplier_key": 1}] for n in refresh.STAR_NAMES if n != "fact_order_lines"}
    rows["fact_order_lines"] = [line | {"order_line_key": i} | changed for i, changed in enumerate(
        [{}, {"product_key": 2}, {"product_key": 2}, {"customer_key": 3}, {"shipper_key": None}, {"shipped_date_key": 5}])]
    found = refresh.publish_violations(spark, {n: stored(n, r) for n, r in rows.items()})
    assert sorted(v for v in found if v[0] == "foreign_key") == [
        ("foreign_key", "fact_order_lines", "customer_key", 1), ("foreign_key", "fact_order_lines", "product_key", 2)]


def test_keys_that_lie_close_are_counted_in_few_groups(spark):
    some = spark.createDataFrame([(k,) for k in (-65, -64, -1, 0, 0, 63, 64, 64, 2**40, None)], "k long")
    assert distinct_count(some, "k") == 7
    assert distinct_count(some.limit(0), "k") == 0
    assert distinct_count(spark.range(6400), "id") == 6400
    assert value_groups(spark.range(6400), "id").count() == 100


def test_lookups_are_broadcast_up_to_a_number_of_rows(spark, capsys):
    table, shown = spark.range(5).toDF("k"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def broadcasts(rows) -> bool:
        capsys.readouterr()
        spark.range(9).join(small_lookup(table, rows), F.col("id") == F.col("k"), "left").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        assert broadcasts(5) and not broadcasts(4)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert not broadcasts(5)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", shown)


def test_whole_rows_are_shuffled_once_to_find_the_latest(spark, capsys):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, None)], "id long, at long, note string")
    latest = latest_rows(rows, "id", "at", "versions")
    assert shuffles_of(latest, "note", capsys) == 1
    assert sorted(map(tuple, latest.collect())) == [(1, 2, "b", 2), (2, 1, None, 1)]
