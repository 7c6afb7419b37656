"""Full refresh of the warehouse into a new, atomically published snapshot.

Steps, each written as a staged table of the run so later steps read it back
instead of recomputing its lineage:

1. current order state (latest version per order),
2. suppliers, then products (which resolve their supplier), customers,
   employees, shippers and the calendar,
3. every source line checked against the stored dimensions,
4. the fact (dense line keys) and the quarantine of rejected source rows,
5. NOT NULL, unique-key and foreign-key checks on the staged tables,
6. publication of a manifest, only when the checks pass.

A run's id is derived from the input files and the load stamp that was asked for,
so a stopped run restarted with the same input resumes: complete staged tables are
reused and only the missing ones are written. Without a load stamp rows carry the
time at which the run first started, also after a restart.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import distinct_count
from starmart.plans import dimensions as D
from starmart.plans.fact import checked_lines, fact_order_lines
from starmart.plans.orders import current_orders
from starmart.plans.star import Star, load_stamp, ts_column
from starmart.schema import FOREIGN_KEYS, REJECTS_SCHEMA, REPORT_ONLY_EDGES, STAR_SPECS, STAR_TABLES
from starmart.sources import star_store as store
from starmart.sources.tables import Sources, read_sources, source_path

STAR_NAMES = [t.name for t in STAR_TABLES]


class PublishRefused(RuntimeError):
    """The staged star broke a NOT NULL, unique-key or foreign-key rule."""


class RefreshStopped(RuntimeError):
    """A refresh was stopped on request part-way (used to exercise restarts)."""


@dataclass
class Refresh:
    """Where a refresh staged its tables and what it published."""

    warehouse: str
    run_id: str
    paths: dict[str, str] = field(default_factory=dict)
    manifest: str | None = None
    violations: list[tuple] = field(default_factory=list)
    about: dict = field(default_factory=dict)  # the manifest's other entries

    @classmethod
    def of(cls, warehouse: str, manifest: dict) -> "Refresh":
        about = {k: v for k, v in manifest.items() if k not in ("run_id", "tables")}
        return cls(warehouse, manifest["run_id"], dict(manifest["tables"]), about=about)

    def publish(self, spark: SparkSession) -> "Refresh":
        self.manifest = store.publish(spark, self.warehouse, self.run_id, self.paths, self.about)
        return self

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return store.read_staged(spark, self.paths[name], name)

    def star(self, spark: SparkSession) -> Star:
        return Star(**{n: self.table(spark, n) for n in STAR_NAMES})


def extracts_id(spark: SparkSession, source_dir: str) -> str:
    """Changes whenever one of the load's extracts does."""
    prints = store.fingerprint(spark, [source_path(source_dir, s) for s in Sources.__dataclass_fields__])
    return hashlib.sha1(f"{source_dir}|{prints}".encode()).hexdigest()[:16]


def publish_violations(spark: SparkSession, paths: dict[str, str]) -> list[tuple]:
    """Rule breaks that block publishing: (rule, table, column, rows).

    One aggregation per table counts NULLs in its NOT NULL columns, another the
    different values of its first column. Rows are counted per foreign key before they meet
    the parent table, so no join shuffles the whole fact. Only the tables in ``paths`` are checked.
    """
    out: list[tuple] = []
    tables = {n: store.read_staged(spark, paths[n], n) for n in STAR_NAMES if n in paths}
    for name, df in tables.items():
        spec = STAR_SPECS[name]
        row = df.agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(F.col(spec.key).isNull()).alias("_null_keys"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.not_null]).first()
        for c in spec.not_null:
            if row[c]:
                out.append(("not_null", name, c, row[c]))
        repeats = row["_rows"] - row["_null_keys"] - distinct_count(df, spec.key)
        if repeats:
            out.append(("unique", name, spec.key, repeats))
    orphans = []
    for child, fk, parent, pk in FOREIGN_KEYS:
        if (child, fk) not in REPORT_ONLY_EDGES and {child, parent} <= tables.keys():
            keys = tables[child].where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_fk")).agg(
                F.count(F.lit(1)).alias("_rows"))
            orphans.append(keys.join(tables[parent], F.col("_fk") == F.col(pk), "left_anti").agg(
                F.sum("_rows").alias("rows")).select(F.lit(child).alias("child"), F.lit(fk).alias("fk"), "rows"))
    out += [("foreign_key", *row) for row in reduce(DataFrame.unionByName, orphans).collect() if row["rows"]]
    return out


def refresh(spark: SparkSession, source_dir: str, load_ts: str | datetime | None = None,
            warehouse: str | None = None, sources: Sources | None = None,
            stop_after: int | None = None, part: str = "",
            keep: dict[str, str] | None = None) -> Refresh:
    """Build the star from the extracts, stage it, check it and publish it.

    ``stop_after`` stops the run after that many staged tables, as an
    interrupted run would. If ``sources`` hold only a part of the extracts, ``part``
    names it; reports do not take such a snapshot for the whole star. ``keep`` names
    stored tables that are taken over as they are instead of being loaded. Raises
    :class:`PublishRefused` when a check fails; the previous snapshot then stays current.
    """
    warehouse = warehouse or store.default_warehouse(spark)
    src = sources or read_sources(spark, source_dir)
    extracts = extracts_id(spark, source_dir)
    rid = hashlib.sha1(f"{extracts}|{load_ts or 'now'}|{part}".encode()).hexdigest()[:16]
    run_dir = f"{warehouse}/runs/{rid}"
    if store.find_published(spark, warehouse, run_id=rid):
        # Only a run that stopped is resumed; after a finished one all is built anew.
        run_dir += f"-{uuid.uuid4().hex[:8]}"
    stamp = store.first_start(spark, warehouse, run_dir, load_stamp(spark, load_ts))
    result = Refresh(warehouse, rid, about={
        "source": source_dir, "load_ts": stamp, "extracts": f"{extracts} {part}".strip()})
    with store.running(spark, warehouse, run_dir):
        _build(spark, src, ts_column(stamp), run_dir, result, stop_after, keep or {})
        result.violations = publish_violations(spark, result.paths)
        if result.violations:
            raise PublishRefused(f"snapshot {rid} not published: {result.violations}")
        # Later loads start from the last entry time that this one has seen.
        result.about["watermark"] = (store.read_staged(spark, result.paths["current_orders"])
                                     .agg(F.max("entered_at").cast("string")).first()[0])
        return result.publish(spark)


def _build(spark: SparkSession, src: Sources, ts: Column, run_dir: str, result: Refresh,
           stop_after: int | None, keep: dict[str, str]) -> None:
    """Stage every table of the star, and the rejected rows beside it."""
    staged, rejects = 0, [spark.createDataFrame([], REJECTS_SCHEMA)]

    def put(name: str, df: DataFrame, **kw) -> DataFrame:
        nonlocal staged
        if stop_after is not None and staged >= stop_after:
            raise RefreshStopped(f"stopped before {name}")
        result.paths[name] = store.stage(df, run_dir, name, **kw)
        staged += 1
        return store.read_staged(spark, result.paths[name], name)

    def dimension(name: str, build, *inputs: DataFrame) -> DataFrame:
        if name in keep:
            return store.read_staged(spark, keep[name], name)
        loaded, rejected = build(*inputs, ts)
        rejects.append(rejected)
        return put(name, loaded, sort_within=store.SORT_WITHIN.get(name))

    orders = put("current_orders", current_orders(src.order_headers))
    suppliers = dimension("dim_supplier", D.dim_supplier, src.suppliers)
    dims = [dimension("dim_product", D.dim_product, src.products, suppliers),
            dimension("dim_customer", D.dim_customer, src.customers),
            dimension("dim_employee", D.dim_employee, src.employees),
            dimension("dim_shipper", D.dim_shipper, src.shippers),
            store.read_staged(spark, keep["dim_date"], "dim_date") if "dim_date" in keep
            else put("dim_date", D.dim_date(orders))]
    if "fact_order_lines" not in keep:
        checked = put("checked_lines", checked_lines(src.order_details, orders, *dims))
        fact, rejected = fact_order_lines(checked, src.order_details.select("line_id"))
        rejects.append(rejected)
        put("fact_order_lines",
            fact.withColumn(store.FACT_PARTITION, F.floor(F.col("order_date_key") / 10000).cast("int")),
            partition_by=store.FACT_PARTITION, sort_within=store.SORT_WITHIN["fact_order_lines"])
    put("rejects", reduce(DataFrame.unionByName, rejects))
    result.paths |= keep


def row_counts(spark: SparkSession, result: Refresh) -> DataFrame:
    """(table_name, row_count) of the seven star tables as stored."""
    rows = [(n, result.table(spark, n).count()) for n in STAR_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def published(spark: SparkSession, source_dir: str, load_ts: str | datetime | None = None,
              warehouse: str | None = None) -> Refresh:
    """The newest snapshot of these extracts, refreshing if there is none.

    With ``load_ts`` only snapshots loaded with that stamp count.

    It may have come from a merge or an incremental load, as long as that has seen
    the extracts as they are now. If changed extracts are refused, the last
    snapshot published from the same folder stays in use.
    """
    warehouse = warehouse or store.default_warehouse(spark)
    wanted = {"extracts": extracts_id(spark, source_dir)} | ({"load_ts": str(load_ts)} if load_ts else {})
    manifest = store.find_published(spark, warehouse, **wanted)
    if manifest is None:
        try:
            return refresh(spark, source_dir, load_ts, warehouse)
        except PublishRefused:
            manifest = store.find_published(spark, warehouse, source=source_dir)
            if manifest is None:
                raise
    return Refresh.of(warehouse, manifest)


def products_and_suppliers(spark: SparkSession, source_dir: str) -> Refresh:
    """A snapshot whose products and suppliers are those of these extracts.

    It is the published one if there is one. Otherwise both tables are loaded and checked as a
    refresh does it, but alone, since they need no orders; nothing is published then.
    """
    warehouse = store.default_warehouse(spark)
    manifest = store.find_published(spark, warehouse, extracts=extracts_id(spark, source_dir))
    if manifest:
        return Refresh.of(warehouse, manifest)
    src, ts = read_sources(spark, source_dir), ts_column(load_stamp(spark))
    result = Refresh(warehouse, f"products-{uuid.uuid4().hex[:8]}")
    folder = f"{warehouse}/loads/{result.run_id}"
    result.paths["dim_supplier"] = store.stage(D.dim_supplier(src.suppliers, ts)[0], folder, "dim_supplier")
    result.paths["dim_product"] = store.stage(
        D.dim_product(src.products, result.table(spark, "dim_supplier"), ts)[0], folder, "dim_product")
    result.violations = publish_violations(spark, result.paths)
    if result.violations:
        raise PublishRefused(f"products and suppliers not loaded: {result.violations}")
    return result
