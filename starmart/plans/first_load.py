"""Setting up a warehouse, from extracts that may lack optional columns."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.plans.refresh import Refresh, refresh
from starmart.schema import STAR_TABLES
from starmart.sources import star_store as store
from starmart.sources.tables import Sources, source_path, with_omitted_columns


def create_missing_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Add the star tables that the warehouse lacks, empty and with their declared columns.

    Existing tables stay as they are. Returns the names of those created.
    """
    manifest = store.current_manifest(spark, warehouse) or {"tables": {}}
    missing = [t for t in STAR_TABLES if t.name not in manifest["tables"]]
    if missing:
        run = f"create-{uuid.uuid4().hex[:12]}"
        with store.running(spark, warehouse, f"{warehouse}/runs/{run}"):
            created = {t.name: store.stage(spark.createDataFrame([], t.schema), f"{warehouse}/runs/{run}", t.name)
                       for t in missing}
            store.publish(spark, warehouse, run, manifest["tables"] | created)
    return [t.name for t in missing]


def first_load(spark: SparkSession, source_dir: str, warehouse: str, load_ts: str | datetime | None = None,
               sources: Sources | None = None) -> tuple[Refresh, list[str]]:
    """Create the star tables that are missing and load those; the others keep their rows.

    A column that an extract lacks takes its declared default in every row (0 for
    ``discontinued`` and ``discount``, else NULL); NULLs in a column that is there are not
    replaced. Returns the snapshot and the names of the tables created.
    """
    created = create_missing_tables(spark, warehouse)
    existing = {n: p for n, p in store.current_manifest(spark, warehouse)["tables"].items() if n not in created}
    found = {n: getattr(sources, n) if sources else spark.read.parquet(source_path(source_dir, n))
             for n in Sources.__dataclass_fields__}
    whole = Sources(**{n: with_omitted_columns(df, n) for n, df in found.items()})
    return refresh(spark, source_dir, load_ts, warehouse, whole, part="first load", keep=existing), created
