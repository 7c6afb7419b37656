"""Storing star snapshots and publishing them atomically.

Parquet has no transactions, so a refresh never writes into a table readers
use. Each run stages its tables under ``<warehouse>/runs/<run_id>/<table>/``
in attempt folders; an attempt is complete when Spark's output committer has
written ``_SUCCESS``. A snapshot becomes visible only when a manifest naming
one complete attempt per table is written under ``<warehouse>/published/``
(written to a temporary name, then renamed). Readers take the newest
manifest, so they see the previous complete snapshot or the new complete one,
never a mix. A restarted run with the same id reuses complete attempts and
writes fresh attempt folders for the rest; nothing is deleted.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on
local disk, HDFS or object stores.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import STAR_SPECS

FACT_PARTITION = "order_year"
# Sort order inside files, standing in for the lookup indexes of a row store:
# Parquet min/max statistics then let scans skip row groups on these columns.
SORT_WITHIN = {
    "fact_order_lines": ["order_date_key", "customer_key", "supplier_key", "product_key"],
    "dim_product": ["category_name"],
    "dim_supplier": ["country"],
}


# What this process has written; only that may ever be removed again.
_made: set[str] = set()


class _Fs:
    """A thin handle on the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().toString()) for s in self._fs.listStatus(self._p(path)))

    def size(self, path: str) -> int:
        """Bytes of all files under a folder."""
        return int(self._fs.getContentSummary(self._p(path)).getLength())

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: a temporary name, then a rename."""
        tmp = f"{path}.tmp-{uuid.uuid4().hex}"
        out = self._fs.create(self._p(tmp), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(self._p(tmp), self._p(path)):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(
            self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def remove_made(self, path: str) -> bool:
        """Delete a file or folder if this process wrote it."""
        if path not in _made:
            return False
        self._fs.delete(self._p(path), True)
        _made.discard(path)
        return True

    def fingerprint(self, paths: list[str]) -> str:
        """Sizes and modification times of files, to tell inputs apart."""
        parts = []
        for path in paths:
            files = self._fs.listFiles(self._p(path), True)
            while files.hasNext():
                st = files.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        return "|".join(sorted(parts))


def work_root(spark: SparkSession) -> str:
    """The shared folder for working tables: the session's checkpoint folder.

    ``spark.checkpoint.dir`` must name storage that all executors share. Only
    a session that runs in one process may leave it unset; a private folder is
    then created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starmart-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared folder, so that a lost executor
    does not bring back the work before it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def default_warehouse(spark: SparkSession) -> str:
    return f"{work_root(spark)}/starmart-warehouse"


def stage(df: DataFrame, run_dir: str, name: str, partition_by: str | None = None,
          sort_within: list[str] | None = None) -> str:
    """Write ``df`` once per run: reuse a complete attempt, else write a new one."""
    fs = _Fs(df.sparkSession, run_dir)
    base = f"{run_dir}/{name}"
    for attempt in fs.children(base):
        if fs.exists(f"{attempt}/_SUCCESS"):
            return attempt
    path = f"{base}/attempt-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    _made.add(path)
    writer_df = df
    if sort_within:
        # A local sort only: no extra shuffle, and no partition value ever
        # gathers in one task. Leading with the partition column lets the
        # writer keep this order instead of sorting again.
        order = ([partition_by] if partition_by else []) + list(sort_within)
        writer_df = writer_df.sortWithinPartitions(*order)
    writer = writer_df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def partitions(spark: SparkSession, stored: str | list[str]) -> dict[int, str]:
    """The stored fact's folders by order year."""
    folders = _Fs(spark, stored).children(stored) if isinstance(stored, str) else stored
    mark = f"/{FACT_PARTITION}="
    return {int(p.rpartition(mark)[2]): p for p in folders if mark in p}


def read_staged(spark: SparkSession, path: str | list[str], table: str | None = None) -> DataFrame:
    """Read a staged table back, with its declared schema when it is a star table.

    A fact that was loaded in steps has a list of paths, one for each order year.
    """
    paths = [path] if isinstance(path, str) else path
    # A partitioned table without rows has no file that could tell its columns.
    if table in STAR_SPECS and all(os.path.basename(f).startswith("_") for p in paths
                                   for f in _Fs(spark, p).children(p)):
        return spark.createDataFrame([], STAR_SPECS[table].schema)
    if table in STAR_SPECS:
        spec = STAR_SPECS[table]
        df = spark.read.parquet(*paths)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in spec.schema.fields])
    return spark.read.parquet(*paths)


def publish(spark: SparkSession, warehouse: str, run_id: str, tables: dict[str, str],
            extra: dict | None = None) -> str:
    """Make a snapshot current by writing its manifest; returns the manifest path."""
    fs = _Fs(spark, warehouse)
    name = f"{time.strftime('%Y%m%dT%H%M%S')}-{int(time.time() * 1e6)}-{run_id}.json"
    path = f"{warehouse}/published/{name}"
    _made.add(path)
    fs.write_text(path, json.dumps({"run_id": run_id, "tables": tables, **(extra or {})}))
    return path


def manifests(spark: SparkSession, warehouse: str) -> list[tuple[str, dict]]:
    """The published snapshots' manifests with their paths, newest first."""
    fs = _Fs(spark, warehouse)
    names = [p for p in fs.children(f"{warehouse}/published")
             if p.endswith(".json") and ".tmp-" not in os.path.basename(p)]
    return [(p, json.loads(fs.read_text(p))) for p in reversed(names)]


def current_manifest(spark: SparkSession, warehouse: str) -> dict | None:
    return next((m for _, m in manifests(spark, warehouse)), None)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    return _Fs(spark, paths[0]).fingerprint(paths)


def find_published(spark: SparkSession, warehouse: str, **about: str) -> dict | None:
    """The newest manifest with these entries, such as ``source`` or ``run_id``."""
    return next((m for _, m in manifests(spark, warehouse)
                 if all(m.get(k) == v for k, v in about.items())), None)


def first_start(spark: SparkSession, warehouse: str, run_dir: str, stamp: str) -> str:
    """The stamp with which the run of ``run_dir`` first started: ``stamp``, if it starts now."""
    fs, path = _Fs(spark, warehouse), f"{warehouse}/starts/{run_dir.rsplit('/', 1)[-1]}"
    if not fs.exists(path):
        fs.write_text(path, stamp)
    return fs.read_text(path)


@contextmanager
def running(spark: SparkSession, warehouse: str, run_dir: str) -> Iterator[None]:
    """Mark ``run_dir`` as in use while the block runs, so that no clean-up takes its tables."""
    fs = _Fs(spark, warehouse)
    mark = f"{warehouse}/running/{uuid.uuid4().hex}"
    _made.add(mark)
    fs.write_text(mark, run_dir)
    try:
        yield
    finally:
        fs.remove_made(mark)


@dataclass
class Expired:
    """Paths that an expiry removed, and those of other processes that it left for their owner."""

    removed: list[str]
    left: list[str]


def expire_snapshots(spark: SparkSession, warehouse: str, keep: int = 2) -> Expired:
    """Remove all but the newest ``keep`` snapshots, and what stopped runs left behind.

    Snapshots share tables: a merge takes over all but one, an incremental load most
    years of the fact. So the kept manifests say what is in use, and only tables
    that none of them names go. Tables of runs still going stay. Manifests go first, so
    no reader is led to a table that is being removed.

    Only what this process wrote is deleted; anything else that is no longer in use is
    listed in the result's ``left``.
    """
    if keep < 1:
        raise ValueError("the current snapshot must stay: keep is at least 1")
    fs = _Fs(spark, warehouse)
    busy = [fs.read_text(p) for p in fs.children(f"{warehouse}/running") if ".tmp-" not in p]
    found = manifests(spark, warehouse)
    used: set[str] = set()
    for _, manifest in found[:keep]:
        for stored in [*manifest["tables"].values(), *manifest.get("reports", {}).values(),
                       *manifest.get("derived", {}).values()]:
            # A fact loaded in steps is stored as one folder for each year.
            used |= {_plain(p).partition(f"/{FACT_PARTITION}=")[0] for p in
                     ([stored] if isinstance(stored, str) else stored)}
    unused = [path for path, _ in found[keep:]]
    for run in fs.children(f"{warehouse}/runs"):
        if _plain(run) not in map(_plain, busy):
            unused += [attempt for table in fs.children(run) for attempt in fs.children(table)
                       if _plain(attempt) not in used]
    made = {_plain(p): p for p in _made}
    gone = [p for p in unused if fs.remove_made(made.get(_plain(p), p))]
    return Expired(gone, [p for p in unused if p not in gone])


def _plain(path: str) -> str:
    """A path as text that is the same however the file system writes it."""
    return re.sub("^file:/+", "/", path).rstrip("/")
