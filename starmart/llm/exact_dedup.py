"""Exact duplicates, with frequent texts taken out before the shuffle.

A text is known by the SHA-256 digest of its form with A-Z lowered. Every task
counts digests with a fixed number of counters (Misra and Gries), and the
tasks' counters are added up. What they leave uncounted is bounded, so each
digest with a large share of the rows is among a bounded number of candidates.
These are counted exactly and broadcast: their rows are settled where they lie.
Only the other digests are shuffled, none of which has many rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
COUNTERS = 2000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z lowered; NULL counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


class FrequentItems:
    """Counts that fall short by at most one part in ``size`` + 1 of all items added."""

    def __init__(self, size: int):
        self.size = size
        self.counts: dict[bytes, int] = {}

    def add(self, items: pa.Array) -> None:
        for found in items.value_counts().to_pylist():
            item = found["values"]
            self.counts[item] = self.counts.get(item, 0) + found["counts"]
        if len(self.counts) > self.size:
            # The largest count that has no counter left is taken off all.
            over = sorted(self.counts.values(), reverse=True)[self.size]
            self.counts = {item: n - over for item, n in self.counts.items() if n > over}


def _frequent(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = FrequentItems(size)
        for batch in batches:
            items.add(batch.column(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(items.counts.keys(), pa.binary()), pa.array(items.counts.values(), pa.int64())],
            names=["digest", "n"])
    return run


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates for ``digest`` values with at least 2 in ``counters`` + 1 of the rows.

    None of those is missed, and there are at most ``counters`` + 1 candidates:
    each was counted for one in ``counters`` + 1 of the rows at least.
    """
    least = rows.count() / (counters + 1)
    return (rows.select("digest").mapInArrow(_frequent(counters), "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and digest.

    Texts are equal if they are identical once A-Z is lowered; a NULL text equals
    an empty one. Of equal texts the row with the largest id is ``kept``, and
    ``keep_id`` names it. Exactly one row of each group is kept: of repeated rows one
    stays, and a row with a NULL id stays only if no other of its group has an
    id. An empty table gives no rows.
    """
    rows = Scratch(docs, "exact-dedup").keep(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
        F.monotonically_increasing_id().alias("row")))

    def groups(part: DataFrame) -> DataFrame:
        return part.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                          F.count("*").alias("group_size"))

    # Bounded by the number of counters, whatever the size of the table.
    candidates = F.broadcast(frequent_digests(rows, counters))
    frequent = Scratch(docs, "exact-dedup-frequent").keep(groups(rows.join(candidates, "digest", "left_semi")))
    at_hand = rows.join(F.broadcast(frequent), "digest")
    others = rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
    return (at_hand.unionByName(others.join(groups(others), "digest"))
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "digest"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    keyed = docs.withColumn("_digest", text_digest(F.col(text_col)))
    found = keyed.join(kept, F.col(id_col).eqNullSafe(F.col("_kept_id"))
                       & (F.col("_digest") == F.col("_kept_digest")), "left_semi")
    return found.dropDuplicates([id_col, "_digest"]).drop("_digest")
