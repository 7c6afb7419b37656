"""A positional inverted index of documents, and a search for benchmark passages.

The index is a stored table with one row per term and shard of documents; the
row holds the term's word positions within the shard. A search takes the
windows of the test items, starts from the positions of each window's rarest
term, and keeps a start while the next rarer terms occur at their offsets.
Documents never move: only the postings of the items' terms are read, by shard.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.star_store import work_root

SHARD_WORDS = 2_000_000
BLOCK_WORDS = 1_000_000  # of test items that are searched for at once
CANDIDATES = 2_000_000

INDEX_SCHEMA = ("shard long, term string, doc_no int, doc_id long, first long, n int, "
                "positions binary")
MATCH_SCHEMA = ("shard long, doc_no int, items array<string>, "
                "spans array<struct<start: int, end: int>>")

# Words are runs of digits, letters a-z and all signs beyond ASCII, A-Z lowered.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                  else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


def _shard_rows(shard: int, docs: list[tuple], terms: dict[bytes, int],
                words: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Document rows (no term), then one row per term with its positions."""
    schema = pa.schema([("shard", pa.int64()), ("term", pa.string()), ("doc_no", pa.int32()),
                        ("doc_id", pa.int64()), ("first", pa.int64()), ("n", pa.int32()),
                        ("positions", pa.binary())])
    # One free position after each document keeps phrases from crossing its end.
    lengths = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(lengths + 1) - lengths - 1
    none = pa.nulls(len(docs))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(docs), shard)), none.cast(pa.string()),
         pa.array(np.arange(len(docs), dtype=np.int32)), pa.array(docs, pa.int64()),
         pa.array(first), pa.array(lengths.astype(np.int32)), none.cast(pa.binary())],
        schema=schema)
    if not terms:
        return
    ids = np.concatenate(words)
    at = (np.arange(len(ids)) + np.repeat(np.arange(len(docs)), lengths)).astype("<u4")
    at = at[np.argsort(ids, kind="stable")]
    n = np.bincount(ids, minlength=len(terms)).astype(np.int32)
    ends = np.r_[0, np.cumsum(n, dtype=np.int32) * np.int32(4)].astype(np.int32)
    positions = pa.Array.from_buffers(pa.binary(), len(terms),
                                      [None, pa.py_buffer(ends), pa.py_buffer(at)])
    none = pa.nulls(len(terms))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms), shard)), pa.array(list(terms), pa.binary()).cast(pa.string()),
         none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.int64()), pa.array(n),
         positions], schema=schema)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 24)

    def fresh():
        return [], defaultdict(count().__next__), []

    docs, terms, words = fresh()
    held = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = split_words(text.as_py())
            docs.append(doc_id)
            words.append(np.fromiter(map(terms.__getitem__, found), np.int32, len(found)))
            held += len(found)
            if held >= SHARD_WORDS:
                yield from _shard_rows(next(numbers), docs, terms, words)
                (docs, terms, words), held = fresh(), 0
    if docs:
        yield from _shard_rows(next(numbers), docs, terms, words)


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Store the positional index of ``docs`` at ``path`` and return it.

    Every row of ``docs`` becomes a document of its own, repeated rows and
    NULL ids included; NULL and empty texts have no words.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows.mapInArrow(_index, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


@dataclass
class ItemBlock:
    """Windows of some test items over the block's own term numbers."""

    terms: dict[bytes, int]
    names: list[str]
    windows: dict[int, tuple[np.ndarray, np.ndarray]]  # by width: term numbers, item of each


def _block(items: list[tuple[str, list[bytes]]], width: int) -> ItemBlock:
    terms = defaultdict(count().__next__)
    found: dict[int, tuple[list, list]] = {}
    for i, (_, words) in enumerate(items):
        ids = np.fromiter(map(terms.__getitem__, words), np.int32, len(words))
        size = min(width, len(ids))
        windows = np.lib.stride_tricks.sliding_window_view(ids, size)
        rows, owners = found.setdefault(size, ([], []))
        rows.append(windows)
        owners.append(np.full(len(windows), i))
    return ItemBlock(dict(terms), [name for name, _ in items],
                     {k: (np.concatenate(a), np.concatenate(b)) for k, (a, b) in found.items()})


def _item_blocks(items: DataFrame, width: int) -> Iterator[ItemBlock]:
    """Blocks of bounded size; the items pass the driver one after the other."""
    held, size = [], 0
    for name, text in items.toLocalIterator():
        if words := split_words(text):
            held.append((name, words))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield _block(held, width)
                held, size = [], 0
    yield _block(held, width)


class Shard:
    """One shard's postings as a single sorted array of (term, position) keys."""

    def __init__(self, terms: np.ndarray, positions: list[np.ndarray], n_terms: int):
        order = np.argsort(terms)
        self.count = np.zeros(n_terms, np.int64)
        self.count[terms] = [len(p) for p in positions]
        self.start = np.cumsum(self.count) - self.count
        self.keys = np.concatenate([(np.int64(terms[i]) << 32) | positions[i].astype(np.int64)
                                    for i in order] + [np.array([np.iinfo(np.int64).max])])

    def search(self, windows: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(window, first position, last position) of the matches."""
        counts = self.count[windows]
        possible = np.flatnonzero(counts.min(axis=1) > 0)
        if not len(possible):
            return
        rarity = np.argsort(counts[possible], axis=1, kind="stable")
        lists = np.cumsum(counts[possible].min(axis=1))
        for part in np.split(np.arange(len(possible)),
                             np.flatnonzero(np.diff(lists // CANDIDATES)) + 1):
            which, order = possible[part], rarity[part]
            anchor = windows[which, order[:, 0]]
            n = self.count[anchor]
            row = np.repeat(np.arange(len(part)), n)
            entry = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + self.start[anchor][row]
            at = self.keys[entry] & 0xFFFFFFFF
            find = self._near if slop else self._exact
            row, first, last = find(windows[which], order, row, at, slop)
            yield which[row], first, last

    def _exact(self, windows, order, row, at, slop):
        start = at - order[row, 0]
        for k in range(1, windows.shape[1]):
            offset = order[row, k]
            key = (windows[row, offset].astype(np.int64) << 32) | (start + offset)
            here = (start >= 0) & (self.keys[np.searchsorted(self.keys, key)] == key)
            row, start = row[here], start[here]
        here = start >= 0
        return row[here], start[here], start[here] + windows.shape[1] - 1

    def _near(self, windows, order, row, at, slop):
        """Words in order with at most ``slop`` others among them: from the
        rarest term outwards, always the nearest position of the next term."""
        width, anchor = windows.shape[1], order[row, 0]
        first, last, ok = at.copy(), at.copy(), np.ones(len(at), bool)
        for step in range(1, width):
            for side, edge in ((1, last), (-1, first)):
                offset = anchor + side * step
                use = np.flatnonzero((offset >= 0) & (offset < width) & ok)
                term = windows[row[use], offset[use]].astype(np.int64) << 32
                key = term | edge[use]
                spot = np.searchsorted(self.keys, key, "right" if side > 0 else "left")
                found = self.keys[spot if side > 0 else np.maximum(spot - 1, 0)]
                ok[use] = (found >> 32 == term >> 32) & ((found > key) if side > 0 else (found < key))
                edge[use] = found & 0xFFFFFFFF
        ok &= last - first < width + slop
        return row[ok], first[ok], last[ok]


def _matches(block, slop: int):
    def run(table: pa.Table) -> pa.Table:
        items: ItemBlock = block.value
        shard = table.column("shard")[0].as_py()
        is_doc = table.column("t").is_null()
        docs = table.filter(is_doc).sort_by("doc_no")
        lists = table.filter(pa.compute.invert(is_doc))
        found = []
        if lists.num_rows:
            positions = [np.frombuffer(p.as_buffer(), "<u4") for p in lists.column("positions")]
            index = Shard(lists.column("t").to_numpy(), positions, len(items.terms))
            for windows, owner in items.windows.values():
                found += [(owner[w], a, b) for w, a, b in index.search(windows, slop)]
        out: dict[str, list] = {"shard": [], "doc_no": [], "items": [], "spans": []}
        if found:
            item, start, end = map(np.concatenate, zip(*found))
            first = docs.column("first").to_numpy()
            doc = np.searchsorted(first, start, "right") - 1
            inside = np.searchsorted(first, end, "right") - 1 == doc
            item, start, end, doc = item[inside], start[inside], end[inside], doc[inside]
            order = np.lexsort((start, doc))
            item, start, end, doc = item[order], start[order], end[order], doc[order]
            cuts = np.flatnonzero(np.diff(doc)) + 1
            for part in np.split(np.arange(len(doc)), cuts) if len(doc) else []:
                # Overlapping matches become one span.
                a, b = start[part], np.maximum.accumulate(end[part])
                opens = np.r_[True, a[1:] > b[:-1]]
                closes = np.r_[np.flatnonzero(opens)[1:] - 1, len(part) - 1]
                base = first[doc[part[0]]]
                out["shard"].append(shard)
                out["doc_no"].append(int(doc[part[0]]))
                out["items"].append([items.names[i] for i in np.unique(item[part])])
                out["spans"].append([{"start": int(x), "end": int(y)} for x, y in
                                     zip(a[opens] - base, b[closes] - base + 1)])
        return pa.table(out, pa.schema([
            ("shard", pa.int64()), ("doc_no", pa.int32()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
    return run


def search_index(index: DataFrame, items: DataFrame, width: int = 10, slop: int = 0,
                 item_id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Find the passages of ``items`` in an index from ``build_index``.

    A passage is any ``width`` consecutive words of an item, or the whole of a
    shorter item; with ``slop`` its words may have up to that many others among
    them. One row per indexed document: doc_id, n_words, n_hit (words within a
    match), items (ids as text, sorted) and spans (start and end in words, of
    all matches together). Items without words, or with a NULL id, match nothing.
    """
    spark = index.sparkSession
    docs = index.where("term is null").select("shard", "doc_no", "doc_id", "first", "n")
    named = items.select(F.col(item_id_col).cast("string").alias("name"),
                         F.col(text_col).alias("text")).where("name is not null")
    found = None
    for block in _item_blocks(named, width):
        terms = spark.createDataFrame([(t.decode("utf-8"), i) for t, i in block.terms.items()],
                                      "term string, t int")
        # The block's size is bounded above, and so is what is sent to every task.
        lists = (index.where("term is not null").join(F.broadcast(terms), "term")
                 .select("shard", "t", "positions", F.lit(None).cast("int").alias("doc_no"),
                         F.lit(None).cast("long").alias("first")))
        marks = docs.select("shard", F.lit(None).cast("int").alias("t"),
                            F.lit(None).cast("binary").alias("positions"), "doc_no", "first")
        part = (lists.unionByName(marks).groupBy("shard")
                .applyInArrow(_matches(spark.sparkContext.broadcast(block), slop), MATCH_SCHEMA))
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("shard", "doc_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["to"])))
                              .alias("n"), F.greatest(a["to"], s["end"]).alias("to")))["n"]
    return docs.join(merged, ["shard", "doc_no"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0) -> DataFrame:
    """``search_index`` over a new index of ``docs`` in the shared work folder."""
    path = f"{work_root(docs.sparkSession)}/phrase-index-{uuid.uuid4().hex}"
    return search_index(build_index(docs, path), items, width, slop)
