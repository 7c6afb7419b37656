"""Groups of documents whose word shingles are almost the same, found exactly.

Equal sets are one node from the start. The sorted shingle hashes of a set are
cut into blocks by position in the hash range, with more blocks than the
threshold lets two sets differ in, so two similar sets have an equal block and
meet in its index list. Each list names one leader, and a set is compared with
the leaders of its lists only. Links among the sets of a leader follow from
those answers: what is joined through a leader needs no comparison, and sets
whose distances from the leader are too far apart are skipped.

Sets are compared by parity sketches first. Two sets differ in at least as many
elements as their sketches in bits, so this rules pairs out without losing any;
the pairs that remain are compared element by element.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.scratch import free_shuffles
from starmart.sources.star_store import checkpointed

CHUNK_SETS = 2000
CHUNK_BITS = 4096
LIST_ROWS = 2_000_000  # index rows that a task holds, and that a bucket is made for


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; all words if fewer.

    Words end at ASCII white space; A-Z is lowered.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    run = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        run = _mix(run + one[i:len(one) - width + 1 + i])
    return np.unique(run)


def similar(n_left: Column, n_right: Column, apart: Column, percent: int) -> Column:
    """Whether sets of these sizes, with ``apart`` unshared elements, reach the threshold."""
    return 100 * (n_left + n_right - apart) >= percent * (n_left + n_right + apart)


class Blocks:
    """Cuts sets into blocks; the number follows the size, in classes of sizes."""

    def __init__(self, percent: int):
        self.percent = percent
        self.tops = [1]
        while self.tops[-1] < 1 << 40:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 4 // 3))
        self.tops = np.array(self.tops)
        # One block more than can differ, and as many again as may be empty.
        apart = 2 * self.tops * (100 - percent) // (100 + percent)
        empty = (apart + 1) * np.exp(-0.75 * self.tops / (apart + 1))
        self.spare = np.ceil(1 + empty + 5 * np.sqrt(empty)).astype(int)
        self.n = np.where(apart > 0, apart + 1 + self.spare, 0)

    def lists(self, found: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """The index lists that a set belongs to, by class.

        A pair meets in the class of its larger set, so a set is also cut as in
        the next class if a similar set can be that large.
        """
        own = int(np.searchsorted(self.tops, len(found)))
        largest = len(found) * 100 // self.percent
        return [(c, self._cut(found, c))
                for c in range(own, int(np.searchsorted(self.tops, largest)) + 1)]

    def _cut(self, found: np.ndarray, size_class: int) -> np.ndarray:
        n, spare = int(self.n[size_class]), int(self.spare[size_class])
        if not n:
            return np.empty(0, np.uint64)  # only equal sets are similar
        block = ((found >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        content = np.add.reduceat(_mix(found), starts)
        block = block[starts]
        if n - len(starts) > spare:
            # Similar sets may agree in empty blocks only.
            empty = np.setdiff1d(np.arange(n, dtype=np.uint64), block)
            block = np.r_[block, empty]
            content = np.r_[content, np.zeros(len(empty), np.uint64)]
        return _mix(content + _mix(block + np.uint64(size_class << 32)))


def sketch(found: np.ndarray) -> np.ndarray:
    """Packed bits: whether an odd number of elements falls on each bit."""
    bits = 1 << max(6, (2 * len(found) - 1).bit_length())
    return np.packbits(np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
                       .astype(np.uint8) & 1)


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has at a smaller size in bytes."""
    while len(bits) > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def _print(found: np.ndarray) -> np.int64:
    """A hash of a whole set, which stands for the set from then on."""
    total = np.add.reduce(_mix(found), keepdims=True)
    return _mix(total + np.uint64(len(found))).view(np.int64)[0]


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, sketches = [], [], []
            for text in batch.column(1):
                found = shingle_hashes(text.as_py(), width)
                sizes.append(len(found))
                prints.append(int(_print(found)) if len(found) else None)
                sketches.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.array(prints, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "text_hash", "n_shingles", "node", "sketch"])
    return run


def _index_rows(width: int, percent: int, buckets: int):
    """Index rows, packed by class and bucket: the lists' short hashes and their nodes."""
    def packed(held: dict[int, list], turn: int) -> pa.RecordBatch:
        out: tuple[list, list, list] = ([], [], [])
        for size_class, parts in held.items():
            lists = np.concatenate([x for _, x in parts])
            nodes = np.repeat(np.array([n for n, _ in parts], np.int64), [len(x) for _, x in parts])
            bucket = ((lists >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            for b, rows in zip(found.tolist(), np.split(order, starts[1:])):
                out[0].append(size_class * buckets + b)
                out[1].append(lists[rows].astype(np.uint32).tobytes())
                out[2].append(nodes[rows].tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(np.full(len(out[0]), turn)),
             pa.array(out[1], pa.binary()), pa.array(out[2], pa.binary())],
            names=["bucket", "turn", "lists", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, turn = Blocks(percent), TaskContext.get().partitionId() << 32
        held, met, n = defaultdict(list), set(), 0
        for batch in batches:
            for text in batch.column(0):
                found = shingle_hashes(text.as_py(), width)
                if not len(found) or (node := int(_print(found))) in met:
                    continue
                met.add(node)
                for size_class, lists in blocks.lists(found):
                    if len(lists):
                        held[size_class].append((node, lists))
                        n += len(lists)
                if n > LIST_ROWS:
                    yield packed(held, turn)
                    held, met, n, turn = defaultdict(list), set(), 0, turn + 1
        if n:
            yield packed(held, turn)
    return run


def _meets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list's first node, with every later one. Rows come sorted by bucket and turn.

    Only one node per list is held, however long the list.
    """
    now, known = None, (np.empty(0, np.uint32), np.empty(0, np.int64))
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        for rows in np.split(np.arange(len(bucket)), np.flatnonzero(np.diff(bucket)) + 1):
            if not len(rows):
                continue
            if bucket[rows[0]] != now:
                now, known = bucket[rows[0]], (known[0][:0], known[1][:0])
            part = batch.slice(rows[0], len(rows))
            lists = np.concatenate([known[0]] + [np.frombuffer(x.as_buffer(), np.uint32)
                                                 for x in part.column(2)])
            nodes = np.concatenate([known[1]] + [np.frombuffer(x.as_buffer(), np.int64)
                                                 for x in part.column(3)])
            order = np.argsort(lists, kind="stable")
            lists, nodes = lists[order], nodes[order]
            first = np.r_[True, lists[1:] != lists[:-1]]
            leader = nodes[first][np.cumsum(first) - 1]
            pairs = np.unique(np.stack([leader, nodes], axis=1)[leader != nodes], axis=0)
            known = lists[first], nodes[first]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["leader", "node"])


def _distances(percent: int):
    """Bits in which a set's sketch differs from its leader's, and the sketch at that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart, sketches = [], []
            for a, b in zip(batch.column(3), batch.column(4)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
                # All sets of a list have sketches of this size at least.
                size = max(8, 1 << (len(b) * percent * 3 // 400).bit_length() - 1)
                a = folded(a, size)
                apart.append(int(np.bitwise_count(a ^ folded(b, size)).sum()))
                sketches.append(a.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], batch.column(5), pa.array(apart, pa.int64()),
                 pa.array(sketches, pa.binary())],
                names=["leader", "node", "n", "n_leader", "apart", "sketch"])
    return run


def _close_pairs(percent: int, every: bool):
    def run(table: pa.Table) -> pa.Table:
        """Pairs of a left and a right set that may be similar and are not yet joined.

        Without ``every``, a right set gives only its pair with the first such left set.
        """
        node, n, root = (table.column(c).to_numpy() for c in ("node", "n", "root"))
        is_left = table.column("left").to_numpy(zero_copy_only=False)
        left, right = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        left = left[np.argsort(node[left])]
        bits = np.stack([np.frombuffer(x.as_buffer(), np.uint8) for x in table.column("sketch")])
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, bits.shape[1], CHUNK_BITS // 8):
            part = np.unpackbits(bits[:, start:start + CHUNK_BITS // 8], axis=1).astype(np.float32)
            common += part[left] @ part[right].T
        size = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        apart = size[left][:, None] + size[right] - 2 * common
        total = n[left][:, None] + n[right]
        close = ((100 * (total - apart) >= percent * (total + apart))
                 & (root[left][:, None] != root[right]))
        if not every:
            close &= np.cumsum(close, axis=0) == 1
        i, j = np.nonzero(close)
        return pa.table({"a": pa.array(node[left[i]]), "b": pa.array(node[right[j]])})
    return run


def _tokens(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [shingle_hashes(t.as_py(), width).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())],
                                             names=["node", "tokens"])
    return run


def _similar_pairs(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _tokens_of(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """(node, tokens): the elements of every set that ``pairs`` (a, b) name."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One document per needed set; whole texts move once, by document.
    holders = (sets.join(wanted, "node").groupBy("node")
               .agg(F.min(F.struct("doc_id", "text_hash")).alias("d"))
               .select("node", F.col("d.doc_id").alias("in_id"), F.col("d.text_hash").alias("hash")))
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(
        holders, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("hash")))
    tokens = checkpointed(texts.select("node", "text").mapInArrow(
        _tokens(width), "node long, tokens binary").dropDuplicates(["node"]))
    free_shuffles(docs.sparkSession)
    return tokens


def _linked(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes that are similar, compared element by element."""
    # Leaders come last: their sets then join many pairs without being copied for each.
    linked = checkpointed(
        pairs.join(tokens.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens")), "b")
        .join(tokens.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens")), "a")
        .select("a", "b", "a_tokens", "b_tokens").mapInArrow(_similar_pairs(percent), "a long, b long"))
    free_shuffles(pairs.sparkSession)
    return linked


def _joined_to_leaders(near: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """(node, root) after comparing sets with the leaders (a) that their sketches are near.

    Each set meets its nearest leader first. The other leaders are compared only where
    those links have not joined them with the set already.
    """
    nearest = near.groupBy("b").agg(F.min(F.struct("apart", "a")).alias("n")).select("n.a", "b")
    joined = checkpointed(connected_components(_linked(nearest, tokens, percent)))
    roots = {c: joined.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"}
    others = (near.select("a", "b").join(nearest, ["a", "b"], "left_anti")
              .join(roots["a"], "a", "left").join(roots["b"], "b", "left")
              .where(~F.coalesce(F.col("a_root") == F.col("b_root"), F.lit(False))).select("a", "b"))
    links = _linked(others, tokens, percent)
    return checkpointed(connected_components(joined.toDF("a", "b").unionByName(links)))


def _roots(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) of all nodes that have links."""
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    shingles = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = shingles // LIST_ROWS + 1
    meets = (docs.select("text").mapInArrow(
        _index_rows(width, percent, buckets), "bucket long, turn long, lists binary, nodes binary")
        .repartition("bucket").sortWithinPartitions("bucket", "turn")
        .mapInArrow(_meets, "leader long, node long").distinct())
    leaders = nodes.select(F.col("node").alias("leader"), F.col("n").alias("n_leader"),
                           F.col("sketch").alias("leader_sketch"))
    placed = checkpointed(
        meets.join(nodes, "node").join(leaders, "leader")
        .select("leader", "node", "n", "sketch", "leader_sketch", "n_leader")
        .mapInArrow(_distances(percent),
                    "leader long, node long, n long, n_leader long, apart long, sketch binary"))
    free_shuffles(docs.sparkSession)
    near = placed.where(similar(F.col("n"), F.col("n_leader"), F.col("apart"), percent)).select(
        F.col("leader").alias("a"), F.col("node").alias("b"), "apart")
    joined = _joined_to_leaders(near, _tokens_of(near, docs, sets, width), percent)
    # Groups that met no leader of their own are first joined through one of their
    # sets, so that the pairs within them need no comparison afterwards.
    for every in (False, True):
        pairs = checkpointed(_pairs_of_leaders(placed, joined, percent, every))
        free_shuffles(docs.sparkSession)
        links = _linked(pairs, _tokens_of(pairs, docs, sets, width), percent)
        joined = checkpointed(connected_components(joined.toDF("a", "b").unionByName(links)))
    return joined


def _pairs_of_leaders(placed: DataFrame, joined: DataFrame, percent: int,
                      every: bool) -> DataFrame:
    """Pairs of sets that met the same leader, may be similar and are not joined yet."""
    # Two similar sets differ by less than ``step``, and so do their distances
    # from the leader: only sets of the same or the next band can be similar.
    step = placed.groupBy("leader").agg(
        (F.floor(2 * F.max("n") * (100 - percent) / (100 + percent)) + 1).alias("step"))
    rows = (placed.join(step, "leader").join(joined, "node", "left")
            .select("leader", "node", "n", "sketch", F.coalesce("root", "node").alias("root"),
                    F.floor(F.col("apart") / F.col("step")).alias("home")))
    rights = rows.withColumn("band", F.explode(F.array("home", F.col("home") - 1)))
    # Crowded bands are dealt out as a grid of chunks, each of bounded size.
    crowd = (rights.groupBy("leader", "band")
             .agg(F.count_if(F.col("home") == F.col("band")).alias("n_left"),
                  F.count("*").alias("n_right"), (F.min("root") < F.max("root")).alias("open"))
             .where("n_left > 0 and open")
             .select("leader", "band", F.ceil(F.col("n_left") / CHUNK_SETS).cast("int").alias("rows"),
                     F.ceil(F.col("n_right") / CHUNK_SETS).cast("int").alias("cols")))
    mixed = F.xxhash64("node")

    def dealt(side: DataFrame, left: bool) -> DataFrame:
        i, j = F.pmod(mixed, F.col("rows")).cast("int"), F.pmod(mixed, F.col("cols")).cast("int")
        all_i, all_j = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("rows", "cols"))
        cells = (F.transform(all_j, lambda x: F.struct(i.alias("i"), x.alias("j"))) if left
                 else F.transform(all_i, lambda x: F.struct(x.alias("i"), j.alias("j"))))
        return side.join(crowd, ["leader", "band"]).select(
            "leader", "band", F.explode(cells).alias("cell"), "node", "n", "sketch", "root",
            F.lit(left).alias("left"))

    return (dealt(rows.withColumn("band", F.col("home")), True).unionByName(dealt(rights, False))
            .groupBy("leader", "band", "cell").applyInArrow(_close_pairs(percent, every), "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 3, percent: int = 90,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of ``width`` words (its whole word
    sequence if it has fewer); two documents are linked if their sets' Jaccard
    similarity is at least ``percent`` in a hundred. ``component_id`` is the
    smallest id that links lead to. A text that is NULL or has no words has an
    empty set and stays alone. Repeated rows share their group; rows with a NULL
    id link others but never name a group. Sets and shingles are told apart by
    64-bit hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = checkpointed(
        rows.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .mapInArrow(_sets(width), "doc_id long, text_hash long, n_shingles long, node long, sketch binary"))
    roots = _roots(rows, sets, width, percent)
    grouped = sets.drop("sketch").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = (grouped.where("root is not null").groupBy("root")
             .agg(F.min("doc_id").alias("component_id")))
    return grouped.join(names, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))
