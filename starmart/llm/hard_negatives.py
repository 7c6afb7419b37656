"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are cut into shards by a hash of their id, and each shard is packed into
an R-tree by sort-tile-recursion. The corners of a node's bounding box limit each
coordinate's part of an inner product, and so the products of all rows below
it. A query opens nodes by their upper limit, highest first, and passes over those
that lie outside its score windows or strictly below its k-th best result.
Shards stay where they are; only queries are copied to them.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.scratch import Scratch

SHARD_ROWS = 16_384
LEAF, FANOUT, TILED = 128, 16, 4
SCALE = 256
FOUND = "anchor_id long, target long, found_id long, score long"


class PackedTree:
    """Rows in tile order, and levels of bounding boxes over them, lowest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = self._tiles(vectors, np.argsort(-vectors.var(axis=0), kind="stable")[:TILED])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        starts = np.arange(0, len(ids), LEAF)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > FANOUT:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    @staticmethod
    def _tiles(vectors: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Rows sorted into slabs along the first coordinate, each slab along the next, and so on."""
        parts = [np.arange(len(vectors))]
        for i, c in enumerate(coordinates):
            cut = []
            for part in parts:
                part = part[np.argsort(vectors[part, c], kind="stable")]
                slabs = math.ceil(math.ceil(len(part) / LEAF) ** (1 / (len(coordinates) - i)))
                size = math.ceil(len(part) / slabs / LEAF) * LEAF  # whole leaves, so that no box spans slabs
                cut += [part[at:at + size] for at in range(0, len(part), size)]
            parts = cut
        return np.concatenate(parts)

    def search(self, query: np.ndarray, own_id: int, label: int, same_label: bool,
               low: np.ndarray, high: np.ndarray, k: int) -> list[list[tuple[int, int]]]:
        """For each window ``low`` to ``high`` of scores, its best k rows as (-score, id)."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        best: list[list[tuple[int, int]]] = [[] for _ in low]
        least = low.copy()  # a window's k-th best score, once it has k rows

        def open_nodes(level: int, first: int, last: int) -> None:
            lows, highs = (box[first:last] for box in self.levels[level])
            most, fewest = highs @ up + lows @ down, lows @ up + highs @ down
            useful = ((most[:, None] >= least) & (fewest[:, None] <= high)).any(axis=1)
            for i in np.flatnonzero(useful):
                heapq.heappush(queue, (-most[i], fewest[i], level, first + int(i)))

        queue: list[tuple[float, float, int, int]] = []
        open_nodes(len(self.levels) - 1, 0, len(self.levels[-1][0]))
        while queue:
            most, fewest, level, node = heapq.heappop(queue)
            if not ((-most >= least) & (fewest <= high)).any():
                continue
            if level:
                open_nodes(level - 1, node * FANOUT, (node + 1) * FANOUT)
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            score = self.vectors[rows] @ query
            fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != own_id)
            inside = fits & (score >= least[:, None]) & (score <= high[:, None])
            for window in np.flatnonzero(inside.any(axis=1)):
                at = inside[window]
                best[window] = sorted(best[window] + list(zip(
                    (-score[at]).astype(np.int64).tolist(), self.ids[rows][at].tolist())))[:k]
                if len(best[window]) == k:
                    least[window] = max(least[window], -best[window][-1][0])
        return best


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (batch.column(name) for name in ("id", "label", "v"))
    return (ids.to_numpy(), labels.to_numpy(),
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))


def _search(k: int, percents: tuple[int, int] | None):
    """Rows come sorted by shard and vector length, those to search before the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                             for name in ("shard", "dim", "asks")])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            found: tuple[list, list, list, list] = ([], [], [], [])
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                shard, dim, asks = keys[:, start]
                if (shard, dim) != now:
                    now, held, tree = (shard, dim), [], None
                if not asks:
                    held.append(_rows(part))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree, held = PackedTree(*(np.concatenate(x) for x in zip(*held))), []
                for id_, label, query, positive in zip(*_rows(part), part.column("targets").to_pylist()):
                    if percents:
                        # The whole scores whose hundredfold lies within these shares of the positive's.
                        low = np.array([-(-percents[0] * p // 100) for p in positive], np.float64)
                        high = np.array([percents[1] * p // 100 for p in positive], np.float64)
                    else:
                        positive, low, high = [None], np.array([-np.inf]), np.array([np.inf])
                    for target, best in zip(positive, tree.search(query, id_, label, not percents, low, high, k)):
                        found[0].extend([id_] * len(best))
                        found[1].extend([target] * len(best))
                        found[2].extend(i for _, i in best)
                        found[3].extend(-s for s, _ in best)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                             names=["anchor_id", "target", "found_id", "score"])
    return run


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        percents: tuple[int, int] = (50, 95), id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives of every row where ``is_anchor`` holds, for each of its positives.

    Components are scaled by 256 and rounded down; a score is the inner product of
    these whole numbers. An anchor's positives are its best rows of the same label. A
    negative has another label and a score within ``percents`` of the positive's. Higher
    scores come first, ties by smaller id. Result: anchor_id, positive_id, rank
    (of the negative, from 1), negative_id, positive_score and negative_score. Where fewer
    rows qualify, all are returned.

    Rows with a NULL id, label or vector, and vectors that are empty or hold a NULL or a
    value that is not finite take no part; nor do vectors so long that products of
    whole numbers would not be exact (a sum of squares times the number of components of
    2**53 or more). Of rows that repeat an id one counts. Vectors of different lengths never meet.
    """
    scratch = Scratch(vectors, "hard-negatives")
    whole = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(SCALE * x))
    finite = F.forall(F.col(vector_col).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < 2.0**40))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = scratch.keep(
        vectors.where(usable)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("v"),
                F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .where(square * F.size("v") < 2.0**53)
        .groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r"))
        .select("id", "r.label", "r.v", "r.anchor", F.size("r.v").alias("dim")))
    shards = math.ceil(rows.count() / SHARD_ROWS) or 1
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "found_id")

    def best(queries: DataFrame, k: int, within: tuple[int, int] | None) -> DataFrame:
        """The queries' best rows over all shards, ranked from 1."""
        columns = ["shard", "dim", "asks", "id", "label", "v", "targets"]
        searched = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "dim",
                               F.lit(False).alias("asks"), "id", "label", "v",
                               F.lit(None).cast("array<long>").alias("targets"))
        asking = (queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .withColumn("asks", F.lit(True)))
        return (searched.unionByName(asking.select(*columns)).repartition("shard")
                .sortWithinPartitions("shard", "dim", "asks").mapInArrow(_search(k, within), FOUND)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))

    anchors = rows.where("anchor")
    chosen = scratch.keep(best(anchors.withColumn("targets", F.lit(None).cast("array<long>")), positives, None)
                          .select("anchor_id", F.col("found_id").alias("positive_id"),
                                  F.col("score").alias("positive_score")))
    targets = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("targets"))
    near = best(anchors.join(targets, "id"), negatives, percents).select(
        "anchor_id", F.col("target").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return chosen.join(near, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
