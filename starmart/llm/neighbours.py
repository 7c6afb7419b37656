"""Nearest neighbours by inner product, with a pruned graph per shard of vectors.

A shard's graph is built by inserting vectors in batches: a greedy search from
the entry point proposes neighbours, and pruning drops a neighbour if a closer
one lies much nearer to it, which keeps short and long edges in all directions.
Every query then walks every shard's graph with a beam, and the shards' best
are merged by their exact products. Equal vectors are one node.

One more coordinate per vector makes all vectors of a shard equally long, so
that the nearest by distance is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.star_store import checkpointed

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
BATCH = 512
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAX = 1.2


class PrunedGraph:
    """A directed graph over the rows of ``points``; edges of -1 are free places."""

    def __init__(self, points: np.ndarray, edges: np.ndarray | None = None, entry: int = 0):
        self.points = points
        self.norms = np.einsum("ij,ij->i", points, points)
        self.edges = edges
        self.entry = entry

    @classmethod
    def build(cls, points: np.ndarray) -> PrunedGraph:
        rng = np.random.default_rng(3)
        n = len(points)
        graph = cls(points, entry=int(np.argmin(((points - points.mean(axis=0))**2).sum(axis=1))))
        graph.edges = rng.integers(0, n, (n, DEGREE)).astype(np.int32)
        graph.edges[:, DEGREE // 4:] = -1
        graph.edges[graph.edges == np.arange(n)[:, None]] = -1
        for relax in (1.0, RELAX):
            for batch in np.array_split(rng.permutation(n), -(-n // BATCH)):
                near, _ = graph.search(points[batch], BUILD_BEAM)
                proposed = np.concatenate([near, graph.edges[batch]], axis=1)
                graph.edges[batch] = graph.prune(batch, proposed, relax)
                graph._link_back(batch, relax)
        return graph

    def _distances(self, to: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own norm, of each row's ids."""
        product = np.matmul(self.points[ids], to[:, :, None])[:, :, 0]
        return np.where(ids < 0, np.inf, self.norms[ids] - 2 * product)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points met on a greedy walk, nearest first."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int32)
        ids[:, 0] = self.entry
        far = self._distances(queries, ids)
        done = ids < 0
        seen = np.zeros((len(queries), len(self.points)), bool)
        seen[:, self.entry] = True
        while True:
            open_far = np.where(done, np.inf, far)
            pick = open_far.argmin(axis=1)
            live = rows[np.isfinite(open_far[rows, pick])]
            if not len(live):
                order = np.argsort(far, axis=1, kind="stable")
                return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
            done[live, pick[live]] = True
            found = self.edges[ids[live, pick[live]]]
            found = np.where(seen[live[:, None], found], -1, found)
            seen[live[:, None], np.maximum(found, 0)] |= found >= 0
            both = np.concatenate([ids[live], found], axis=1)
            both_far = np.concatenate([far[live], self._distances(queries[live], found)], axis=1)
            both_done = np.concatenate([done[live], found < 0], axis=1)
            best = np.argpartition(both_far, beam - 1, axis=1)[:, :beam]
            ids[live] = np.take_along_axis(both, best, 1)
            far[live] = np.take_along_axis(both_far, best, 1)
            done[live] = np.take_along_axis(both_done, best, 1)

    def prune(self, owners: np.ndarray, proposed: np.ndarray, relax: float) -> np.ndarray:
        """Up to DEGREE of the proposed neighbours of each owner, in different directions."""
        proposed = np.sort(np.where(proposed == owners[:, None], -1, proposed), axis=1)
        proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
        own = self.points[owners]
        far = self._distances(own, proposed) + self.norms[owners][:, None]
        kept = np.full((len(owners), DEGREE), -1, np.int32)
        rows = np.arange(len(owners))
        vectors, norms = self.points[proposed], self.norms[proposed]
        apart = norms[:, :, None] + norms[:, None] - 2 * (vectors @ vectors.transpose(0, 2, 1))
        left = far.copy()
        for place in range(DEGREE):
            pick = left.argmin(axis=1)
            live = np.isfinite(left[rows, pick])
            if not live.any():
                break
            kept[live, place] = proposed[rows, pick][live]
            left[relax * relax * apart[rows, pick] <= far] = np.inf
            left[rows, pick] = np.inf
        return kept

    def _link_back(self, batch: np.ndarray, relax: float) -> None:
        source = np.repeat(batch, DEGREE)
        target = self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, start, n = np.unique(target, return_index=True, return_counts=True)
        incoming = np.full((len(owners), int(n.max(initial=0))), -1, np.int32)
        incoming[np.repeat(np.arange(len(owners)), n), np.arange(len(target)) - np.repeat(start, n)] \
            = source
        # Where all fit, they are added; only crowded points are pruned.
        wanted = -np.sort(-np.concatenate([self.edges[owners], incoming], axis=1), axis=1)
        wanted[:, 1:][wanted[:, 1:] == wanted[:, :-1]] = -1
        crowded = (wanted >= 0).sum(axis=1) > DEGREE
        self.edges[owners[~crowded]] = -np.sort(-wanted[~crowded], axis=1)[:, :DEGREE]
        for part in np.array_split(np.flatnonzero(crowded), -(-int(crowded.sum()) // BATCH) or 1):
            if len(part):
                self.edges[owners[part]] = self.prune(owners[part], wanted[part], relax)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) \
        else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _equal_length(vectors: np.ndarray) -> np.ndarray:
    norms = (vectors**2).sum(axis=1)
    rest = np.sqrt(np.maximum(norms.max() - norms, 0))
    scale = 1 / np.sqrt(norms.max())
    return (np.concatenate([vectors, rest[:, None]], axis=1) * scale).astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    vectors = _matrix(table.column("v"))
    graph = PrunedGraph.build(_equal_length(vectors))
    ids = table.column("ids").combine_chunks()
    return pa.table({"dim": table.column("dim")[:1], "part": table.column("part")[:1], "entry": pa.array([graph.entry], pa.int32()),
                     "vectors": pa.array([vectors.tobytes()], pa.binary()),
                     "edges": pa.array([graph.edges.tobytes()], pa.binary()),
                     "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _pack(table: pa.Table) -> pa.Table:
    return pa.table({"dim": table.column("dim")[:1],
                     "queries": pa.array([_matrix(table.column("v")).tobytes()], pa.binary()),
                     "reps": pa.array([table.column("rep").to_pylist()], pa.list_(pa.int64()))})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dim, entry, vectors, edges, ids, queries, reps = (c[row].as_py() for c in batch.columns)
                vectors = np.frombuffer(vectors).reshape(-1, dim)
                queries = np.frombuffer(queries).reshape(-1, dim)
                graph = PrunedGraph(_equal_length(vectors),
                                    np.frombuffer(edges, np.int32).reshape(-1, DEGREE), entry)
                out: tuple[list, list, list] = ([], [], [])
                for start in range(0, len(queries), BATCH):
                    part = queries[start:start + BATCH]
                    size = np.sqrt((part**2).sum(axis=1, keepdims=True))
                    flat = np.concatenate([part / size, np.zeros_like(size)], axis=1)
                    found, _ = graph.search(flat.astype(np.float32), max(SEARCH_BEAM, 2 * k))
                    for rep, q, near in zip(reps[start:], part, found):
                        near = near[near >= 0]
                        products = (vectors[near] * q).sum(axis=1)
                        hits = sorted((-p, i) for p, n in zip(products.tolist(), near.tolist())
                                      for i in ids[n])[:k]
                        out[0].extend([rep] * len(hits))
                        out[1].extend(i for _, i in hits)
                        out[2].extend(-p for p, _ in hits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                     pa.array(out[2], pa.float64())], names=["rep", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``is_query`` holds.

    Result: query_id, rank (from 1), vec_id and score (the product, in double
    precision); equal scores are ranked by id. A row is no neighbour of its own
    id; with fewer other rows than ``k`` all are returned. Rows with a NULL id, and
    vectors that are NULL, empty, zero or hold a NULL or a value that is not
    finite take no part. Vectors of different lengths are never compared.
    """
    v = F.col(vector_col).cast("array<double>")
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), v.alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("vec_id is not null and exists(v, x -> x <> 0) and "
                   "forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
            .distinct())
    # Ties go to smaller ids, so of equal vectors k + 1 ids are all that a result can hold.
    first = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    nodes = checkpointed(rows.select("v", "vec_id").withColumn("n", first).where(F.col("n") <= k + 1)
                         .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                         .withColumn("dim", F.size("v")))
    asked = rows.where("asks").select("v", F.col("vec_id").alias("query_id"))
    blocks = checkpointed(asked.groupBy("v").agg(F.min("query_id").alias("rep"))
                          .withColumn("dim", F.size("v")))

    def dealt(frame: DataFrame, parts: int) -> DataFrame:
        return frame.withColumn("part", F.pmod(F.xxhash64("v"), F.lit(parts)))

    shards, query_blocks = -(-nodes.count() // SHARD_VECTORS) or 1, -(-blocks.count() // QUERY_BLOCK) or 1
    index = checkpointed(dealt(nodes, shards).groupBy("dim", "part").applyInArrow(
        _build, "dim int, part long, entry int, vectors binary, edges binary, ids array<array<long>>"))
    packed = dealt(blocks, query_blocks).groupBy("dim", "part").applyInArrow(
        _pack, "dim int, queries binary, reps array<long>")
    # Every shard moves once; only the small blocks of queries are sent to each of them.
    packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    at_shard = [frame.repartition(shards, "dim", "part") for frame in (index, packed)]
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    # Each row of this join is one block of queries on one shard.
    near = (at_shard[0].join(at_shard[1], ["dim", "part"])
            .select("dim", "entry", "vectors", "edges", "ids", "queries", "reps")
            .mapInArrow(_search(k + 1), "rep long, vec_id long, score double")
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return (asked.join(blocks.select("v", "rep"), "v").select("query_id", "rep").join(near, "rep")
            .where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
