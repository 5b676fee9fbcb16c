"""Nearest-neighbour search over robust-pruned directed graphs, one graph per shard of vectors.

Vectors are inserted in growing batches. A beam search over the graph so far proposes neighbours for
each new vector; pruning keeps the nearest one, drops the proposals that it is clearly closer to, and
goes on with the next, so the edges that stay point in different directions. All steps run on whole
batches of vectors in numpy. Every shard's graph is searched for every query, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_table

NEIGHBOURS = 10
QUERY_EVERY = 100
ROWS_PER_SHARD = 8192
DEGREE = 32
BEAM = 64
RELAXATION = 1.2
SEARCH_BATCH = 512


def _squared(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its own row of ids; infinite where an id is -1."""
    apart = vectors[ids] - points[:, None, :]
    found = np.einsum("ijk,ijk->ij", apart, apart)
    found[ids < 0] = np.inf
    return found


def entry_points(graph: np.ndarray, nodes: np.ndarray, starts: list[int]) -> list[int]:
    """``starts`` and one more node for every part of the graph that they do not lead to."""
    seen = np.zeros(len(graph), dtype=bool)

    def visit(node: int) -> None:
        edge = np.array([node])
        while len(edge):
            seen[edge] = True
            near = np.unique(graph[edge])
            edge = near[(near >= 0) & ~seen[near]]

    for start in starts:
        visit(start)
    found = list(starts)
    for node in nodes:
        if not seen[node]:
            found.append(int(node))
            visit(node)
    return found


def beam_search(vectors: np.ndarray, graph: np.ndarray, starts: list[int], points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and squared distances of the ``beam`` nearest vectors met from each point's nearest starts, nearest first."""
    count = len(points)
    ids = np.full((count, beam), -1, dtype=np.int64)
    far = np.full((count, beam), np.inf)
    done = np.zeros((count, beam), dtype=bool)
    first = min(len(starts), max(1, beam // 4))
    entries = np.array(starts)
    apart = np.stack([((points - vectors[s]) ** 2).sum(axis=1) for s in starts], axis=1)
    order = np.argsort(apart, axis=1, kind="stable")[:, :first]
    ids[:, :first], far[:, :first] = entries[order], np.take_along_axis(apart, order, axis=1)
    active = np.arange(count)
    while len(active):
        waiting = ~done[active] & (ids[active] >= 0)
        going = waiting.any(axis=1)
        active, waiting = active[going], waiting[going]
        if not len(active):
            break
        at = waiting.argmax(axis=1)  # rows are sorted, so the first one waiting is the nearest
        done[active, at] = True
        near = graph[ids[active, at]].copy()
        near[(near[:, :, None] == ids[active][:, None, :]).any(axis=2)] = -1
        all_ids = np.concatenate([ids[active], near], axis=1)
        all_far = np.concatenate([far[active], _squared(vectors, near, points[active])], axis=1)
        all_done = np.concatenate([done[active], near < 0], axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        ids[active], far[active], done[active] = (np.take_along_axis(x, best, axis=1) for x in (all_ids, all_far, all_done))
        ids[active] = np.where(np.isinf(far[active]), -1, ids[active])
    return ids, far


def robust_prune(
    vectors: np.ndarray, owners: np.ndarray, ids: np.ndarray, far: np.ndarray, degree: int, relaxation: float
) -> np.ndarray:
    """For each owner and its proposals (at squared distances ``far``), up to ``degree`` diverse ones; -1 fills up."""
    points = vectors[ids] - vectors[owners][:, None, :]  # seen from the owner, close vectors stay apart in rounding
    norms = np.einsum("ijk,ijk->ij", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    left = np.where(ids < 0, np.inf, far)
    chosen = np.full((len(ids), degree), -1, dtype=np.int64)
    rows = np.arange(len(ids))
    for k in range(degree):
        pick = left.argmin(axis=1)
        open_ = np.isfinite(left[rows, pick])
        if not open_.any():
            break
        chosen[open_, k] = ids[rows, pick][open_]
        covered = relaxation**2 * between[rows, pick] <= far
        covered[rows, pick] = True
        left[covered] = np.inf
    return chosen


def build_graph(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxation: float = RELAXATION) -> tuple[np.ndarray, list[int]]:
    """The graph of distinct vectors (a row of out-neighbours each, filled up with -1) and its starts.

    Far clusters can lose all edges from outside to nearer neighbours. Each such part has a start of its own.
    """
    count = len(vectors)
    graph = np.full((count, degree), -1, dtype=np.int64)
    centre = vectors.mean(axis=0, keepdims=True)
    start = int(((vectors - centre) ** 2).sum(axis=1).argmin())
    order = np.random.default_rng(0).permutation(count)
    order = np.concatenate([[start], order[order != start]])
    at, starts = 1, [start]
    while at < count:
        new = order[at : at + min(at, SEARCH_BATCH)]
        ids, far = beam_search(vectors, graph, starts, vectors[new], beam)
        graph[new] = robust_prune(vectors, new, ids, far, degree, relaxation)
        _link_back(vectors, graph, new, degree, relaxation)
        at += len(new)
        starts = entry_points(graph, order[:at], [start])
    return graph, starts


def _link_back(vectors: np.ndarray, graph: np.ndarray, new: np.ndarray, degree: int, relaxation: float) -> None:
    """Give every neighbour of a new vector an edge back, pruning those that get too many."""
    sources, targets = np.repeat(new, degree), graph[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    apart = ((vectors[sources] - vectors[targets]) ** 2).sum(axis=1)
    order = np.lexsort((apart, targets))
    sources, targets = sources[order], targets[order]
    owners, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    nearest = place < degree
    offered = np.full((len(owners), degree), -1, dtype=np.int64)
    offered[np.repeat(np.arange(len(owners)), counts)[nearest], place[nearest]] = sources[nearest]
    ids = np.concatenate([graph[owners], offered], axis=1)
    far = _squared(vectors, ids, vectors[owners])
    order = np.argsort(far, axis=1, kind="stable")
    ids, far = np.take_along_axis(ids, order, axis=1), np.take_along_axis(far, order, axis=1)
    full = (ids >= 0).sum(axis=1) > degree
    graph[owners[~full]] = ids[~full, :degree]
    if full.any():
        graph[owners[full]] = robust_prune(vectors, owners[full], ids[full], far[full], degree, relaxation)


class ShardIndex:
    """The graph of one shard. Equal vectors are one node with all their ids."""

    def __init__(self, vec_ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(vec_ids, kind="stable")
        self.vec_ids = vec_ids[order]
        self.vectors, node = np.unique(vectors[order].astype(np.float64), axis=0, return_inverse=True)
        self.members = np.argsort(node.ravel(), kind="stable")
        self.first = np.concatenate([[0], np.cumsum(np.bincount(node.ravel(), minlength=len(self.vectors)))])
        self.graph, self.starts = build_graph(self.vectors)

    def nearest(self, query_ids: np.ndarray, points: np.ndarray, count: int) -> Iterator[tuple[int, int, float]]:
        """(query, vec_id, distance) of the ``count`` nearest found, other than the query itself."""
        for at in range(0, len(points), SEARCH_BATCH):
            batch = points[at : at + SEARCH_BATCH].astype(np.float64)
            found, _ = beam_search(self.vectors, self.graph, self.starts, batch, max(BEAM, 2 * count))
            for query, point, nodes in zip(query_ids[at : at + SEARCH_BATCH], batch, found):
                nodes = nodes[nodes >= 0]
                exact = np.sqrt(((self.vectors[nodes] - point) ** 2).sum(axis=1))
                hits = [
                    (distance, vec_id)
                    for distance, node in zip(exact, nodes)
                    for vec_id in self.vec_ids[self.members[self.first[node] : min(self.first[node + 1], self.first[node] + count + 1)]]
                    if vec_id != query
                ]
                for distance, vec_id in sorted(hits)[:count]:
                    yield query, vec_id, distance


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is there, finite in all components and not all zero."""
    broken = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & ~broken & F.exists(column, lambda x: x != 0))


def search(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank, vec_id, score (Euclidean).

    Both tables have vec_id and embedding. Unusable vectors take no part, and vectors are compared
    with those of their own length only. Ties go to the smaller vec_id. A query is never its own
    neighbour. Each task holds one shard's vectors and graph and a block of queries at a time.
    """
    columns = ["vec_id", "embedding"]
    vectors, queries = usable(vectors).select(*columns), usable(queries).select(*columns)
    shards = max(1, -(-vectors.count() // rows_per_shard))
    key = lambda number: (F.size("embedding").cast("long") * shards + number).alias("shard")
    spread = vectors.select(key(F.pmod(F.xxhash64("vec_id"), F.lit(shards))), F.lit(False).alias("is_query"), *columns)
    asked = queries.withColumn("_n", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(
        key(F.col("_n")), F.lit(True).alias("is_query"), *columns
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, index, ids, points = None, None, [], []
        for batch in batches:
            shard, is_query = batch.column("shard").to_numpy(), batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(is_query.astype(int)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(shard)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                values = part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1)
                own = part.column("vec_id").to_numpy()
                if shard[start] != current:
                    current, index, ids, points = shard[start], None, [], []
                if not is_query[start]:
                    ids.append(own)
                    points.append(values)
                    continue
                if index is None and ids:
                    index, ids, points = ShardIndex(np.concatenate(ids), np.concatenate(points)), [], []
                if index is not None:
                    rows = list(index.nearest(own, values, count))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                        ["query_id", "vec_id", "score"],
                    )

    found = (
        spread.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
        .mapInArrow(run, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all vectors for the ten nearest of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
