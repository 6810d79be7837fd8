"""Approximate nearest neighbours by inner product, over a graph index in shards.

Vectors are dealt into shards by id. Each shard is a navigable small world: a few points on
the upper levels to come near, all points on the lowest, each linked to diverse near ones. The
links are flat arrays, so a shard is one row of a table. Every block of queries walks every
shard, and the shards' best are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svmframe.llm.common import map_arrow, stored

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEVEL_RATIO = 16
LINKS = 24
#: Points kept in view while walking the lowest level.
BEAM = 128


def _links(x: np.ndarray, m: int = LINKS) -> np.ndarray:
    """Neighbours of each point among ``x``: near, but not all in one direction; -1 pads.

    Half the places go to links that other points have to this one, so every point is found.
    """
    n = len(x)
    near = min(n - 1, 2 * m)
    out = np.full((n, 2 * m), -1, np.int32)
    if near < 1:
        return out
    for at in range(0, n, 512):
        rows = np.arange(at, min(at + 512, n))
        sims = x[rows] @ x.T
        sims[np.arange(len(rows)), rows] = -np.inf
        top = np.argpartition(-sims, near - 1, axis=1)[:, :near]
        own = np.take_along_axis(sims, top, 1)
        order = np.argsort(-own, axis=1, kind="stable")
        top, own = np.take_along_axis(top, order, 1), np.take_along_axis(own, order, 1)
        between = np.einsum("aid,ajd->aij", x[top], x[top], optimize=True)
        # A candidate stays while it is nearer to the point than to any that stayed before it.
        kept = np.zeros(top.shape, bool)
        worst = np.full(top.shape, -np.inf, x.dtype)
        for j in range(near):
            kept[:, j] = own[:, j] > worst[:, j]
            worst = np.where(kept[:, j : j + 1], np.maximum(worst, between[:, :, j]), worst)
        rank = np.where(kept, 0, near) + np.arange(near)  # the nearest others fill the rest
        best = np.take_along_axis(top, np.argsort(rank, axis=1)[:, :m], 1)
        out[rows, : best.shape[1]] = best
    source = np.repeat(np.arange(n, dtype=np.int32), m)
    target = out[:, :m].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < m
    out[target[fits], m + place[fits]] = source[fits]
    return out


class Graph:
    """One shard: distinct vectors in random order, and the links of each level.

    The first points are those of the upper levels. Vectors get one more dimension that makes
    them equally long, so that the nearest in angle has the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray]):
        self.vectors, self.links = vectors, links

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        x = vectors.astype(np.float32)
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        x = np.c_[x, np.sqrt(np.maximum(lengths.max() - lengths, 0)).astype(np.float32)]
        sizes = [len(x)]
        while sizes[-1] > 4 * LEVEL_RATIO:
            sizes.append(sizes[-1] // LEVEL_RATIO)
        return cls(x, [_links(x[:n]) for n in sizes])

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """The ``beam`` points found nearest to each query; -1 pads."""
        q = np.c_[queries.astype(np.float32), np.zeros(len(queries), np.float32)]
        top = len(self.links[-1])
        found = np.argmax(q @ self.vectors[:top].T, axis=1)[:, None]
        for links in self.links[-2:0:-1]:
            found = self._walk(q, links, found, 8)
        return self._walk(q, self.links[0], found, beam)

    def _walk(self, q: np.ndarray, links: np.ndarray, begin: np.ndarray, beam: int, step: int = 4) -> np.ndarray:
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(links) + 1), bool)  # the last place is for padding
        seen[:, -1] = True
        seen[rows, begin] = True
        ids = np.full((len(q), beam), -1, np.int32)
        ids[:, : begin.shape[1]] = begin[:, :beam]
        sims = np.where(ids >= 0, np.einsum("qd,qkd->qk", q, self.vectors[ids]), -np.inf)
        done = ids < 0
        live = np.arange(len(q))
        while len(live):
            open_ = np.where(done[live], -np.inf, sims[live])
            pick = np.argpartition(-open_, min(step, beam) - 1, axis=1)[:, :step]
            real = np.take_along_axis(open_, pick, 1) > -np.inf
            some = real.any(1)
            live, pick, real = live[some], pick[some], real[some]
            if not len(live):
                break
            done[live[:, None], pick] = True
            new = np.where(real[:, :, None], links[ids[live[:, None], pick]], -1).reshape(len(live), -1)
            new.sort(axis=1)
            again = np.zeros(new.shape, bool)
            again[:, 1:] = new[:, 1:] == new[:, :-1]
            new[again | seen[live[:, None], new]] = -1
            seen[live[:, None], new] = True
            near = np.where(new >= 0, np.einsum("qd,qkd->qk", q[live], self.vectors[new]), -np.inf)
            all_ids, all_sims = np.c_[ids[live], new], np.c_[sims[live], near]
            all_done = np.c_[done[live], new < 0]
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[live], sims[live] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            done[live] = np.take_along_axis(all_done, best, 1)
        return ids


def _usable(vectors: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & (F.size(v) == dims) & finite & F.exists(v, lambda x: x != 0))
    return rows.select(F.col(id_col).cast("bigint").alias("id"), v.alias("vector"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, dims: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries``, its ``k`` nearest rows of ``vectors`` with another id.

    The nearest have the largest inner product; the score is that product of the original
    vectors in double precision, and ties go to the smaller id. Rows without an id, and vectors
    that are null, zero, not ``dims`` long, or hold null or non-finite values take no part. Every
    other row is indexed; of equal vectors in a shard, the ``k + 1`` smallest ids can be results,
    which is all that ties allow. Of queries with equal ids, one is asked (the smallest vector).

    Returns ``query_id, rank`` (from 1)``, vec_id, score``.
    """
    base = _usable(vectors, id_col, vector_col, dims)
    asked = _usable(queries, id_col, vector_col, dims).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-base.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def build(_, table):
        ids = table.column("id").to_numpy()
        x = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], np.ascontiguousarray(x[order]) + 0.0  # -0.0 and 0.0 are equal
        _, first, which = np.unique(x.view(np.dtype((np.void, 8 * dims))).ravel(), return_index=True, return_inverse=True)
        mixed = np.random.default_rng(11).permutation(len(first))
        point = np.argsort(mixed)[which.ravel()]
        x = x[first[mixed]]
        graph = Graph.build(x)
        member = np.argsort(point, kind="stable")
        place = np.arange(len(member)) - np.searchsorted(point[member], point[member])
        member = member[place <= k]
        made = {
            "shard": table.column("shard")[:1].combine_chunks(), "vectors": pa.array([x.tobytes()]), "ids": pa.array([ids[member].tobytes()]),
            "points": pa.array([point[member].astype(np.int32).tobytes()]), "links": pa.array([[a.tobytes() for a in graph.links]], pa.list_(pa.binary())),
        }
        return pa.table(made)

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = base.withColumn("shard", shard)
    index = stored(dealt.groupBy("shard").applyInArrow(build, "shard int, vectors binary, ids binary, points binary, links array<binary>"), "vector-index")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    questions = asked.withColumn("block", block).groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    work = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(questions, "block")

    def search(batch):
        for i in range(batch.num_rows):
            raw = {c: batch.column(c)[i].as_py() for c in ("vectors", "ids", "points", "links")}
            x = np.frombuffer(raw["vectors"]).reshape(-1, dims)
            ids, points = np.frombuffer(raw["ids"], np.int64), np.frombuffer(raw["points"], np.int32)
            graph = Graph(np.c_[x.astype(np.float32), np.zeros(len(x), np.float32)], [np.frombuffer(a, np.int32).reshape(-1, 2 * LINKS) for a in raw["links"]])
            part = batch.column("asked").slice(i, 1).flatten()
            own, q = part.field("id").to_numpy(), part.field("vector").flatten().to_numpy().reshape(-1, dims)
            edge = np.searchsorted(points, np.arange(len(x) + 1))
            for at in range(0, len(q), 256):
                yield _best(q[at : at + 256], own[at : at + 256], graph.search(q[at : at + 256], max(BEAM, 2 * k)), x, ids, edge, k)

    pairs = shards * blocks
    found = map_arrow(work.repartition(pairs, "shard", "block"), search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(q: np.ndarray, own: np.ndarray, found: np.ndarray, x: np.ndarray, ids: np.ndarray, edge: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best rows of the points found for each query, scored exactly."""
    row, point = np.repeat(np.arange(len(q)), found.shape[1]), found.ravel()
    row, point = row[point >= 0], point[point >= 0]
    score = (q[row] * x[point]).sum(axis=1)
    count = edge[point + 1] - edge[point]
    at = np.arange(int(count.sum())) + np.repeat(edge[point] - (np.cumsum(count) - count), count)
    row, score, id_ = np.repeat(row, count), np.repeat(score, count), ids[at]
    other = id_ != own[row]
    row, score, id_ = row[other], score[other], id_[other]
    order = np.lexsort((id_, -score, row))
    row, score, id_ = row[order], score[order], id_[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    row = row[best]
    return pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(id_[best]), pa.array(score[best])], ["query_id", "vec_id", "score"])
