"""Nearest neighbours by inner product, with a vantage-point tree for each shard.

Inner products do not obey the triangle inequality. One more coordinate brings
all vectors of a shard to the same length; among them the largest inner product
with a query is the smallest distance to it. A tree parts its vectors by their
distance to a vantage point, and the triangle inequality tells which parts
cannot hold anything near enough.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

#: Vectors in a shard, queries in a block and vectors in a leaf of a tree.
SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS = 16_384, 2_048, 256

#: Different vectors kept beyond those asked for, as their products may tie. If even
#: more do, the tree is searched again for all of them, for so many queries at a time.
SPARE, TIED_QUERIES = 11, 256


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the rows of both, summed from the first component to the last, so that
    equal vectors always give equal products."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


@dataclass
class Part:
    """A node: rows ``first`` to ``last`` of the tree's order, two nodes below it
    or none, and the range of distances from its vantage point to each of them."""

    first: int
    last: int
    vantage: np.ndarray | None = None
    below: tuple[tuple[Part, float, float], ...] = ()


class VantagePointTree:
    """Distinct vectors of a shard, each with the smallest ids that have it."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        vectors = np.ascontiguousarray(vectors, np.float64) + 0.0  # no negative zeros
        rows = vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        order = np.lexsort((ids, group))
        begins = np.searchsorted(group[order], np.arange(len(first)))
        # More than ``keep`` copies of one vector are never among the nearest.
        place = np.arange(len(order)) - begins[group[order]]
        order = order[place < keep]
        self.ids, self.group = ids[order], group[order]
        self.begins = np.searchsorted(self.group, np.arange(len(first) + 1))
        self.vectors = vectors[first]
        lengths = (self.vectors**2).sum(1)
        self.length = float(np.sqrt(lengths.max()))
        self._points = np.column_stack([self.vectors, np.sqrt(np.maximum(self.length**2 - lengths, 0))])
        self._order = np.arange(len(first))
        self.root = self._split(0, len(first), np.random.default_rng(len(first)))
        del self._points

    def _split(self, first: int, last: int, random: np.random.Generator) -> Part:
        if last - first <= LEAF_ROWS:
            return Part(first, last)
        own = self._order[first:last]
        vantage = self._points[random.choice(own)]
        distance = np.sqrt(((self._points[own] - vantage) ** 2).sum(1))
        by_distance = np.argsort(distance, kind="stable")
        self._order[first:last], distance = own[by_distance], distance[by_distance]
        half = (last - first) // 2
        inner, outer = self._split(first, first + half, random), self._split(first + half, last, random)
        below = (inner, distance[0], distance[half - 1]), (outer, distance[half], distance[-1])
        return Part(first, last, vantage, below)

    def _scaled(self, queries: np.ndarray) -> np.ndarray:
        return queries * (self.length / np.sqrt((queries**2).sum(1)))[:, None]

    def _distance(self, products: np.ndarray) -> np.ndarray:
        """Of scaled queries to points with these inner products."""
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * products, 0))

    def _least(self, part: Part, scaled: np.ndarray) -> np.ndarray:
        """The least possible distance of each query to the two parts below."""
        to_vantage = self._distance(scaled @ part.vantage[:-1])
        return np.stack([np.maximum(np.maximum(low - to_vantage, to_vantage - high), 0) for _, low, high in part.below])

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` distinct vectors nearest to every query (-1 where there are
        fewer) and their products with the scaled query. A part is left out if
        ``factor`` times its least possible distance exceeds that of the k-th vector
        found; with 1 nothing is missed."""
        scaled = self._scaled(queries)
        best = np.full((len(queries), k), -np.inf)
        where = np.full((len(queries), k), -1)

        def visit(part: Part, active: np.ndarray) -> None:
            if not len(active):
                return
            if part.vantage is None:
                own = self._order[part.first : part.last]
                products = scaled[active] @ self.vectors[own].T
                better = products.max(1) > best[active, -1]
                active, products = active[better], products[better]
                both = np.concatenate([best[active], products], 1)
                names = np.concatenate([where[active], np.broadcast_to(own, products.shape)], 1)
                top = np.argsort(-both, 1, kind="stable")[:, :k]
                best[active] = np.take_along_axis(both, top, 1)
                where[active] = np.take_along_axis(names, top, 1)
                return
            least = self._least(part, scaled[active])
            inner_first = least[0] <= least[1]
            for turn in (True, False):
                for side, first_here in ((0, inner_first), (1, ~inner_first)):
                    mine = first_here == turn
                    near = least[side] * factor <= self._distance(best[active, -1]) * (1 + 1e-9) + 1e-9
                    visit(part.below[side][0], active[mine & near])

        visit(self.root, np.arange(len(queries)))
        return where, best

    def search_tied(self, queries: np.ndarray, floor: np.ndarray, k: int, factor: float) -> np.ndarray:
        """Of all distinct vectors whose product with the scaled query reaches its
        ``floor``, the ``k`` with the largest inner product, ties to the smaller id."""
        scaled, reach = self._scaled(queries), self._distance(floor) * (1 + 1e-9) + 1e-9
        query, group, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        parts = [(self.root, np.arange(len(queries)))]
        while parts:
            part, active = parts.pop()
            if part.vantage is not None:
                near = self._least(part, scaled[active]) * factor <= reach[active]
                parts += [(below, active[n]) for (below, _, _), n in zip(part.below, near) if n.any()]
                continue
            own = self._order[part.first : part.last]
            q, v = np.nonzero(scaled[active] @ self.vectors[own].T >= floor[active, None])
            q, v = active[q], own[v]
            query, group = np.concatenate([query, q]), np.concatenate([group, v])
            score = np.concatenate([score, inner_products(queries[q], self.vectors[v])])
            order = np.lexsort((self.ids[self.begins[group]], -score, query))
            query, group, score = query[order], group[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, group, score = query[top], group[top], score[top]
        where = np.full((len(queries), k), -1)
        where[query, np.arange(len(query)) - np.searchsorted(query, query)] = group
        return where

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
        """Query, id and inner product of the ``k`` rows nearest to each query, ties
        to the smaller id, the query's own row left out."""
        found, products = self.search(queries, k + 1 + SPARE, factor)
        # Vectors beyond those found may tie with the last one that counts.
        floor = products[:, k] - 8 * queries.shape[1] * np.finfo(float).eps * self.length**2
        tied = np.flatnonzero((found[:, -1] >= 0) & (products[:, -1] >= floor))
        for at in range(0, len(tied), TIED_QUERIES):
            some = tied[at : at + TIED_QUERIES]
            found[some] = -1
            found[some, : k + 1] = self.search_tied(queries[some], floor[some], k + 1, factor)
        query, column = np.nonzero(found >= 0)
        group = found[query, column]
        n = self.begins[group + 1] - self.begins[group]
        query = np.repeat(query, n)
        row = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.begins[group], n)
        other = self.ids[row] != query_ids[query]
        query, row = query[other], row[other]
        score = inner_products(queries[query], self.vectors[self.group[row]])
        order = np.lexsort((self.ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        return query_ids[query[top]], self.ids[row[top]], score[top]


def _matrix(vectors: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in getattr(vectors, "chunks", [vectors])])
    return flat.reshape(len(vectors), -1).astype(kind)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, factor: float = 1.0) -> DataFrame:
    """For every row of ``vectors`` (``vec_id``, ``embedding``) that ``queries`` holds
    for: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    other rows with the largest inner product, ties to the smaller id.

    Unusable vectors (see ``usable``) take no part. All vectors have one length.
    ``factor`` 1 is exact; a larger one leaves out more of the trees.
    """
    rows = vectors.select("vec_id", "embedding", queries.alias("is_query")).filter(usable(F.col("embedding")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))

    def build(table: pa.Table) -> pa.Table:
        tree = VantagePointTree(table["vec_id"].to_numpy(), _matrix(table["embedding"]), k + 1)
        return pa.table({"shard": [table["shard"][0].as_py()], "packed": [pickle.dumps(tree)]})

    def pack(table: pa.Table) -> pa.Table:
        queries = table["vec_id"].to_numpy(), _matrix(table["embedding"], table["embedding"].type.value_type.to_pandas_dtype())
        return pa.table({"block": [table["block"][0].as_py()], "packed": [pickle.dumps(queries)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each tree is followed by all blocks of queries for its shard."""
        shard, tree = None, None
        for batch in batches:
            for at, is_tree, packed in zip(batch["shard"], batch["is_tree"], batch["packed"]):
                if is_tree.as_py():
                    shard, tree = at, pickle.loads(packed.as_py())
                    continue
                if at != shard:  # no vector fell into this shard
                    continue
                ids, queries = pickle.loads(packed.as_py())
                found = tree.nearest(ids, queries.astype(np.float64), k, factor)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    trees = rows.select("vec_id", "embedding", part(shards).alias("shard")).groupBy("shard").applyInArrow(build, "shard bigint, packed binary")
    packed = (
        rows.filter("is_query")
        .select("vec_id", "embedding", part(blocks).alias("block"))
        .groupBy("block")
        .applyInArrow(pack, "block bigint, packed binary")
        .withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))
    )
    found = (
        trees.select("shard", F.lit(True).alias("is_tree"), "packed")
        .union(packed.select("shard", F.lit(False), "packed"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", F.desc("is_tree"))
        .mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth stored embedding."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
