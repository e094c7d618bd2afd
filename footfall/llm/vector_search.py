"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt over shards of bounded size. Each shard builds a KD-tree with median splits and
tight bounding boxes. A query visits the boxes best first, by the largest product that a point of
the box could have, and stops when no box can reach its k-th score. Queries first search one shard
each; the k-th score found there goes with them to the others, which then mostly stop early.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.common import staged

SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
LEAF_ROWS = 256
SCALE = 1024
_FOUND = "query_id bigint, vec_id bigint, score bigint"


class KDTree:
    """Median splits on the widest side; every node has the tight box of its points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        order, self.low, self.high, self.span, self.below = np.arange(len(ids)), [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            start, end, parent = waiting.pop()
            rows = order[start:end]
            inside = points[rows]
            node = len(self.span)
            self.low.append(inside.min(axis=0))
            self.high.append(inside.max(axis=0))
            self.span.append((start, end))
            self.below.append([])
            if parent is not None:
                self.below[parent].append(node)
            if end - start > LEAF_ROWS:
                side = int(np.argmax(self.high[node] - self.low[node]))
                middle = (end - start) // 2
                order[start:end] = rows[np.argpartition(inside[:, side], middle)]
                waiting += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.ids, self.points = ids[order], points[order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest product of each query with any point of each box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: int) -> list[tuple[int, int]]:
        """The k best (score, -vec_id) that score at least ``floor``, without the query's own id."""
        best: list[tuple[int, int]] = []
        boxes = [(-bounds[0], 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if -bound < floor:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(boxes, (-bounds[child], child))
                continue
            start, end = self.span[node]
            scores = self.points[start:end] @ query
            near = np.flatnonzero(scores >= floor)
            for score, vec_id in zip(scores[near].tolist(), self.ids[start:end][near].tolist()):
                if vec_id != own_id:
                    found = (int(score), -vec_id)
                    if len(best) < k:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)
            if len(best) == k:
                floor = max(floor, best[0][0])
        return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Search one shard for one block of queries, by vectors of the same length."""
    found = []
    lengths = vectors["vector"].str.len()
    for length, block in queries.groupby(queries["vector"].str.len()):
        shard = vectors[lengths == length]
        if shard.empty or not length:
            continue
        points, wanted = _matrix(shard["vector"]), _matrix(block["vector"])
        largest = max(1.0, float(np.abs(points.astype(float)).max())) * max(1.0, float(np.abs(wanted.astype(float)).max())) * length
        if largest < 2**53:  # then doubles hold every sum exactly and are much faster
            points, wanted = points.astype(np.float64), wanted.astype(np.float64)
        elif largest >= 2**63:  # Python's integers have no limit; a score that needs one fails below
            points, wanted = points.astype(object), wanted.astype(object)
        tree = KDTree(shard["vec_id"].to_numpy(), points)
        bounds = tree.bounds(wanted)
        for i, (query_id, floor) in enumerate(zip(block["vec_id"].tolist(), block["floor"].tolist())):
            found += [(query_id, -n, score) for score, n in tree.search(query_id, wanted[i], bounds[i], k, floor)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(embeddings: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The k highest inner products for each vector whose vec_id is divisible by ``every``.

    Components x become floor(1024 * x). Returns query_id, rank, vec_id and score; ties go to the
    smaller vec_id. All rows but those with the query's own id are searched, so repeated rows of
    another id each take a rank. Of rows that share a query's id, the greatest vector asks. Rows
    with a null id or vector, or with a null or non-finite component, take no part, nor do empty
    vectors. Vectors are compared only with vectors of the same length.
    """
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = staged(
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0))
        .where(whole)
        .select("vec_id", F.monotonically_increasing_id().alias("row_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")),
        "vectors",
    )
    asking = staged(vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id").agg(F.max("vector").alias("vector")), "queries")
    n_shards = max(1, -(-vectors.count() // SHARD_ROWS))
    n_blocks = max(1, -(-asking.count() // BLOCK_QUERIES))

    def part(n: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every_part(n: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    # Dealt by row, not by vec_id, so that repeated rows cannot fill a shard.
    shards = vectors.select("vec_id", "vector", F.pmod("row_id", F.lit(n_shards)).cast("int").alias("shard"), every_part(n_blocks, "block"))
    asking = asking.withColumn("block", part(n_blocks, 1)).withColumn("home", part(n_shards, 2))

    def search(queries: DataFrame) -> DataFrame:
        def run(vectors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            return _search_shard(vectors, block, k)

        return shards.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(run, _FOUND)

    lowest = -(2**63)
    first = staged(search(asking.select("vec_id", "vector", F.lit(lowest).alias("floor"), "block", F.col("home").alias("shard"))), "first-hits")
    floors = _best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    onward = (
        asking.join(floors, "vec_id", "left")
        .select("vec_id", "vector", F.coalesce("floor", F.lit(lowest)).alias("floor"), "block", "home", every_part(n_shards, "shard"))
        .where(F.col("shard") != F.col("home"))
    )
    return _best(first.unionByName(search(onward)), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
