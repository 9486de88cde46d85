"""Nearest vectors by inner product, with a tree of k-means clusters.

The tree is fitted on a bounded sample; then every row goes down to its leaf. A query visits
leaves best bin first: a priority queue holds the nodes seen so far, and the one whose
centre has the largest inner product with the query is opened next. How many leaves a query
visits is calibrated: on the sample, visits widen until they hold the wanted share of the
true neighbours. The visited rows are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.tables import stored
from paymart.llm.vectors import lengths, matrix, usable

SAMPLE_ROWS = 16_384
LEAF_ROWS = 2048
BRANCHES = 8
BLOCK_ROWS = 4096


class KMeansTree:
    """Centres of nodes, children of inner nodes, and leaf numbers."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 3):
        self.centres, self.children, self.leaf, self.leaves = [sample.mean(axis=0)], [[]], [-1], 0
        rng, most = np.random.default_rng(seed), max(len(sample) / leaves, 2 * BRANCHES)
        queue = [(0, sample)]
        while queue:
            node, rows = queue.pop()
            parts = self._split(rows, rng) if len(rows) > most else []
            if len(parts) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                queue.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(rows: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
        centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(8):
            near = KMeansTree._nearest(rows, centres)
            centres = np.array([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
        near = KMeansTree._nearest(rows, centres)
        return [rows[near == k] for k in range(BRANCHES) if (near == k).any()]

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: down the tree to the nearest centre."""
        out, queue = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while queue:
            node, own = queue.pop()
            if self.leaf[node] >= 0:
                out[own] = self.leaf[node]
            elif len(own):
                near = self._nearest(rows[own], self.centres[self.children[node]])
                queue += [(child, own[near == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves of a query, best bin first."""
        worth = self.centres @ query
        queue, found = [(-worth[0], 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
            for child in self.children[node]:
                heapq.heappush(queue, (-worth[child], child))
        return found

    def calibrate(self, sample: np.ndarray, neighbours: int, recall: float, queries: int = 400) -> int:
        """How many leaves hold the share ``recall`` of the sample's true neighbours."""
        leaf, needed = self.leaves_of(sample), []
        for i in range(min(queries, len(sample))):
            worth = sample @ sample[i]
            worth[i] = -np.inf
            best = np.argsort(-worth)[: min(neighbours, len(sample) - 1)]
            place = {number: rank for rank, number in enumerate(self.visits(sample[i], self.leaves))}
            needed += [place[number] + 1 for number in leaf[best]]
        return int(np.quantile(needed, recall, method="higher")) if needed else self.leaves


def best_matches(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query its k best rows but itself: ids and inner products, ties to the smaller id."""
    worth = queries @ rows.T
    worth[own[:, None] == ids[None, :]] = -np.inf
    k = min(k, len(ids))
    edge = np.partition(worth, len(ids) - k, axis=1)[:, len(ids) - k]
    for i, query in enumerate(queries):
        # All that could tie with the last one; their products are then taken row by row.
        chosen = np.flatnonzero((worth[i] >= edge[i] - 1e-9 * max(1.0, abs(edge[i]))) & (worth[i] > -np.inf))
        exact = (rows[chosen] * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -exact))[:k]
        yield ids[chosen[best]], exact[best]


def nearest_vectors(
    df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = 0.97
) -> DataFrame:
    """The k rows of ``df`` with the largest inner product for each query but itself.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query is
    compared with vectors of its own length. Vectors that are null, zero or hold null or
    non-finite components take no part on either side. Without vectors the result is empty.
    """
    pick = lambda t: t.where(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows, asked = pick(df), pick(queries)
    found = [
        _nearest_of_length(*[t.where(F.size("vector") == length) for t in (rows, asked)], length, k, recall)
        for length in lengths(rows, "vector")
    ]
    if not found:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionByName, found)


def _nearest_of_length(rows: DataFrame, asked: DataFrame, length: int, k: int, recall: float) -> DataFrame:
    """``nearest_vectors`` for vectors (id, vector) that all have one length."""
    n = rows.count()
    sample = matrix(rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"], length)
    tree = KMeansTree(sample, -(-n // LEAF_ROWS))
    most = tree.calibrate(sample, k, recall)
    kind = dict(rows.dtypes)["vector"]

    def to_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = pa.array(tree.leaves_of(matrix(batch.column("vector"), length)))
            yield pa.RecordBatch.from_arrays([*batch.columns, leaf], names=["id", "vector", "leaf"])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tree.visits(query, most) for query in matrix(batch.column("vector"), length)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=["id", "vector", "leaves"])

    indexed = stored(rows.mapInArrow(to_leaf, f"id long, vector {kind}, leaf int"), "leaf-rows")
    visits = stored(asked.mapInArrow(to_visits, f"id long, vector {kind}, leaves array<int>"), "leaf-visits")
    visits = visits.select("id", "vector", F.explode("leaves").alias("leaf"))
    # Large leaves, and leaves of many queries, are cut into blocks; one row for each leaf of the tree.
    blocks = lambda t, name: t.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(indexed, "row_blocks").join(blocks(visits, "query_blocks"), "leaf")

    def spread(table: DataFrame, own: str, other: str) -> DataFrame:
        cut = table.join(F.broadcast(sizes), "leaf")
        return cut.withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        ).select("leaf", "row_block", "query_block", "id", "vector")

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows or not others.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], _FOUND)})
        ids, rows = others["id"].to_numpy(), matrix(others["vector"], length)
        queries, asked, out = matrix(own["vector"], length), own["id"].to_numpy(), []
        for start in range(0, len(asked), 512):
            part = slice(start, start + 512)
            for best, worth in best_matches(queries[part], asked[part], rows, ids, k):
                out.append([{"worth": -w, "vec_id": i} for w, i in zip(worth.tolist(), best.tolist())])
        return pa.table({"query_id": pa.array(asked), "found": pa.array(out, _FOUND)})

    keys = ["leaf", "row_block", "query_block"]
    found = (
        spread(visits, "query_block", "row_block").groupBy(*keys)
        .cogroup(spread(indexed, "row_block", "query_block").groupBy(*keys))
        .applyInArrow(search, "query_id long, found array<struct<worth: double, vec_id: bigint>>")
    )
    # At most k matches from each visited block.
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    return best.select("query_id", F.posexplode("found").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.worth")).alias("score")
    )


_FOUND = pa.list_(pa.struct([("worth", pa.float64()), ("vec_id", pa.int64())]))
