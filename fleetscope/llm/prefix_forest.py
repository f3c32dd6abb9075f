"""Nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a long string of bits, the sides of random planes on which
it lies, and keeps the strings sorted. Vectors that share a longer prefix with a query
are likelier to be near. A search descends in every tree to the longest prefix that
occurs, then ascends in all trees at once, one bit at a time, until the prefixes hold
enough candidates; only these are compared, exactly.

Vectors are dealt into blocks of bounded size, each with a forest of its own, and every
block of queries meets every block of vectors. The share of a block that becomes a
candidate is fixed, so recall does not fall as the table grows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

TREES = 48
HASH_BITS = 24
# Entries to reach in all trees together, as a share of the block. One vector may be
# met in several trees.
CANDIDATE_SHARE = 0.6
BLOCK_ROWS = 4096
SEED = 11


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS, seed: int = SEED) -> None:
        self.vectors = vectors
        self.bits = bits
        rng = np.random.default_rng(seed)
        # A last component gives all vectors the same length, which turns inner products into angles.
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(np.maximum(lengths.max(initial=0.0) - lengths, 0.0))
        self.planes = rng.standard_normal((vectors.shape[1] + 1, trees * bits))
        codes = self.codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(codes, self.order.T, axis=0).T.copy()

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One integer for each vector and tree, the first plane in its highest bit."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), -1, self.bits)
        return sides @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, share: float = CANDIDATE_SHARE, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First and end of the entries that each query reaches in each tree."""
        codes = self.codes(np.column_stack([queries, np.zeros(len(queries))]))
        first, end = np.zeros_like(codes), np.zeros_like(codes)
        going = np.arange(len(queries))
        for up in range(self.bits + 1):
            low = codes[going] >> up << up
            for tree, entries in enumerate(self.sorted):
                first[going, tree] = np.searchsorted(entries, low[:, tree])
                end[going, tree] = np.searchsorted(entries, low[:, tree] + (1 << up))
            reached = (end[going] - first[going]).sum(axis=1)
            going = going[reached < max(share * len(self.vectors), least * len(self.sorted))]
            if not len(going):
                break
        return first, end

    def search(self, queries: np.ndarray, share: float = CANDIDATE_SHARE, least: int = 0):
        """Row numbers of each query's candidates, ``least`` of them if there are so many."""
        for first, end in zip(*self.ranges(queries, share, least)):
            met = np.zeros(len(self.vectors), dtype=bool)
            for order, a, b in zip(self.order, first, end):
                met[order[a:b]] = True
            yield np.nonzero(met)[0]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """In double precision, and the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1)


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for every query.

    Both tables have ``vec_id`` and ``embedding``; a vector is no neighbour of a query
    with its own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. Null or zero vectors,
    and those holding null or non-finite parts, take no part. Vectors only meet those of
    their own dimension. Repeated rows count each time.
    """

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        sound = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
        return materialize(rows.select("vec_id", F.col("embedding").cast("array<double>")).where(sound), "vectors")

    queries, vectors = usable(queries), usable(vectors)
    query_blocks = queries.count() // BLOCK_ROWS + 1
    vector_blocks = vectors.count() // BLOCK_ROWS + 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select(
            F.size("embedding").alias("dimension"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
            "vec_id",
            "embedding",
        )

    cell = ["dimension", "query_block", "vector_block"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            ids = held["vec_id"].to_numpy(np.int64)
            forest = PrefixForest(np.stack(held["embedding"].to_numpy()))
            points = np.stack(asked["embedding"].to_numpy())
            for name, point, rows in zip(asked["vec_id"], points, forest.search(points, least=k + 1)):
                rows = rows[ids[rows] != name]
                rough = forest.vectors[rows] @ point
                if len(rows) > k:
                    # Rounding must not decide between equal vectors, so all near the limit stay for now.
                    limit = np.partition(rough, -k)[-k]
                    rows = rows[rough >= limit - 1e-9 * max(1.0, abs(limit))]
                scores = inner_products(forest.vectors[rows], point)
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": name, "vec_id": ids[rows][best], "score": scores[best]}))
        if not found:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(found)

    asked = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    held = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    near = asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
