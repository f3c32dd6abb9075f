"""Hard negatives: vectors of another label that are near an anchor, but not too near.

Vectors lie in a multiway tree. At every level some of them serve as split points, and
each vector belongs to the nearest one, so hyperplanes separate the subtrees. Each split
point stores the least and largest distance to the vectors of every sibling subtree. A
search asks for scores within a window, which is a ring around the anchor: by the
triangle inequality a subtree whose distances from any split point cannot meet the ring
is left out. What remains is compared exactly in the leaves.

The uppermost level is made for the whole table and deals it into regions; these are cut
into blocks of bounded size, and each block grows its lower levels in the task that
holds it. Only anchors are copied, to the blocks that their ring can meet. Scores in a
small sample of all vectors tell beforehand how good a partner has to be, so few rows
leave a block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

BLOCK_ROWS = 2048
MOST_REGIONS = 256
BRANCHES = 8
LEAF_ROWS = 256
SAMPLE_VALUES = 1 << 18
QUERY_ROWS = 512
ANY = (-(1 << 62), 1 << 62)


def matrix(lists: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(lists), width), dtype=np.int64)
    for row, values in zip(rows, lists):
        row[: len(values)] = values
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, exact: doubles hold whole numbers up to 2^53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Add a component that gives all vectors the same length, so that a larger inner
    product with any anchor is a smaller distance from it."""
    vectors = vectors.astype(np.float64)
    rest = np.sqrt(np.maximum(radius**2 - np.einsum("ij,ij->i", vectors, vectors), 0))
    return np.column_stack([vectors, rest])


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum("ij,ij->i", right, right)
    return np.sqrt(np.maximum(squares - 2 * left @ right.T, 0))


def spread_points(points: np.ndarray, many: int) -> np.ndarray:
    """Some of the points, each far from those before it; the origin if there are none."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    chosen = [0]
    away = distances(points, points[:1])[:, 0]
    while len(chosen) < many and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def meets(away: np.ndarray, least: np.ndarray, most: np.ndarray, rings: np.ndarray, slack: float) -> np.ndarray:
    """Which subtrees hold points that may lie in an anchor's ring.

    ``away`` holds each anchor's distance from every split point; row i of ``least`` and
    ``most`` the distances of split point i from the points of each subtree.
    """
    alive = np.ones((len(away), least.shape[1]), dtype=bool)
    inner, outer = rings[:, :1] - slack, rings[:, 1:] + slack
    for own, low, high in zip(away.T[:, :, None], least, most):
        alive &= (own - high <= outer) & (low - own <= outer) & (own + high >= inner)
    return alive


class RangeTree:
    """The lower levels of one block; ``points`` lie on a sphere."""

    def __init__(self, points: np.ndarray, rows: np.ndarray | None = None) -> None:
        self.rows = np.arange(len(points)) if rows is None else rows
        self.children: list[RangeTree] = []
        if len(self.rows) <= LEAF_ROWS:
            return
        inside = points[self.rows]
        self.splits = spread_points(inside[:: -(-len(inside) // (16 * BRANCHES))], BRANCHES)
        if len(self.splits) < 2:
            return
        away = distances(inside, self.splits)
        nearest = away.argmin(axis=1)
        held = [np.nonzero(nearest == i)[0] for i in range(len(self.splits))]
        held = [h for h in held if len(h)]
        if len(held) < 2:
            return
        self.least = np.stack([away[h].min(axis=0) for h in held], axis=1)
        self.most = np.stack([away[h].max(axis=0) for h in held], axis=1)
        self.children = [RangeTree(points, self.rows[h]) for h in held]

    def leaves(
        self, anchors: np.ndarray, rings: np.ndarray, slack: float, asked: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of anchors, and of the rows of a leaf that they have to look at."""
        asked = np.arange(len(anchors)) if asked is None else asked
        if not self.children:
            yield asked, self.rows
            return
        alive = meets(distances(anchors[asked], self.splits), self.least, self.most, rings[asked], slack)
        for child, column in zip(self.children, alive.T):
            if column.any():
                yield from child.leaves(anchors, rings, slack, asked[column])


class Block:
    """Vectors of one block and the search among them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, radius: float) -> None:
        self.ids, self.labels, self.vectors, self.radius = ids, labels, vectors, radius
        self.tree = RangeTree(on_sphere(vectors, radius))

    def search(
        self, asked: pd.DataFrame, vectors: np.ndarray, windows: np.ndarray, same_label: bool, k: int,
        limits: np.ndarray | None = None,
    ) -> pd.DataFrame:
        """The first ``k`` partners in every window of every anchor.

        ``windows`` holds lowest and highest scores by anchor and window; ``limits`` the
        score and id that a partner has to reach at least.
        """
        anchors = np.column_stack([vectors, np.zeros(len(vectors))]).astype(np.float64)
        hull = np.stack([windows[:, :, 0].min(axis=1), windows[:, :, 1].max(axis=1)], axis=1)
        if limits is not None:
            hull[:, 0] = np.maximum(hull[:, 0], limits[:, :, 0].min(axis=1))
        own, label = asked["vec_id"].to_numpy(np.int64), asked["label"].to_numpy(np.int64)
        parts = []
        for some, rows in self.tree.leaves(anchors, score_rings(anchors, hull, self.radius), 1e-6 * self.radius + 1e-6):
            score = products(vectors[some], self.vectors[rows])
            ids = self.ids[rows]
            partner = ((label[some, None] == self.labels[rows]) == same_label) & (own[some, None] != ids)
            for number in range(windows.shape[1]):
                low, high = windows[some, number, 0, None], windows[some, number, 1, None]
                fits = partner & (score >= low) & (score <= high)
                if limits is not None:
                    least, tie = limits[some, number, 0, None], limits[some, number, 1, None]
                    fits &= (score > least) | ((score == least) & (ids <= tie))
                a, b = np.nonzero(fits)
                parts.append(np.stack([some[a], np.full(len(a), number), ids[b], score[a, b]]))
        query, number, ids, score = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), dtype=np.int64)
        order = np.lexsort((ids, -score, number, query))
        query, number, ids, score = query[order], number[order], ids[order], score[order]
        group = query * windows.shape[1] + number
        kept = np.arange(len(group)) - np.searchsorted(group, group) < k
        return pd.DataFrame({"query": query, "number": number, "vec_id": ids, "score": score})[kept]


def score_rings(anchors: np.ndarray, hull: np.ndarray, radius: float) -> np.ndarray:
    """Least and largest distance from each anchor of points on the sphere whose score
    lies between the two of ``hull``."""
    squares = np.einsum("ij,ij->i", anchors, anchors)[:, None] + radius**2
    return np.sqrt(np.maximum(squares - 2 * hull[:, ::-1].astype(np.float64), 0))


class Regions:
    """The uppermost level of the tree, and a sample of all vectors."""

    def __init__(self, sample: pd.DataFrame, width: int, radius: float, many: int) -> None:
        self.width, self.radius = width, radius
        self.sample = Block(
            sample["vec_id"].to_numpy(np.int64), sample["label"].to_numpy(np.int64), matrix(sample["vector"], width), radius
        )
        self.splits = spread_points(on_sphere(self.sample.vectors, radius), many)
        self.blocks = np.zeros(len(self.splits), dtype=np.int64)

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Region of each vector and its distance from every split point."""
        away = distances(on_sphere(vectors, self.radius), self.splits)
        return away.argmin(axis=1), away

    def limits(self, asked: pd.DataFrame, vectors: np.ndarray, windows: np.ndarray, same_label: bool, k: int) -> np.ndarray:
        """Score and id of the ``k``-th partner in the sample: the table holds no fewer
        that are as good."""
        limits = np.tile(np.array(ANY), (*windows.shape[:2], 1))
        found = self.sample.search(asked, vectors, windows, same_label, k)
        last = found[found.groupby(["query", "number"]).cumcount() == k - 1]
        limits[last["query"], last["number"]] = last[["score", "vec_id"]]
        return limits


def grow_regions(points: DataFrame) -> tuple[Regions, DataFrame]:
    """The uppermost level, and all points with their ``block``."""
    size = points.agg(
        F.count("*").alias("n"),
        F.max(F.size("vector")).alias("width"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("square"),
    ).first()
    width = max(size["width"] or 0, 1)
    sample = points.orderBy(F.xxhash64("key"), "key").limit(max(64, min(4096, SAMPLE_VALUES // width))).toPandas()
    tree = Regions(sample, width, float(np.sqrt(size["square"] or 0)), min(MOST_REGIONS, size["n"] // BLOCK_ROWS + 1))
    many = len(tree.splits)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least, most = np.full((many, many), np.inf), np.zeros((many, many))
        rows = np.zeros(many, dtype=np.int64)
        for batch in batches:
            region, away = tree.of(matrix(batch["vector"], width))
            np.minimum.at(least.T, region, away)
            np.maximum.at(most.T, region, away)
            rows += np.bincount(region, minlength=many)
        split, region = np.indices((many, many)).reshape(2, -1)
        found = pd.DataFrame(
            {"split": split, "region": region, "least": least.ravel(), "most": most.ravel(), "n": rows[region]}
        )
        yield found[found["n"] > 0]

    ranges = (
        points.select("vector")
        .mapInPandas(measure, "split long, region long, least double, most double, n long")
        .groupBy("split", "region")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n"))
        .toPandas()
    )
    tree.least, tree.most = np.full((many, many), np.inf), np.zeros((many, many))
    tree.least[ranges["split"], ranges["region"]] = ranges["least"]
    tree.most[ranges["split"], ranges["region"]] = ranges["most"]
    tree.blocks[ranges["region"]] = -(-ranges["n"] // BLOCK_ROWS)

    @F.pandas_udf("long")
    def block_of(vectors: pd.Series, keys: pd.Series) -> pd.Series:
        region, _ = tree.of(matrix(vectors, width))
        return pd.Series(region << 32 | keys.to_numpy(np.int64) % tree.blocks[region])

    return tree, points.withColumn("block", block_of("vector", "key"))


def first_partners(tree: Regions, dealt: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` partners in each window of each query.

    ``queries`` has ``key``, ``vec_id``, ``label``, ``vector`` and ``windows``, a list of
    lowest and highest scores in turn, equally long in all rows. Returns ``key``,
    ``number`` of the window, ``vec_id``, ``score`` and ``rank`` from 1.
    """
    fields = "block long, asks boolean, key long, vec_id long, label long, vector array<long>, windows array<long>, limits array<long>"

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[start : start + QUERY_ROWS].reset_index(drop=True)
                vectors = matrix(part["vector"], tree.width)
                windows = np.stack(part["windows"].to_numpy()).reshape(len(part), -1, 2)
                limits = tree.limits(part, vectors, windows, same_label, k)
                hull = np.stack(
                    [np.maximum(windows[:, :, 0], limits[:, :, 0]).min(axis=1), windows[:, :, 1].max(axis=1)], axis=1
                )
                anchors = np.column_stack([vectors, np.zeros(len(part))]).astype(np.float64)
                alive = meets(
                    distances(anchors, tree.splits), tree.least, tree.most,
                    score_rings(anchors, hull, tree.radius), 1e-6 * tree.radius + 1e-6,
                )
                part["limits"] = list(limits.reshape(len(part), -1))
                part["asks"] = True
                for region in np.nonzero(alive.any(axis=0) & (tree.blocks > 0))[0]:
                    for block in range(tree.blocks[region]):
                        visit = part[alive[:, region]].assign(block=region << 32 | block)
                        yield visit[[f.split()[0] for f in fields.split(", ")]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by block, its vectors before the anchors that ask there."""
        held: list[pd.DataFrame] = []
        number, block = None, None
        for batch in batches:
            turn = (batch["block"].diff().fillna(0) != 0) | (batch["asks"].astype(int).diff().fillna(0) != 0)
            for _, part in batch.groupby(turn.cumsum(), sort=False):
                if part["block"].iloc[0] != number:
                    held, number, block = [], part["block"].iloc[0], None
                if not part["asks"].iloc[0]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if block is None:
                    rows = pd.concat(held)
                    block = Block(
                        rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64),
                        matrix(rows["vector"], tree.width), tree.radius,
                    )
                for start in range(0, len(part), QUERY_ROWS):
                    some = part.iloc[start : start + QUERY_ROWS].reset_index(drop=True)
                    windows, limits = (np.stack(some[c].to_numpy()).reshape(len(some), -1, 2) for c in ("windows", "limits"))
                    found = block.search(some, matrix(some["vector"], tree.width), windows, same_label, k, limits)
                    found["key"] = some["key"].to_numpy()[found["query"]]
                    yield found[["key", "number", "vec_id", "score"]]

    nothing = F.lit(None).cast("array<long>")
    members = dealt.select(
        "block", F.lit(False).alias("asks"), "key", "vec_id", "label", "vector",
        nothing.alias("windows"), nothing.alias("limits"),
    )
    met = members.union(queries.select("key", "vec_id", "label", "vector", "windows").mapInPandas(route, fields))
    found = met.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(
        search, "key long, number int, vec_id long, score long"
    )
    order = Window.partitionBy("key", "number").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    steps: int = 256,
) -> DataFrame:
    """The first hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, a whole-number ``label`` and ``vector``, an array of numbers;
    ``anchors`` is a condition on the first two. Components count in whole steps of which
    ``steps`` make one, rounded down, so scores are exact and do not depend on the order of
    summing. The score of two vectors is their inner product in these steps; higher scores come first, ties go to the smaller id. An anchor's positives
    are its first partners of the same label. Its hard negatives for one of them are the
    first vectors of another label whose score lies between ``lowest`` and ``highest``
    percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or vector,
    or a null or non-finite component, take no part, rows repeated as a whole count once, and a vector is never a
    partner of its own id. A shorter vector counts as if zeros followed. An empty table
    gives an empty result.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * steps)).alias("vector"),
    )
    # Without repeated rows a hash of the row can name it, and deals copies of a vector out.
    points = usable.withColumn("key", F.xxhash64("vec_id", "label", "vector")).dropDuplicates(["key"])
    points = materialize(points, "labelled_vectors")
    tree, dealt = grow_regions(points)
    dealt = materialize(dealt, "vector_blocks")
    asked = points.where(anchors)

    everything = F.array(*[F.lit(x).cast("long") for x in ANY])
    near = materialize(
        first_partners(tree, dealt, asked.withColumn("windows", everything), True, positives), "positives"
    )

    @F.pandas_udf("array<long>")
    def windows(scores: pd.Series) -> pd.Series:
        """Bounds for each positive; anchors with fewer of them get windows without scores."""
        found = []
        for own in scores:
            bounds = [b for s in own.tolist() for b in (-(-lowest * s // 100), highest * s // 100)]
            found.append(bounds + [1, 0] * (positives - len(own)))
        return pd.Series(found)

    scores = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    ringed = asked.join(scores.select("key", windows("found.score").alias("windows")), "key")
    far = first_partners(tree, dealt, ringed, False, negatives)
    names = near.select(
        "key", (F.col("rank") - 1).alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        far.join(names, ["key", "number"])
        .join(asked.select("key", F.col("vec_id").alias("anchor_id")), "key")
        .select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
