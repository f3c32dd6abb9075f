"""Masked pseudo-likelihood of documents.

A small network predicts every word from the two words on either side of it. A text's
score is the sum of the logarithms of these conditional probabilities, which is high
for fluent text and low for shuffled or foreign matter.

Words are hashed to ids, so no vocabulary has to be kept; the ids are stored once, in two
bytes a word, and serve counting, training and scoring. The network is trained where the
text lies: each task trains a copy on every word of its own documents, and the weights are
the copies' average, weighted by the words they saw. So they depend a little on how the
documents are dealt to tasks. The sums are made by partial aggregation, and the driver
only gets one set of weights.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# A word id is a class and a member of it, each predicted by a softmax of this size.
SIDE = 96
WORDS = SIDE * SIDE
REACH = 2
WIDTH = 16
BATCH = 16384
RATE = 1.0
CHUNK = 32768
SEED = 5


class WordIds(dict):
    """Id of a word in lower case, remembered. 0 marks what lies outside a text."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh32_intdigest(word) % (WORDS - 1) + 1
        return found


def with_word_ids(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``word_ids``, two bytes for each word of the whole text; none for a null text."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        known = WordIds()
        words = (t.encode("utf-8", "replace").lower().split() if isinstance(t, str) else [] for t in texts)
        return pd.Series([np.fromiter(map(known.__getitem__, w), "<u2", len(w)).tobytes() for w in words])

    return docs.withColumn("word_ids", encode(text))


def padded_ids(encoded: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row with gaps between them, and each text's word count."""
    gap = bytes(2 * REACH)
    ids = np.frombuffer(gap + b"".join(part + gap for part in encoded), dtype="<u2")
    return ids.astype(np.int32), np.array([len(part) // 2 for part in encoded], dtype=np.int64)


class WindowNetwork:
    """Predicts a word from the words around it.

    ``around`` holds a vector per word for either side; the sums of both sides feed the
    softmax over classes and the one over the members of each class.
    """

    def __init__(self, weights: np.ndarray | None = None) -> None:
        sizes = [2 * WORDS * WIDTH, 2 * WIDTH * SIDE, SIDE, SIDE * 2 * WIDTH * SIDE, WORDS]
        if weights is None:
            # Small but not zero everywhere, or the first words of a task would teach nothing.
            rng = np.random.default_rng(SEED)
            spread = [0.1, 0.01, 0.0, 0.01, 0.0]
            weights = np.concatenate([rng.standard_normal(n) * scale for n, scale in zip(sizes, spread)])
        self.weights = weights.astype(np.float32)
        around, classes, class_bias, members, member_bias = np.split(self.weights, np.cumsum(sizes)[:-1])
        self.around = around.reshape(2, WORDS, WIDTH)
        self.classes, self.class_bias = classes.reshape(2 * WIDTH, SIDE), class_bias
        self.members, self.member_bias = members.reshape(SIDE, 2 * WIDTH, SIDE), member_bias.reshape(SIDE, SIDE)

    def start_from(self, counts: np.ndarray) -> None:
        """Begin with how often words occur anywhere."""
        table = counts.reshape(SIDE, SIDE) + 0.1
        self.class_bias[:] = np.log(table.sum(axis=1) / table.sum())
        self.member_bias[:] = np.log(table / table.sum(axis=1, keepdims=True))

    def predict(self, ids: np.ndarray, rate: float = 0.0) -> np.ndarray:
        """Log-probability of all words in a stretch of padded ids; with a ``rate`` also learn
        from them. The stretch begins and ends with ``REACH`` ids that are not predicted."""
        word = ids[REACH:-REACH]
        at = np.nonzero(word)[0]
        word, size = word[at], len(ids)
        left, right = self.around[0][ids], self.around[1][ids]
        left = sum(left[REACH - i : size - REACH - i] for i in range(1, REACH + 1))
        right = sum(right[REACH + i : size - REACH + i] for i in range(1, REACH + 1))
        seen = np.concatenate([left[at], right[at]], axis=1)
        group, member = np.divmod(word, SIDE)
        score, slope = log_softmax(seen @ self.classes + self.class_bias, group, rate > 0)
        order = np.argsort(group.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(SIDE + 1))
        sorted_seen, sorted_member, sorted_score = seen[order], member[order], score[order]
        if rate:
            back = slope @ self.classes.T
            sorted_back = back[order]
            self.classes -= rate / len(at) * (seen.T @ slope)
            self.class_bias -= rate / len(at) * slope.sum(axis=0)
        for g in np.nonzero(np.diff(cuts))[0]:
            rows = slice(cuts[g], cuts[g + 1])
            own, many = sorted_seen[rows], cuts[g + 1] - cuts[g]
            part, slope = log_softmax(own @ self.members[g] + self.member_bias[g], sorted_member[rows], rate > 0)
            sorted_score[rows] += part
            if rate:
                sorted_back[rows] += slope @ self.members[g].T
                self.members[g] -= rate / many * (own.T @ slope)
                self.member_bias[g] -= rate / many * slope.sum(axis=0) * min(1.0, many / SIDE)
        score[order] = sorted_score
        if rate:
            back = np.zeros((size - 2 * REACH, 2 * WIDTH), dtype=np.float32)
            back[at[order]] = sorted_back
            cells = (ids[:, None] * WIDTH + np.arange(WIDTH, dtype=ids.dtype)).ravel()
            for side, step in ((0, -1), (1, 1)):
                change = np.zeros((size, WIDTH), dtype=np.float32)
                for i in range(1, REACH + 1):
                    change[REACH + step * i : size - REACH + step * i] += back[:, side * WIDTH : (side + 1) * WIDTH]
                sums = np.bincount(cells, change.ravel(), minlength=WORDS * WIDTH).reshape(WORDS, WIDTH)
                self.around[side] -= (rate / SIDE * sums).astype(np.float32)
        return score


def stretches(ids: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Padded ids in overlapping pieces that predict every word once."""
    for first in range(0, len(ids) - 2 * REACH, size):
        piece = ids[first : first + size + 2 * REACH]
        if piece[REACH:-REACH].any():
            yield piece


def log_softmax(logits: np.ndarray, chosen: np.ndarray, slopes: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's chosen column, and the loss's slope if asked for."""
    logits -= logits.max(axis=1, keepdims=True)
    rows = np.arange(len(logits))
    own = logits[rows, chosen]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    if not slopes:
        return own - np.log(total), None
    logits /= total[:, None]
    logits[rows, chosen] -= 1
    return own - np.log(total), logits


def summed(encoded: DataFrame, work: Callable[[Iterator[pd.Series]], tuple[np.ndarray, float]]) -> np.ndarray:
    """Average of the vectors that ``work`` makes of each task's word ids, weighted by the
    second value it gives. Its length depends on the network alone."""
    names = [f"v{i}" for i in range(SIDE)]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vector, weight = work(batch["word_ids"] for batch in batches)
        if weight:
            padded = np.pad(vector.astype(np.float64), (0, -len(vector) % SIDE)).reshape(-1, SIDE) * weight
            frame = pd.DataFrame(padded.astype(np.float32), columns=names)
            frame.insert(0, "weight", weight)
            frame.insert(0, "place", np.arange(len(frame)))
            yield frame

    schema = "place long, weight double, " + ", ".join(f"{n} float" for n in names)
    sums = encoded.select("word_ids").mapInPandas(rows, schema).groupBy("place").agg(
        *[(F.sum(n) / F.sum("weight")).alias(n) for n in names]
    )
    table = sums.toPandas().sort_values("place")
    return table[names].to_numpy(np.float64).ravel()


def fit_network(encoded: DataFrame) -> np.ndarray:
    """Weights trained on every word of every document of :func:`with_word_ids`."""

    def count(parts: Iterator[pd.Series]) -> tuple[np.ndarray, float]:
        total = np.zeros(WORDS)
        for part in parts:
            total += np.bincount(padded_ids(part)[0], minlength=WORDS)
        total[0] = 0
        return total / max(total.sum(), 1), float(total.sum())

    network = WindowNetwork()
    shares = summed(encoded, count)
    if not len(shares):
        return network.weights
    network.start_from(shares * WORDS * 100)
    start = network.weights

    def train(parts: Iterator[pd.Series]) -> tuple[np.ndarray, float]:
        own, seen = WindowNetwork(start.copy()), 0
        for part in parts:
            ids, counts = padded_ids(part)
            for piece in stretches(ids, BATCH):
                own.predict(piece, RATE)
            seen += counts.sum()
        return own.weights, float(seen)

    return summed(encoded, train)[: len(start)].astype(np.float32)


def score_documents(encoded: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` (summed over every word of the whole text) and
    ``per_word``, its mean, replacing input columns of those names and ``word_ids``.

    Null and empty texts have no words, likelihood 0 and a null mean. Equal texts score
    alike; an empty table gives an empty result.
    """

    @F.pandas_udf("n_words long, log_likelihood double")
    def score(parts: pd.Series) -> pd.DataFrame:
        network = WindowNetwork(weights)
        ids, counts = padded_ids(parts)
        scores = [np.zeros(1), *(network.predict(piece).astype(np.float64) for piece in stretches(ids, CHUNK))]
        running, ends = np.cumsum(np.concatenate(scores)), np.cumsum(counts)
        return pd.DataFrame({"n_words": counts, "log_likelihood": running[ends] - running[ends - counts]})

    replaced = ("n_words", "log_likelihood", "per_word", "word_ids")
    kept = [c for c in encoded.columns if c.lower() not in replaced]
    found = encoded.select(F.struct(*kept).alias("row"), score("word_ids").alias("found"))
    return found.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        "found.n_words",
        "found.log_likelihood",
        F.when(F.col("found.n_words") > 0, F.col("found.log_likelihood") / F.col("found.n_words")).alias("per_word"),
    )
