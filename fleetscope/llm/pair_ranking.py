"""Document quality, learned from preference pairs.

Reviewers mark some documents as good and others as poor. Every pair of a good and a
poor document says which of the two is preferred. Under the Bradley-Terry model the
chance of that preference is the logistic function of the difference of their scores,
so the weights of a linear score follow from a logistic loss on differences of
features. A document counts as good from that quantile of the scores on which the share
of poor documents lies.

All labelled documents are learned from. They are dealt to groups of a bounded size, each
group learns weights from pairs of its own, and the weights of all groups are averaged.

Features describe how a text is written, not what it is about: the shares of all
three-character patterns of letter case, digits, spaces and signs, and how often words
and lines repeat. They are computed over the whole text in one pass, and have a fixed
length whatever the text's.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ranks import with_running_totals
from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

# Documents of either label in a group that learns together, about.
GROUP_PER_LABEL = 1500
# Pairs that a group learns from.
PAIRS = 128_000
BATCH = 128
RATE = 8.0
SHRINK = 1e-5
SEED = 17

# Classes of characters: a lower-case letter, an upper-case one, a digit, white space, a
# line feed, signs of punctuation, and every other sign by its own few groups.
CLASS_OF = {
    **dict.fromkeys(b"abcdefghijklmnopqrstuvwxyz", 1),
    **dict.fromkeys(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2),
    **dict.fromkeys(b"0123456789", 3),
    **dict.fromkeys(b" \t\r\x0b\x0c", 4),
    **dict.fromkeys(b"\n", 5),
    **dict.fromkeys(b".,;:", 6),
    **dict.fromkeys(b"?!", 7),
    **dict.fromkeys(b"'\"()-", 8),
    **dict.fromkeys(b"#*", 9),
    **dict.fromkeys(b"$%&", 10),
    **dict.fromkeys(b"|<>{}[]", 11),
    **dict.fromkeys(b"/\\_=+@~^`", 12),
}
CLASSES = 16
BYTE_CLASSES = np.array([13 if b >= 128 else CLASS_OF.get(b, 0) for b in range(256)], dtype=np.int16)
PATTERNS = CLASSES**3
MEASURES = 4
WIDTH = PATTERNS + MEASURES
PIECE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Square roots of pattern shares, then measures of length and repetition."""
    body = (text or "").encode("utf-8", "replace")
    found = np.zeros(WIDTH, dtype=np.float32)
    counts = np.zeros(PATTERNS, dtype=np.int64)
    for start in range(0, len(body) - 2, PIECE):
        kinds = BYTE_CLASSES[np.frombuffer(body[start : start + PIECE + 2], dtype=np.uint8)]
        counts += np.bincount((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], minlength=PATTERNS)
    found[:PATTERNS] = np.sqrt(counts / max(counts.sum(), 1))
    words = body.split()
    if words:
        lines = [line for line in body.split(b"\n") if line.strip()]
        found[PATTERNS:] = (
            1.0,
            np.log10(len(words)) / 4,
            # Long texts repeat more words, so the expected number grows like a power of the length.
            min(1.0, len(set(words)) / len(words) ** 0.85),
            len(set(lines)) / len(lines),
        )
    return found


def learn_preferences(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Weights that score rows of ``good`` above rows of ``poor``."""
    rng = np.random.default_rng(SEED)
    weights, total = np.zeros(WIDTH), np.zeros(WIDTH)
    steps = PAIRS // BATCH
    for _ in range(steps):
        better, worse = good[rng.integers(len(good), size=BATCH)], poor[rng.integers(len(poor), size=BATCH)]
        difference = better - worse
        doubt = 1 / (1 + np.exp(np.minimum(difference @ weights, 50)))
        weights += RATE * (doubt @ difference / BATCH - SHRINK * weights)
        total += weights
    return total / steps


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the score from which a document counts as good."""

    weights: np.ndarray
    limit: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """From 0 to 1: the chance of being preferred to a document on the limit."""
        found = np.array([features(text) @ self.weights for text in texts], dtype=np.float64) - self.limit
        return 1 / (1 + np.exp(-np.clip(found, -50, 50)))


def pack(found: np.ndarray) -> bytes:
    """Features as the places and values of those that are not zero."""
    places = np.flatnonzero(found)
    return places.astype("<u2").tobytes() + found[places].astype("<f4").tobytes()


def unpack(packed: Iterable[bytes]) -> np.ndarray:
    """One row of features for each packed text."""
    packed = list(packed)
    rows = np.zeros((len(packed), WIDTH), dtype=np.float32)
    for row, data in zip(rows, packed):
        many = len(data) // 6
        row[np.frombuffer(data, "<u2", many)] = np.frombuffer(data, "<f4", many, 2 * many)
    return rows


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents whose ``quality`` is 1 (good) or 0 (poor) in ``labels``.

    Both tables have ``doc_id``. Null ids and labels are ignored; a document labelled both
    ways enters as both. The result does not depend on order or partitions. With no document
    of one label, every text scores one half.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([pack(features(text)) for text in texts])

    # There may be as many labels as documents, so they are merged and not sent to every task.
    texts = docs.select("doc_id", "text").join(marked.hint("merge"), "doc_id")
    found = texts.select("doc_id", "quality", packed("text").alias("features"))
    # One row for an id, however often it occurs.
    known = materialize(found.groupBy("quality", "doc_id").agg(F.min("features").alias("features")), "labelled_features")
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(WIDTH), 0.0)
    weights = average_weights(known, sizes)
    return QualityModel(weights, score_limit(known, weights, sizes[0]))


def average_weights(known: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """The mean of the weights that groups of labelled documents learn.

    Each label is dealt to as many parts as its ``sizes`` ask for. A group has one part of
    either label, and parts of the rarer label serve several groups.
    """
    parts = {quality: -(-size // GROUP_PER_LABEL) for quality, size in sizes.items()}
    n_parts = F.when(F.col("quality") == 1, parts[1]).otherwise(parts[0])
    n_groups = max(parts.values())
    groups = F.sequence(F.pmod(F.xxhash64("doc_id"), n_parts).cast("int"), F.lit(n_groups - 1), n_parts)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        # In equal order for equal weights.
        rows = rows.sort_values("doc_id")
        poor, good = (unpack(rows.loc[rows["quality"] == quality, "features"]) for quality in (0, 1))
        learned = [learn_preferences(good, poor)] if len(good) and len(poor) else []
        return pd.DataFrame({"group": rows["group"].iloc[: len(learned)], "weights": learned})

    # Learning takes long for the size of its rows, so groups are not put together in few tasks.
    dealt = known.withColumn("group", F.explode(groups)).repartition(n_groups, "group")
    learned = dealt.groupBy("group").applyInPandas(learn, "group int, weights array<double>")
    each = learned.select("group", F.posexplode("weights").alias("place", "weight"))
    # Added in the order of groups, so that the last digits are equal in every run.
    listed = each.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("group", "weight"))).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda total, one: total + one["weight"])
    means = listed.select("place", (total / F.size("all")).alias("mean")).toPandas()
    weights = np.zeros(WIDTH)
    weights[means["place"]] = means["mean"]
    return weights


def score_limit(known: DataFrame, weights: np.ndarray, n_poor: int) -> float:
    """The middle between the ``n_poor`` lowest scores of all labelled documents and the rest."""

    @F.pandas_udf("double")
    def score(packed: pd.Series) -> pd.Series:
        return pd.Series(unpack(packed) @ weights)

    counts = known.select(score("features").alias("score")).groupBy("score").agg(F.count("*").alias("many"))
    placed = with_running_totals(counts, [F.col("score")], {"many": "upto"})
    ends = placed.agg(*[F.min(F.when(F.col("upto") >= n, F.col("score"))) for n in (n_poor, n_poor + 1)]).first()
    return (ends[0] + ends[1]) / 2


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 from a score of one half, replacing
    input columns of those names.

    Only the text decides. Null and empty texts are scored alike, like any other text;
    equal texts get equal scores. An empty table gives an empty result.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    found = docs.select(F.struct(*kept).alias("row"), score(text).alias("score"))
    return found.select(
        *[F.col("row").getField(c).alias(c) for c in kept],
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
