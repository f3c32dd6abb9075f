"""Packing tokenized documents into sequences of a fixed capacity.

At most two documents longer than a third of the capacity share a sequence, so these
are matched first, each with the longest partner that still fits. Shorter documents
then go where the remaining gap fits them best. All pieces of one length are alike, so
the plan is made from the number of pieces of each length and names ranges of their
ranks; its size depends on the capacity, not on the documents. Every piece then looks
up its own place.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.bpe import TextEncoder
from fleetscope.session import materialize, ship_with_tasks

ship_with_tasks(sys.modules[__name__])

CAPACITY = 1024
END_ID = 2
PIECE_FIELDS = "piece int, start long, length long, ids binary, task long, task_rank long"


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Tokens of every whole text, cut where a document is longer than ``capacity``.

    ``ids`` holds little-endian unsigned 32-bit token ids, the end token included. All
    pieces of a cut document are full but its first. ``task`` and ``task_rank`` number
    the pieces of each length. A null text counts as empty.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(tokenizer)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for key, body in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(body) if isinstance(body, str) else []
                ids = np.array([*ids, END_ID], dtype="<u4")
                start, end = 0, len(ids) % capacity or capacity
                for piece in range(-(-len(ids) // capacity)):
                    rows.append((key, piece, start, end - start, ids[start:end].tobytes(), task, seen[end - start]))
                    seen[end - start] += 1
                    start, end = end, end + capacity
            frame = pd.DataFrame(rows, columns=["doc_id", *[f.split()[0] for f in PIECE_FIELDS.split(", ")]])
            yield frame.astype({"doc_id": batch["doc_id"].dtype})

    kind = dict(docs.dtypes)[doc_id]
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(cut, f"doc_id {kind}, {PIECE_FIELDS}")


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``, sorted by the first two:
    from that rank on, pieces of that length go one each to the sequences from there."""
    left, used, plan = dict(counts), dict.fromkeys(counts, 0), []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences)
    opened = 0

    def place(length: int, many: int, first: int, offset: int) -> None:
        plan.append((length, used[length], first, offset))
        used[length] += many
        left[length] -= many

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        fits = bisect_left(large, capacity - longest + 1)
        partner = large[fits - 1] if fits else None
        if partner == longest and left[longest] < 2:
            partner = large[fits - 2] if fits > 1 else None
        if partner is None:
            many, room = left[longest], capacity - longest
        else:
            many = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            room = capacity - longest - partner
        place(longest, many, opened, 0)
        if partner is not None:
            place(partner, many, opened, longest)
        if room:
            insort(gaps, (room, opened, many))
        opened += many
        large = [length for length in large if left[length]]

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, 0, 0))
            if at < len(gaps):
                gap, first, many = gaps.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left[length] // (capacity // length))
                opened += many
            # Best fit keeps filling a sequence until no further piece of the length fits.
            each = gap // length
            full = min(many, left[length] // each)
            extra = left[length] % each if full < many else 0
            for i in range(each if full else 0):
                place(length, full, first, capacity - gap + i * length)
            for i in range(extra):
                place(length, 1, first + full, capacity - gap + i * length)
            for room, start, n in (
                (gap - each * length, first, full),
                (gap - extra * length, first + full, min(1, extra)),
                (gap, first + full + min(1, extra), many - full - min(1, extra)),
            ):
                if room and n:
                    insort(gaps, (room, start, n))
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 4)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to tokenized pieces.

    Sequences are filled without gaps from offset 0. An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    by_task = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("many")), "piece_counts")
    counts = {r["length"]: r["many"] for r in by_task.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = packing_plan(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def places(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        ranks_per_length = 1 << 52
        starts = plan[:, 0] * ranks_per_length + plan[:, 1]
        row = np.searchsorted(starts, length.to_numpy() * ranks_per_length + rank.to_numpy(), side="right") - 1
        return pd.DataFrame(
            {"sequence_id": plan[row, 2] + rank.to_numpy() - plan[row, 1], "offset": plan[row, 3]}
        )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(
        by_task.select("length", "task", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before")),
        "piece_starts",
    )
    ranked = pieces.join(starts, ["length", "task"]).withColumn("place", places("length", F.col("before") + F.col("task_rank")))
    kept = [c for c in pieces.columns if c not in ("task", "task_rank")]
    return ranked.select(*kept, "place.sequence_id", "place.offset")


def shortened(ids: pd.Series) -> pd.Series:
    """Ids in two bytes each where all of a piece fit, after a byte that tells their width."""

    def shorten(held: bytes) -> bytes:
        wide = np.frombuffer(held, dtype="<u4")
        return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + held

    return ids.map(shorten)


def joined(pieces: pd.Series) -> pd.Series:
    """Ids of all pieces of a sequence one after the other, in four bytes each again."""
    return pieces.map(
        lambda parts: b"".join(np.frombuffer(p, dtype=f"<u{p[0]}", offset=1).astype("<u4").tobytes() for p in parts)
    )


def packed_sequences(placed: DataFrame) -> DataFrame:
    """Assemble sequences: ``sequence_id``, ``ids`` as one binary, ``n_tokens`` and the
    ``documents`` in it. A sequence gathers no more than its capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return (
        placed.withColumn("ids", F.pandas_udf(shortened, "binary")("ids"))
        .groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.pandas_udf(joined, "binary")("parts.ids").alias("ids"),
            F.transform(
                "parts",
                lambda p: F.struct(
                    p["doc_id"].alias("doc_id"), p["piece"].alias("piece"), p["offset"].alias("offset"), p["length"].alias("length")
                ),
            ).alias("documents"),
        )
    )
