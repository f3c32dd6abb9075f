"""Mixing sources to target weights with nested hash thresholds.

Every document has a fixed hash. A source takes all its documents a whole number of
times, and once more those whose hash lies below the source's threshold. Thresholds
come from histograms: sizes are summed by source and hash bucket, the bucket in which
the budget runs out is the boundary, and only that bucket is summed again in finer
buckets. No document is ever sorted, and only sums are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.ranks import with_position
from fleetscope.session import materialize

BUCKET_BITS = 12
LEVELS = 3
HASH_BITS = 63


def mixing_hash(*key: str, seed: int = 7) -> Column:
    """63-bit hash of a document's key; equal keys hash alike in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), 1)


def source_targets(
    sizes: DataFrame, share: float, weight_cycle: tuple[float, ...], max_repeats: int
) -> DataFrame:
    """Size and target of every source, from rows ``(source, size)``.

    Sources in code point order (null last) weigh ``weight_cycle`` in turn and divide
    ``share`` of all sizes by weight. No target exceeds ``max_repeats`` times its
    source's size; what is over is divided anew among the others. Returns ``source``,
    ``source_size`` and ``target``.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes")
    placed = with_position(totals, F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    weighted = materialize(
        placed.select(
            "source",
            "source_size",
            F.element_at(cycle, (F.col("position") % len(weight_cycle) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * float(max_repeats)).alias("most"),
        ),
        "source_weights",
    )
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    # Words for each unit of weight. It only rises, so a source at its limit stays there.
    rate = 0.0
    while True:
        full = F.col("weight") * F.lit(rate) >= F.col("most")
        used, free = weighted.agg(
            F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        new_rate = (budget - (used or 0.0)) / free if free else rate
        if new_rate <= rate:
            break
        rate = new_rate
    return weighted.select(
        "source", "source_size", F.least(F.col("weight") * F.lit(rate), F.col("most")).alias("target")
    )


def repeat_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """How often each source's documents are taken.

    ``sized`` has ``(source, size, hash)`` rows, ``targets`` one row per source with
    ``source_size`` and ``target``. The result adds ``whole`` (times every document is
    taken) and ``below`` (documents with a smaller hash are taken once more).
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    # The boundary bucket so far: its number, and the words in all buckets before it.
    edge = materialize(
        plan.withColumns({"bucket": F.lit(0).cast("long"), "before": F.lit(0.0)}), "mixing_edge"
    )
    within = Window.partitionBy("source").orderBy("fine")
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * BUCKET_BITS
        parent = edge.select(F.col("source").alias("edge_source"), "bucket", "before", "rest")
        sums = (
            sized.join(
                parent,
                F.col("source").eqNullSafe(F.col("edge_source"))
                & (F.shiftright("hash", shift + BUCKET_BITS) == F.col("bucket")),
            )
            .groupBy("source", "before", "rest", F.shiftright("hash", shift).alias("fine"))
            .agg(F.sum("size").alias("size"))
        )
        running = sums.withColumn("after", F.col("before") + F.sum("size").over(within))
        crossing = (
            running.where(F.col("after") > F.col("rest"))
            .groupBy("source")
            .agg(F.min(F.struct("fine", (F.col("after") - F.col("size")).alias("before"), "after")).alias("edge"))
        )
        crossed = crossing.select(F.col("source").alias("edge_source"), "edge.*")
        joined = plan.join(crossed, F.col("source").eqNullSafe(F.col("edge_source")), "left")
        # A source without words never crosses; it takes nothing more.
        edge = materialize(
            joined.select(
                *plan.columns,
                F.coalesce("fine", F.lit(0)).alias("bucket"),
                F.coalesce("before", F.lit(0.0)).alias("before"),
                F.coalesce("after", F.lit(0.0)).alias("after"),
            ),
            "mixing_edge",
        )
    # The last bucket holds about one document: it is taken if that comes nearer.
    nearer = (F.col("after") - F.col("rest")) < (F.col("rest") - F.col("before"))
    return edge.select(
        "source",
        "source_size",
        "target",
        F.col("whole").cast("int").alias("whole"),
        F.shiftleft(F.col("bucket") + F.when(nearer, 1).otherwise(0), shift).alias("below"),
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    key: tuple[str, ...] = ("doc_id",),
    source: str = "source",
    share: float = 1.5,
    weight_cycle: tuple[float, ...] = (3, 1, 2),
    max_repeats: int = 2,
) -> DataFrame:
    """Tell for every document how often the mix takes it.

    Adds ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``),
    replacing input columns of those names. A null source is a source of its own; a
    null size counts 0. Documents with equal keys are taken or left together. An empty
    table gives an empty result. Reruns give the same answer.
    """
    names = {"size", "source_size", "target", "copies"}
    rows = docs.select(F.struct(*docs.columns).alias("row"), *[
        c.alias(n)
        for n, c in {
            "mix_source": F.col(source),
            "mix_size": F.coalesce(size, F.lit(0)).cast("long"),
            "mix_hash": mixing_hash(*key),
        }.items()
    ])
    slim = materialize(
        rows.select(
            F.col("mix_source").alias("source"), F.col("mix_size").alias("size"), F.col("mix_hash").alias("hash")
        ),
        "mixing_sizes",
    )
    targets = source_targets(slim, share, weight_cycle, max_repeats)
    plan = materialize(repeat_plan(slim, targets), "mixing_plan").withColumnRenamed("source", "plan_source")
    mixed = rows.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source")))
    return mixed.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in names],
        F.col("mix_size").alias("size"),
        "source_size",
        "target",
        (F.col("whole") + F.when(F.col("mix_hash") < F.col("below"), 1).otherwise(0)).alias("copies"),
    )
