"""Exact percentiles without gathering a group into one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one
buffer, which does not survive a group of billions of rows. Here values are reduced to
one row for each distinct value, running counts over the global order of group and
value tell which ranks each value holds, and one more partial aggregation picks the
values at the wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ranks import with_running_totals
from fleetscope.session import materialize


def position(p: float) -> Column:
    """``p (n - 1)`` from whole numbers, so that a rank is hit exactly: 0.97 has no exact
    double."""
    share = Fraction(p).limit_denominator(10_000)
    return F.lit(share.numerator) * (F.col("n") - 1) / F.lit(share.denominator)


def percentile_table(df: DataFrame, value: str, percentages: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolated percentiles of ``value``: one row per group with its columns,
    ``n`` and ``p0``, ``p1``, ... in the order of ``percentages``.

    Position ``q = p (n - 1)`` over the n non-null, non-NaN values sorted ascending; the
    result is ``v[floor q] + (q - floor q)(v[ceil q] - v[floor q])``. A group without
    values has no row.
    """
    number = F.col(value).cast("double")
    data = df.select(*by, number.alias("value")).where(number.isNotNull() & ~F.isnan(number))
    counts = data.groupBy(*by, "value").agg(F.count("*").alias("many"))
    ranked = materialize(
        with_running_totals(counts, [*[F.col(c) for c in by], F.col("value")], {"many": "upto"}), "value_ranks"
    )
    sizes = ranked.groupBy(*by).agg(
        F.sum("many").alias("n"), F.min(F.col("upto") - F.col("many")).alias("start")
    )
    if by:
        named = materialize(sizes, "group_sizes").select(*[F.col(c).alias(f"group_{c}") for c in by], "n", "start")
        same = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in by]
        placed = ranked.join(named, same)
    else:
        size = sizes.first()
        placed = ranked.withColumns({"n": F.lit(size["n"]).cast("long"), "start": F.lit(size["start"]).cast("long")})
    end = F.col("upto") - F.col("start")
    picks = []
    for i, p in enumerate(percentages):
        q = position(p)
        for side, rank in (("low", F.floor(q)), ("high", F.ceil(q))):
            here = (rank < end) & (rank >= end - F.col("many"))
            picks.append(F.max(F.when(here, F.col("value"))).alias(f"{side}{i}"))
    picked = placed.groupBy(*by).agg(F.first("n").alias("n"), *picks)

    def between(i: int, p: float):
        q = position(p)
        low, high = F.col(f"low{i}"), F.col(f"high{i}")
        return F.when(low == high, low).otherwise(low + (q - F.floor(q)) * (high - low)).alias(f"p{i}")

    return picked.where("n is not null").select(*by, "n", *[between(i, p) for i, p in enumerate(percentages)])


def exact_percentile(df: DataFrame, value: str, p: float) -> tuple[float | None, int]:
    """One ungrouped percentile: (value or None, number of values)."""
    found = percentile_table(df, value, [p]).first()
    return (found["p0"], found["n"]) if found else (None, 0)
