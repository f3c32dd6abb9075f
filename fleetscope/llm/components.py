"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has numeric columns ``a`` and ``b``. The result has one row per node other
    than the component's smallest: ``node`` and ``root``, that smallest node.

    Each round ties a node's larger neighbours to its smallest one, then its smaller
    ones likewise, until every component is a star. Rounds grow with the logarithm of
    the longest chain. A node's minimum is found by partial aggregation and joined
    from a written table, so a node with very many links is split among tasks.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    pairs = materialize(pairs.distinct(), "links")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = materialize(
            both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least")), "links_least"
        )
        larger = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        large = materialize(larger.distinct(), "links")
        least = materialize(large.groupBy("node").agg(F.min("root").alias("least")), "links_least")
        smaller = large.join(least, "node").where("root <> least").select(
            F.col("root").alias("node"), F.col("least").alias("root")
        )
        tied = least.select("node", F.col("least").alias("root"))
        pairs = materialize(smaller.unionByName(tied).distinct(), "links")
        new_state = pairs.agg(
            F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if new_state == state:
            return pairs
        state = new_state
