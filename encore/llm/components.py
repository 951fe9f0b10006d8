"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.plans.common import materialize


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches: node, component.

    ``links`` has BIGINT columns a and b; direction, repeats, loops and NULLs
    don't matter.  Nodes without a link to another are left out.

    Every pass hangs each node below the smallest neighbour of its smaller
    neighbours, then joins those under their smallest one, until nothing
    changes; the number of passes grows with the logarithm of the longest chain.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    pairs, last = materialize(pairs, "components"), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_000_007)).first()
        if state == last or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        last = state
        ends = pairs.select(F.col("high").alias("low"), F.col("low").alias("near")).unionByName(
            pairs.select("low", F.col("low").alias("near"))
        )
        # Written first, so that a node with very many neighbours is split in the join.
        nearest = materialize(ends.groupBy("low").agg(F.min("near").alias("near")), "components")
        hung = pairs.join(nearest, "low").select("high", F.col("near").alias("low")).distinct()
        least = F.min("low").over(Window.partitionBy("high"))
        joined = hung.withColumn("least", least).select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("pair")
        )
        pairs = materialize(joined.select("pair.*").where("high != low").distinct(), "components")
