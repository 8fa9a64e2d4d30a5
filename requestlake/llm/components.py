"""Connected components of a link table, without gathering a component in one place."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from requestlake.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of ``links`` (a, b) with the smallest node that it is connected to.

    Links are re-hung in turns, below the smallest neighbour from above and from
    below, until each component is a star around its smallest node.  The number of
    turns grows with the logarithm of the longest path.
    """
    pair = lambda x, y: [F.greatest(x, y).alias("u"), F.least(x, y).alias("v")]
    edges = stored(links.where("a != b").select(*pair(F.col("a"), F.col("b"))).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Written first: the join with a table of its own is one that adaptive execution splits at a node with many links.
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "smallest-neighbours")
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        moved = above.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.groupBy(F.col("v").alias("node")).agg(F.first("v").alias("root"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
