"""Connected components of links between keys, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlake.sources.lake import write_and_read
from requestlake.workspace import run_dir


def components(links: DataFrame) -> DataFrame:
    """(node, root): every key in ``links`` (a, b) with the smallest key that it is connected to.

    In each turn a key hangs its larger neighbours below its smallest one, and then
    its smaller neighbours, until every component is a star around its smallest
    key.  The number of turns grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    kept = lambda df: write_and_read(spark, df, run_dir(spark, "links"))
    state, links = None, kept(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != state:
        state = now
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = kept(both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("least")))
        hung = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        moved = hung.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = kept(moved.unionByName(least.withColumnRenamed("least", "low")).distinct())
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
