"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until each node points at the smallest node that it can
reach: a round hangs every node's larger neighbours, then its smaller ones, on the smallest
node nearby. The number of rounds grows with the logarithm of the longest chain. Each round
is stored in the shared checkpoint folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, kept in the shared checkpoint folder and cut off from their history."""
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (columns ``a`` and ``b``, of one integer type).

    ``component`` is the smallest node reachable. Links of a node with itself and with null are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(least).distinct())
