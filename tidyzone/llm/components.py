"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyzone.session import ensure_checkpoint_dir


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one among the node and its neighbours.

    With ``both_ways`` a node looks at all neighbours and hands on the larger ones; without,
    it looks at the smaller ones and hands on these and itself.
    """
    seen = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        seen = seen.union(links.select(F.col("low"), F.col("high")))
    smallest = seen.groupBy("node").agg(F.min("other").alias("_least"))
    smallest = smallest.select("node", F.least("node", "_least").alias("_least"))
    joined = seen.join(smallest, "node")
    if both_ways:
        made = joined.where(F.col("other") > F.col("node")).select("other", "_least")
    else:
        made = joined.select("other", "_least").union(smallest.select("node", "_least"))
    made = made.toDF("high", "low")
    return made.where(F.col("high") != F.col("low")).distinct()


def components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """``node, component``: every node of an edge with the smallest node it is linked to.

    Alternates two kinds of star joins, which takes a number of rounds that grows with the
    logarithm of the longest path.  Each round is checkpointed.  Edges with a NULL end and
    loops are ignored; nodes without an edge don't appear.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pair: list[Column] = [F.greatest(one, other).alias("high"), F.least(one, other).alias("low")]
    known = edges.where(F.col(one) != F.col(other)).select(*pair).distinct()
    links, before = known.checkpoint(), None
    while True:
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if tuple(state) == before or not state[0]:
            break
        before = tuple(state)
        links = _stars(_stars(links, True), False).checkpoint()
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(links.select("low", "low").distinct())
