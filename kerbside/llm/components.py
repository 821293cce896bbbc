"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import staged


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node to the smallest of them.

    ``larger``: the neighbours above the node; else those up to the node,
    which itself counts as one.
    """
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        return near.join(low, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()
    low = links.groupBy("b").agg(F.min("a").alias("low"))
    joined = links.join(low, "b")
    return joined.select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id reachable) of every node in ``links`` (``a``, ``b``).

    Rewires links toward the smallest neighbour, alternately from above and
    from below, until each component is a star around its smallest node.
    The number of passes grows with the logarithm of a component's size.
    """
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = staged(_toward_smallest(_toward_smallest(links, True), False))
    return links.select(F.col("b").alias("id"), F.col("a").alias("label")).unionByName(
        links.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct())
