"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilecat.llm.texts import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest one around each node: the larger ones, or the smaller ones and the node."""
    both = links.union(links.select("b", "a"))
    if not larger:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = both.join(smallest, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select("b", "low").union(smallest.select("a", "low")).toDF("a", "b")
    return hung.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between long ids: ``node`` and ``component``, the smallest id it reaches.

    Links are rewired around the smallest neighbour, in turn over larger and smaller neighbours,
    until every component is a star; each turn only groups and joins, so no node's neighbours are
    gathered in one place.  Turns grow with the logarithm of the graph.  Each turn is stored, so a
    lost executor repeats one turn at most.  Self-links, repeated and null links don't matter;
    nodes without a link are not listed, except the components' own smallest ids.
    """
    links = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    before, now = None, _signature(links)
    while now[0] and now != before:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        before, now = now, _signature(links)
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")
