"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is the component's smallest node.

    Alternates the two "star" steps of Kiveris et al. (Connected Components in MapReduce and Beyond,
    2014): every node hands its neighbours to the smallest one it knows, until each component is a star.
    The link table never grows, and takes a number of rounds that grows with the logarithm of the
    longest chain. Minima are aggregated before they are shuffled; joins can be split where one node
    has very many links.
    """
    links = stored(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        links = stored(_small_star(_large_star(links)), "component-links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _state(links: DataFrame) -> tuple:
    """Count and content sum of the links; equal for equal tables."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    # A node without a smaller neighbour is itself the lowest: its links stay as they are.
    joined = links.select(F.col("a").alias("larger"), F.col("b").alias("a")).join(lowest, "a", "left")
    raised = joined.select(F.col("larger").alias("a"), F.coalesce("low", "a").alias("b"))
    return raised.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
