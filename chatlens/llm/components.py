"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.sources.storage import checkpoint_dir


#: Links that one task works on, at least; small tables stay in few partitions.
LINKS_A_TASK = 200_000
#: A node with more than this share of all links is busy; as a link has two ends, there are at most 2,000.
BUSY_SHARE = 1000


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """a, b and the least b of each a.

    The few busy nodes are broadcast with their least neighbours, so that the
    many links of one node are never gathered in one task.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    is_busy = F.col("n") > total // BUSY_SHARE
    marked = links.join(F.broadcast(least.where(is_busy).select("a", "least")), "a", "left")
    others = marked.where("least is null").drop("least").join(least.where(~is_busy).drop("n"), "a")
    return marked.where("least is not null").unionByName(others)


def _pairs(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several new links a, b made from the columns of each row."""
    return links.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))))


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour, or to the node."""
    found = _with_least(_pairs(links, ("a", "b"), ("b", "a")), total)
    return found.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    return _pairs(_with_least(links, total), ("a", "least"), ("b", "least")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each linked node can reach.

    ``links`` has long columns a and b. Nodes linked only with themselves, or
    with null, are left out. Every step is checkpointed, so that a lost
    executor costs one step; the number of steps grows with the logarithm
    of the number of nodes.
    """
    checkpoint_dir(links.sparkSession)
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return _pairs(stars, ("a", "b"), ("b", "b")).distinct().toDF("node", "component")
        before, total = state, state[0]
        tasks = total // LINKS_A_TASK + 1
        for step in (_large_star, _small_star):
            stars = step(stars, total).coalesce(tasks).checkpoint()
