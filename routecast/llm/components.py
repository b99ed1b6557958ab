"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.sources.storage import lineage_cut

#: Tasks over which the links of one node are dealt at most.
PARTS = 64


def _with_smallest_neighbour(arcs: DataFrame) -> DataFrame:
    """``arcs`` with ``low``, the smaller of ``a`` and its smallest ``b``.

    The links of a node are dealt over up to ``PARTS`` tasks. Only the smallest
    neighbour in each part meets the others, and the result goes back to the
    parts, so a hub with most of all links needs no task of its own.
    """
    arcs = arcs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int"))
    lows = (
        arcs.groupBy("a", "part")
        .agg(F.min("b").alias("low"))
        .groupBy("a")
        .agg(F.min("low").alias("low"), F.collect_list("part").alias("parts"))
        .select("a", F.least("a", "low").alias("low"), F.explode("parts").alias("part"))
    )
    return arcs.join(lows, ["a", "part"]).select("a", "b", "low")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    arcs = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        _with_smallest_neighbour(arcs)
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a <> b")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; links point from large to small."""
    known = _with_smallest_neighbour(links)
    moved = known.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    return moved.union(known.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``, a table of two integer columns.

    ``component`` is the smallest node that can be reached. Links may repeat,
    point either way or join a node to itself; those with a null are ignored. The large-star and small-star
    steps alternate until nothing moves; the number of rounds grows with the
    logarithm of the longest chain. Each round is kept in the checkpoint folder,
    so a lost executor repeats one round at most.
    """
    first, second = links.columns[:2]
    links = links.dropna(subset=[first, second]).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")
    ).distinct()
    links = lineage_cut(links)
    nodes = links.where("a = b").select("a")
    links = links.where("a <> b")

    def state(frame: DataFrame) -> tuple:
        return tuple(
            frame.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        )

    before = state(links)
    while before[0]:
        links = lineage_cut(_small_star(_large_star(links)))
        after = state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = nodes.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
