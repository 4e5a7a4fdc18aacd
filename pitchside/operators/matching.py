"""Maximum matching: as many disjoint pairs as possible out of allowed ones.

A left node with a single link can always take it, which settles most nodes at
once.  The rest is matched by augmenting paths, all searched for together: trees
grow from every free right node, each left node joins one tree, and a tree that
reaches a free left node re-pairs the nodes on the way there.  Trees share no node,
so all paths of a round are applied at once.  When no tree reaches a free node, no
larger matching exists.

Every step is a join or an aggregate over the links, so a group of any size is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.session import materialize

PAIR = ["left", "right"]


def maximum_matching(links: DataFrame) -> DataFrame:
    """A largest set of ``links`` (left, right) in which no node occurs twice.

    Nodes may have any type that can be ordered and hashed.  Repeated links count
    once, links with a null node are left out.  The same links give the same result.
    """
    links = links.select(*PAIR).dropna().distinct()
    links = materialize(links, "matching-links")
    lone = links.groupBy("left").agg(F.min("right").alias("right"), F.count("*").alias("n")).where("n = 1")
    settled = materialize(lone.groupBy("right").agg(F.min("left").alias("left")).select(*PAIR), "matching")
    links = materialize(links.join(settled, "right", "left_anti").select(*PAIR), "matching-links")
    pairs = links.limit(0)
    turn = 0
    while (paths := _augmenting_paths(links, pairs, turn)) is not None:
        pairs = materialize(pairs.join(paths, "left", "left_anti").select(*PAIR).union(paths), "matching")
        turn += 1
    return settled.union(pairs)


def _augmenting_paths(links: DataFrame, pairs: DataFrame, turn: int) -> DataFrame | None:
    """The new pairs along disjoint augmenting paths of the shortest length, or None.

    Each tree node carries its way from the root, whose length is the number of
    steps made so far.  ``turn`` varies which tree a node joins.
    """
    step = F.struct(*PAIR)
    frontier = links.join(pairs, "right", "left_anti").select(
        "right", F.col("right").alias("root"), F.slice(F.array(step), 1, 0).alias("way")
    ).distinct()
    taken = pairs.select(F.col("left"), F.col("right").alias("mate"))
    seen = None
    while True:
        reached = links.join(frontier, "right")
        if seen is not None:
            reached = reached.join(seen, "left", "left_anti")
        way = F.struct("root", F.concat("way", F.array(step)).alias("way"))
        reached = reached.groupBy("left").agg(F.min_by(way, F.struct(F.xxhash64("left", "right", F.lit(turn)), "right")).alias("tree"))
        reached = materialize(reached.join(taken, "left", "left").select("left", "tree.*", "mate"), "matching-trees")
        nodes, free = reached.agg(F.count("*"), F.count_if(F.col("mate").isNull())).first()
        if free:
            ends = reached.where("mate is null").groupBy("root").agg(F.min_by("way", "left").alias("way"))
            return ends.select(F.explode("way").alias("pair")).select("pair.*")
        if not nodes:
            return None
        seen = reached.select("left") if seen is None else seen.union(reached.select("left"))
        frontier = reached.select(F.col("mate").alias("right"), "root", "way")
