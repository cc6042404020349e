"""Hierarchies kept as parent links: the top, the level and the size of every branch.

Chains are followed by doubling: after each round a node knows its ancestor twice as many steps
away, so a chain of 10,000 takes 14 rounds.  Branch sizes are summed in the same rounds, which never
lists the pairs of a node and those below it.  Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_path
from tessera.sources.writers import stored


def _kept(df: DataFrame) -> DataFrame:
    return stored(df, fresh_path(df.sparkSession, "hierarchy"))


def _known_parents(nodes: DataFrame) -> DataFrame:
    """``node, up`` with ``up`` NULL where the parent is not a node itself."""
    parents = nodes.select(F.col("node").alias("parent"))
    named = nodes.where(F.col("up").isNotNull())
    return named.join(parents, F.col("up") == F.col("parent"), "left").select("node", F.col("parent").alias("up")).union(
        nodes.where(F.col("up").isNull()).select("node", "up")
    )


def _climb(links: DataFrame) -> DataFrame:
    """Follow ``node, up`` until every chain has ended or can only be running in a circle.

    Returns ``node, up, top, level, size``.  ``up`` stays set for nodes whose chain never ends; it is
    an ancestor of theirs, and their other columns mean nothing.  ``size`` counts the node itself.
    """
    ended = F.col("up").isNull()
    state = _kept(links.select(
        "node", "up", F.when(ended, F.col("node")).alias("top"), F.when(ended, F.lit(0)).alias("level"),
        F.lit(1).cast("long").alias("size"),
    ))
    steps, climbing = 1, state.where(~ended).count()
    while climbing:
        active = state.where(~ended)
        above = state.select(*[F.col(c).alias(f"above_{c}") for c in ("node", "up", "top", "level")])
        moved = active.join(above, F.col("up") == F.col("above_node")).select(
            "node", F.col("above_up").alias("up"), F.col("above_top").alias("top"),
            (F.col("above_level") + steps).alias("level"), "size",
        )
        below = active.groupBy(F.col("up").alias("node")).agg(F.sum("size").alias("more"))
        state = _kept(state.where(ended).union(moved).join(below, "node", "left").select(
            "node", "up", "top", "level", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")
        ))
        # A node that far from its top has ancestors at every smaller distance.  So if no chain ended
        # in this round, none of the others ever will.
        still = state.where(~ended).count()
        if still == climbing:
            break
        steps, climbing = 2 * steps, still
    return state


def _circles(links: DataFrame, far: DataFrame) -> DataFrame:
    """``node, circle``: the nodes that lie on a circle, and the lowest node of theirs.

    ``links`` are the parents of all nodes that run into circles, ``far`` ancestors of theirs that are
    all equally many steps away.  The ancestors at a growing distance become fewer until only
    nodes on circles are left.
    """
    on_circle = far.select("up").distinct()
    found = on_circle.count()
    while True:
        nearer = far.select(F.col("node").alias("up"), F.col("up").alias("further"))
        far = _kept(far.join(nearer, "up").select("node", F.col("further").alias("up")))
        fewer = far.select("up").distinct()
        left = fewer.count()
        if left == found:
            break
        on_circle, found = fewer, left
    ring = _kept(links.join(on_circle.select(F.col("up").alias("node")), "node").select("node", "up", F.col("node").alias("circle")))
    while True:
        ahead = ring.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("circle").alias("other"))
        ring = _kept(ring.join(ahead, "up").select(
            "node", F.col("further").alias("up"), F.least("circle", "other").alias("circle"),
            (F.col("other") < F.col("circle")).alias("changed"),
        ))
        if ring.where("changed").isEmpty():
            return ring.select("node", "circle")


def branches(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """The chain above and the branch below every node: ``node, top, level, below``.

    ``nodes`` has one row per node; a parent that is NULL or not a node itself ends a chain.  ``top``
    is the last node of the chain and ``level`` its distance, both NULL if the chain runs into a
    circle.  ``below`` counts the other nodes whose chains contain this one.
    """
    links = _kept(_known_parents(nodes.select(F.col(node).alias("node"), F.col(parent).alias("up"))))
    state = _climb(links)
    in_tree = state.where(F.col("up").isNull()).select("node", "top", "level", (F.col("size") - 1).alias("below"))
    endless = state.where(F.col("up").isNotNull()).select("node", "up")
    if endless.isEmpty():
        return in_tree
    links = links.join(endless.select("node"), "node", "left_semi")
    ring = _kept(_circles(links, endless))
    # Cut at the circles, what is left are trees again.
    cut = links.join(ring, "node", "left").select("node", F.when(F.col("circle").isNull(), F.col("up")).alias("up"))
    hung = _climb(cut).select("node", "size").join(ring, "node", "left")
    around = hung.where(F.col("circle").isNotNull()).groupBy("circle").agg(F.sum("size").alias("together"))
    size = F.coalesce("together", "size")
    none = F.lit(None)
    return in_tree.union(hung.join(around, "circle", "left").select("node", none, none.cast("int"), size - 1))
