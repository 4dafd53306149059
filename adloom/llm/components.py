"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.session import checkpointed


def _roots(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node ``u``."""
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node but the smallest of each group.

    ``edges`` has long columns ``u`` and ``v``; direction, repeats and loops
    don't matter. Each round links every node's larger neighbours to its
    smallest one, then its smaller neighbours likewise (alternating stars),
    so chains shrink by half and a hub never gathers its neighbours in one
    task: minima are combined before the shuffle. Rounds end when the edges
    stay as they are; each is checkpointed.
    """
    now = checkpointed(edges.where("u != v").selectExpr("greatest(u, v) u", "least(u, v) v").distinct())
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before or not state[0]:
            return now.selectExpr("u node", "v root")
        before = state
        both = now.unionByName(now.selectExpr("v u", "u v"))
        smallest = _roots(both).selectExpr("u", "least(u, m) m")
        large = both.where("v > u").join(smallest, "u").selectExpr("v u", "m v").distinct()
        small = large.join(_roots(large), "u").where("v != m").selectExpr("v u", "m v")
        now = checkpointed(small.unionByName(_roots(large).selectExpr("u", "m v")).distinct())
