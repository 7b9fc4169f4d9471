"""Connected components of a link table, and the local merging that keeps link tables small."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.stages import stored


def merge_links(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the trees of ``parent`` along the links left[i] - right[i], in place.

    ``parent`` maps each node to the smallest node of its tree, before and after the call.
    """
    while len(left):
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (up := parent[parent])).any():
            parent[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a long, b long)`` with the smallest node it reaches.

    Returns ``(node, root)``, one row per node that has a link to another node. Alternates
    the large-star and small-star steps until the links form stars. Each step takes the
    least neighbour by an aggregate and a join, so a node with very many links is combined
    before the shuffle and never gathered in one task. Null ends and self-links are ignored.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    before = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == before or mark[0] == 0:
            return edges.selectExpr("a AS node", "b AS root")
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").selectExpr("b AS a", "m AS b")
        edges = stored(moved.union(least).distinct(), "links")
