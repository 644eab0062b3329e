"""Connected components of links between rows: within a task, and over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Link places a[i] and b[i]; labels[x] stays the smallest place that x is linked to."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels != (further := labels[labels])).any():
            labels[:] = further


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    links: columns a and b of one type, in any order and repeated at will; a
    null or a link to itself links nothing. Returns node and root for every
    node that has a link, roots too.

    Each round points every node at its smallest lower neighbour, links that
    neighbour to the node's other ones, and skips one step of each chain. A
    chain halves in a round, so few rounds do. Nodes with very many neighbours
    are always the lower end, by which no step groups rows; the join that
    looks them up is between written tables, where Spark can split such a key.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    while True:
        parents = saved(edges.groupBy("hi").agg(F.min("lo").alias("lo"), F.count("*").alias("n")), "parents")
        upper = parents.select(F.col("hi").alias("lo"), F.col("lo").alias("further"))
        several = parents.where("n > 1").select("hi", F.col("lo").alias("least"))
        if several.isEmpty() and parents.join(upper, "lo", "left_semi").isEmpty():
            break
        shorter = parents.join(upper, "lo", "left").select("hi", F.coalesce("further", "lo").alias("lo"))
        others = edges.join(several, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        edges = saved(shorter.union(others).distinct(), "links")
    leaves = parents.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    roots = leaves.select(F.col("root").alias("node"), "root").distinct()
    return leaves.union(roots)
