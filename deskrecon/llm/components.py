"""Connected components of large graphs whose links were first joined inside each task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskrecon.llm import corpus


def joined_nodes(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of a task's links and, for each, the smallest node that they lead to."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for side in (a, b):
            np.minimum.at(label, label[side], low)
            np.minimum.at(label, side, low)
        label = label[label]
        if (label == before).all():
            break
    return nodes, nodes[label]


def smallest_reachable(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, smallest``: the smallest id that each node can reach.

    ``members`` (``cluster, node``) lists clusters of nodes known to hang
    together; clusters that share a node belong to one component. ``nodes``
    (``node, id``) names every node. Each round gives a cluster the smallest id of
    its nodes and a node the smallest of its clusters, until nothing changes.
    Both are plain minima, summed up before any shuffle, so a component may hold
    any share of all nodes. Ids may be null.
    """
    members = corpus.stored(members, "clusters")
    named = corpus.stored(nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", F.col("id").alias("smallest")), "labels")
    while True:
        clusters = members.join(named, "node").groupBy("cluster").agg(F.min("smallest").alias("found"))
        reached = members.join(clusters, "cluster").groupBy("node").agg(F.min("found").alias("found"))
        named = corpus.stored(
            named.select("node", F.col("smallest").alias("before")).join(reached, "node")
            .select("node", F.col("found").alias("smallest"), (~F.col("found").eqNullSafe(F.col("before"))).alias("changed")),
            "labels",
        )
        if named.where("changed").isEmpty():
            break
        named = named.drop("changed")
    linked = named.select("node", "smallest")
    return nodes.join(linked, "node", "left").select("node", F.coalesce("smallest", "id").alias("smallest"))
