"""Groups that links hold together, without gathering the links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.session import ensure_checkpoint_dir


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items of one block a common label, the lowest index of their group.

    ``labels`` starts as each item's own index and is changed in place.
    """
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        onto = np.arange(len(labels))
        np.minimum.at(onto, np.maximum(la[apart], lb[apart]), np.minimum(la[apart], lb[apart]))
        while not np.array_equal(onto[onto], onto):
            onto = onto[onto]
        labels[:] = onto[labels]


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has the long columns ``a`` and ``b``. Each round first hooks the
    larger neighbours of every node to its smallest neighbour, then each node and
    its smaller neighbours to the smallest of them, until only stars are left.
    Links are only joined and aggregated, so a node with very many neighbours
    needs no task of its own, and each round ends in the checkpoint folder.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def ordered(frame: DataFrame) -> DataFrame:
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                               F.sum(F.hash("b", "a").cast("long"))).first())

    current = ordered(links).checkpoint()
    now, before = state(current), None
    while now != before:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = ordered(small.union(least.select("a", "low"))).checkpoint()
        now, before = state(current), now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
