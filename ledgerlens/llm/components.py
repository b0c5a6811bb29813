"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged


def stars(near: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first row that each row can reach."""
    first = np.arange(len(near))
    while True:
        least = np.where(near, first[None, :], len(near)).min(axis=1)
        least = np.minimum(first, least)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Links are read in
    both directions; loops and repeats do no harm, nulls are ignored.

    Every round points each node to its smallest neighbour and replaces links
    by links between the nodes pointed to. All but the local minima vanish, so
    the number of rounds grows with the logarithm of the largest component.
    Each round is written to shared storage. Minima are combined before the
    shuffle, and joins on a node with very many links are ones that Spark can
    split at run time.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    links = staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps = []
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        nearest = ends.toDF("node", "other").groupBy("node").agg(F.min("other").alias("other"))
        step = staged(nearest.select("node", F.least("node", "other").alias("to")), "links")
        steps.append(step)
        moved = (
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
            .where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
        )
        links = staged(moved.distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].withColumnRenamed("to", "component")
    for step in steps[1:]:
        found = found.join(step.select(F.col("node").alias("component"), "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return found
