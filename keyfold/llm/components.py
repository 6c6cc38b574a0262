"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import python_ready, stored

#: A task contracts about so many links, and at least so many tasks share them.
LINKS_PER_TASK, LEAST_TASKS = 500_000, 4


def contracted(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components as those given, each from a node to its component's least."""
    nodes, ends = np.unique(np.concatenate((u, v)), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    least = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(least[a], least[b]), np.maximum(least[a], least[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(least, high[apart], low[apart])
        while (further := least[least] != least).any():
            least[further] = least[least[further]]
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parts = [(batch["u"].to_numpy(), batch["v"].to_numpy()) for batch in batches]
    if parts:
        u, v = contracted(*(np.concatenate(c) for c in zip(*parts, strict=True)))
        yield pd.DataFrame({"u": u, "v": v})


def _linked_to_least(links: DataFrame, keep: str) -> DataFrame:
    """Replace the links of every node ``u`` by links of its neighbours to its least neighbour."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    joined = links.join(least, "u")
    moved = joined.filter(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for the nodes of ``links`` (``u``, ``v``): the smallest id each can reach.

    The smallest nodes themselves have no row.

    Every task first contracts the links it happens to hold, which leaves short paths.  Then two
    steps alternate, each a join: neighbours larger than a node move to its least neighbour,
    then smaller ones do, until every node points at its component's smallest id.  No step gathers
    the neighbours of one node.  Links of a node to itself only are ignored.
    """
    larger = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    python_ready(links.sparkSession)
    links = stored(links.filter("u <> v").select(*larger).distinct())
    tasks = max(LEAST_TASKS, links.count() // LINKS_PER_TASK)
    links = stored(links.coalesce(tasks).mapInPandas(_contract, "u long, v long"))
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _linked_to_least(both, "v > u").filter("u <> v").select(*larger).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        links = stored(
            links.join(least, "u")
            .filter("v <> least")
            .select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(least.select("u", F.col("least").alias("v")))
            .distinct()
            .coalesce(tasks)
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
