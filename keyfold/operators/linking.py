"""Groups of keys that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for the keys of ``links`` (``u``, ``v``): the least key each can reach.

    Keys that are the least of their component have no row.  Two steps alternate until nothing
    changes: a key's greater neighbours are linked to its least one, then its lesser neighbours
    are.  Both are joins, so no task gathers the neighbours of a key.
    """
    shared_dir(links.sparkSession)
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        links = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("least"))
        moved = links.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = moved.unionByName(least.withColumnRenamed("least", "v")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = now
