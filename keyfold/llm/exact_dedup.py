"""Exact de-duplication by deterministic block naming.

Every text is cut into blocks of a fixed size.  Equal blocks get one integer name, taken from
their place in a sorted order; then adjacent names are paired and the pairs named in the same
way, again and again, until one name is left for each document.  Names follow from contents
compared in full, never from a hash value alone, so two documents share a final name exactly
when their texts are equal.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.common import ascii_lower, corpus_table, shuffle_partitions, stored

BLOCK_BYTES = 16 * 1024


def _named(rows: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Replace ``keys`` by an integer ``name``: equal keys get equal names, others never do.

    Rows with equal keys are first gathered into a few rows (one for each slice of documents),
    partly before the shuffle, so a key that a third of all documents share stays small.  A hash
    only picks the bucket in which keys are sorted; the name is bucket and rank in it.
    """
    parts = shuffle_partitions(rows.sparkSession)
    slices = 4 * math.isqrt(parts)  # few rows for a frequent key, and no long list in any of them
    gathered = rows.groupBy(*keys, F.pmod(F.xxhash64(*carry), F.lit(slices)).alias("slice")).agg(
        F.collect_list(F.struct(*carry)).alias("places")
    )
    bucketed = gathered.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(8 * parts)))
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy(*keys))
    name = F.shiftleft("bucket", 32) + rank
    return bucketed.select("places", name.alias("name")).select(
        "name", F.explode("places").alias("at")
    ).select("name", "at.*")


def name_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: ``id``, ``text_sha256`` and its identity (``blocks``, ``name``).

    Two documents have the same (``blocks``, ``name``) exactly when their texts are equal after
    lower-casing A-Z.  A null text counts as empty.  A row repeated with the same id and text is
    one document.  An empty table gives an empty result; other columns are ignored.
    """
    text = ascii_lower(F.col(text_col))
    data = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("data")
    )
    blocks = F.greatest(F.lit(1), F.ceil(F.length("data") / block_bytes)).cast("int")
    cut = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)),
    )
    cells = data.withColumn("blocks", blocks).select(
        "id", "text_sha256", "blocks", F.posexplode(cut).alias("place", "block")
    )
    carry = ["id", "text_sha256", "blocks", "place"]
    level = stored(_named(cells, ["block"], carry))
    longest = level.agg(F.max("blocks")).first()[0] or 1

    done = [level.filter("blocks = 1")]
    level, width = level.filter("blocks > 1"), 1
    while width < longest:
        width *= 2
        side = F.col("place") % 2
        pairs = level.groupBy("id", "text_sha256", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        level = _named(pairs, ["left", "right"], carry)
    if longest > 1:
        done.append(level)
    result = done[0].unionByName(done[1]) if len(done) > 1 else done[0]
    return result.select("id", "text_sha256", "blocks", "name").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per document.  Null ids
    sort before all others; a group of null ids only keeps its one null document.
    """
    named = stored(name_documents(docs, id_col, text_col))
    groups = named.groupBy("blocks", "name").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["blocks", "name"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over all ``documents``."""
    return exact_duplicates(corpus_table(spark, data_dir, "documents"))
