"""Small helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import ensure_library_on_executors, shared_dir
from keyfold.sources.tables import table_path

_REMOVES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table with the columns and types that its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays, null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder that all executors share, and read from there.

    Later stages never compute it again, and a lost executor loses nothing of it.  The shuffle files
    that led to it are of no more use, so they are removed at once.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_REMOVES_SHUFFLES, "false")
    spark.conf.set(_REMOVES_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a query takes the setting that holds when it is made
    finally:
        spark.conf.set(_REMOVES_SHUFFLES, before)


def _text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def text_numbers(docs: DataFrame) -> DataFrame | None:
    """``id, hash, number``: a number for each document where some id stands on different texts.

    Numbers ascend by id, then by a hash of the text; rows that repeat an id and its text share one.
    None where ids tell all texts apart.
    """
    seen = docs.select(F.col("doc_id").cast("long").alias("id"), _text_hash(docs).alias("hash")).where("id IS NOT NULL")
    if seen.groupBy("id").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).where("least < most").isEmpty():
        return None
    return stored(seen.distinct().orderBy("id", "hash").select("id", "hash", F.monotonically_increasing_id().alias("number")))


def numbered(docs: DataFrame, numbers: DataFrame, own: str = "_own_id") -> DataFrame:
    """``docs`` with ``numbers`` in place of ids, and the ids themselves as ``own``; null stays null."""
    same = (docs["doc_id"].cast("long") == numbers["id"]) & (_text_hash(docs) == numbers["hash"])
    columns = [numbers["number"].alias(c) if c == "doc_id" else docs[c] for c in docs.columns]
    return docs.join(numbers, same, "left").select(*columns, docs["doc_id"].alias(own))


def by_text(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, where different texts under one id count as documents of their own.

    ``work`` keeps the columns that it is given.
    """
    numbers = text_numbers(docs)
    if numbers is None:
        return work(docs)
    own = "_own_id"
    while own in docs.columns:
        own += "_"
    done = work(numbered(docs, numbers, own))
    return done.select(*(F.col(own).alias(c) if c == "doc_id" else c for c in docs.columns))


def python_ready(spark: SparkSession) -> None:
    """Let the executors' Python workers import this package."""
    ensure_library_on_executors(spark)
