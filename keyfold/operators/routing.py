"""Routing rows into numbered outputs, and one-pass multiple outputs.

A routed result is one DataFrame with an output-index column; output ``i`` is the view
``part == i``.  Keeping one tagged DataFrame (rather than ``n`` separately computed ones)
means one scan feeds every output, and a single ``partitionBy`` write lays all of them
out on disk.  Rows whose index is null or outside ``0..n-1`` fit no output: they are
returned separately as rejected rows with a reason, or, in strict mode, fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_IDX = "_route_index"


@dataclass(frozen=True)
class Routed:
    """The outcome of :func:`route`: routed rows, rejected rows and the output count."""

    routed: DataFrame
    rejected: DataFrame
    n: int
    part_col: str = "part"

    def output(self, i: int) -> DataFrame:
        """Output ``i`` (possibly empty) without the index column."""
        if not 0 <= i < self.n:
            raise IndexError(f"output {i} does not exist; there are {self.n}")
        return self.routed.where(F.col(self.part_col) == i).drop(self.part_col)

    def outputs(self) -> list[DataFrame]:
        """All ``n`` outputs, empty ones included, as views of the routed DataFrame."""
        return [self.output(i) for i in range(self.n)]

    def manifest(self, count_col: str = "rows") -> DataFrame:
        """One row per output, ``0..n-1``, with its row count (0 for empty outputs)."""
        return partition_manifest(self.routed, self.n, self.part_col, count_col)


def route(
    df: DataFrame,
    index: Column,
    n: int,
    part_col: str = "part",
    reason_col: str = "reason",
    null_reason: str = "null",
    range_reason: str = "out_of_range",
) -> Routed:
    """Split ``df`` by an output index in ``0..n-1``.

    Routed rows keep their columns and gain ``part_col`` (int).  Rejected rows keep their
    columns and gain ``reason_col``.  The index must be deterministic, or a row could land
    in both results.
    """
    if n < 1:
        raise ValueError("a router needs at least one output")
    tagged = df.withColumn(_IDX, index)
    idx = F.col(_IDX)
    ok = idx.between(0, n - 1)
    routed = tagged.where(ok).withColumn(part_col, idx.cast("int")).drop(_IDX)
    rejected = (
        tagged.where(idx.isNull() | ~ok)
        .withColumn(reason_col, F.when(idx.isNull(), F.lit(null_reason)).otherwise(F.lit(range_reason)))
        .drop(_IDX)
    )
    return Routed(routed, rejected, n, part_col)


def route_strict(df: DataFrame, index: Column, n: int, part_col: str = "part") -> DataFrame:
    """Like :func:`route`, but a null or out-of-range index fails the job.

    The check is a filter whose condition carries a non-deterministic term, which keeps it
    from being pruned by ``count()`` or pushed below upstream joins; filter before routing.
    """
    if n < 1:
        raise ValueError("a router needs at least one output")
    idx = index
    guard = F.assert_true(
        idx.between(0, n - 1) & (F.spark_partition_id() >= 0),
        F.lit(f"output index outside 0..{n - 1} or null"),
    )
    return df.withColumn(part_col, idx.cast("int")).where(guard.isNull())


def partition_manifest(
    routed: DataFrame, n: int, part_col: str = "part", count_col: str = "rows"
) -> DataFrame:
    """Row counts of outputs ``0..n-1``, empty outputs included.

    The counts are aggregated before the join, so the joined side holds at most ``n`` rows.
    """
    spark: SparkSession = routed.sparkSession
    counts = routed.groupBy(part_col).agg(F.count(F.lit(1)).alias(count_col))
    parts = spark.range(n).select(F.col("id").cast("int").alias(part_col))
    return (
        parts.join(F.broadcast(counts), part_col, "left")
        .select(part_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col))
    )


def multi_output(
    df: DataFrame, outputs: Mapping[str, Column], keep: list[str], tag_col: str = "tag",
    value_col: str = "value",
) -> DataFrame:
    """One pass, several outputs of one value type: a row per input row and output tag.

    Output ``t`` is the view ``tag == t``.
    """
    structs = [F.struct(F.lit(t).alias(tag_col), v.alias(value_col)) for t, v in outputs.items()]
    return df.select(*keep, F.inline(F.array(*structs)))
