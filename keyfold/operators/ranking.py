"""Places in a global order, found without gathering all rows, or one key's rows, in a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.session import shared_dir

_PART = "_part"


def running_total(
    df: DataFrame, order: Sequence[str], weight: str, out: str, within: Sequence[str] = ()
) -> DataFrame:
    """``df`` with the sum of ``weight`` over all rows before each row, in column ``out``.

    Rows are sorted by ``within`` and ``order``, which together must tell them apart; with
    ``within``, the sum starts anew for each of its values.  The sorted rows are dealt out in
    ranges and written to the shared folder once.  Each range is summed on its own, and the
    totals of the ranges before it, one row per range and value, are added.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*within, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    before = Window.unboundedPreceding, -1
    totals = ranged.groupBy(*within, _PART).agg(F.sum(weight).alias("_total"))
    earlier = F.sum("_total").over(Window.partitionBy(*within).orderBy(_PART).rowsBetween(*before))
    offsets = totals.select(
        *[F.col(c).alias(f"_{c}") for c in within], F.col(_PART).alias("_of"), F.coalesce(earlier, F.lit(0)).alias("_offset")
    )
    local = F.sum(weight).over(Window.partitionBy(*within, _PART).orderBy(*order).rowsBetween(*before))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in within]
    placed = ranged.withColumn("_local", F.coalesce(local, F.lit(0)))
    joined = placed.join(offsets, [F.col(_PART) == F.col("_of"), *same])
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(out))


def next_value(df: DataFrame, order: Sequence[str], value: str, out: str, within: Sequence[str]) -> DataFrame:
    """``df`` with the ``value`` of the next row under the same ``within``, null for the last one.

    ``within`` and ``order`` together must tell rows apart, and ``value`` must not be null.  Rows are
    dealt out in ranges as in :func:`running_total`, so the rows of one key may fill several.  Where a
    key goes on in a later range, its next value is joined: at most one row per range.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*within, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    first = ranged.groupBy(*within, _PART).agg(F.min(F.struct(*order, value)).alias("_first"))
    later = F.lead(f"_first.{value}").over(Window.partitionBy(*within).orderBy(_PART))
    goes_on = first.select(*[F.col(c).alias(f"_{c}") for c in within], F.col(_PART).alias("_of"), later.alias("_later"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in within]
    local = F.lead(value).over(Window.partitionBy(*within, _PART).orderBy(*order))
    joined = ranged.withColumn("_next", local).join(
        F.broadcast(goes_on.where("_later IS NOT NULL")), [F.col(_PART) == F.col("_of"), *same], "left"
    )
    return joined.select(*df.columns, F.coalesce("_next", "_later").alias(out))
