"""Bounded sketches for planning: distinct counts and frequent keys.

Both are single-pass, mergeable aggregates: every task builds a fixed-size sketch and only
sketches cross the network, so their cost does not grow with the number of distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """Aggregate: HyperLogLog++ estimate of distinct non-null values (relative SD ``rsd``).

    Register merges are order-independent, so the estimate does not depend on row order.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd)


def frequent_items(
    df: DataFrame,
    col: str,
    min_share: float,
    tracked: int = 10000,
    item_col: str = "item",
    share_col: str = "share",
) -> DataFrame:
    """Items whose estimated share of all rows of ``df`` is at least ``min_share``.

    A frequent-items sketch (``approx_top_k``) tracks at most ``tracked`` counters per task;
    its count error is a small fraction of the row count (about ``3.5 / tracked``), so
    shares are accurate to well under 0.001 with the default.  Null items are ignored in
    the output but counted in the total.  At most ``1 / min_share`` items can qualify, and all
    of them are asked for.
    """
    k = int(1 / min_share) + 2
    tracked = max(tracked, 4 * k)
    agg = df.agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {int(tracked)})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = agg.select(F.explode("_top").alias("_t"), "_n").select(
        F.col("_t.item").alias(item_col), (F.col("_t.count") / F.col("_n")).alias(share_col)
    )
    return items.where(F.col(item_col).isNotNull() & (F.col(share_col) >= F.lit(min_share)))


def frequent_keys(df: DataFrame, col: str, min_share: float) -> list:
    """Keys holding at least ``min_share`` of the rows, as a short Python list.

    The list has at most ``1 / min_share`` entries, so it is safe to collect and to use as a
    literal ``IN`` list in later plans.
    """
    rows = frequent_items(df.select(col), col, min_share).collect()
    return [r[0] for r in rows]
