"""Multiset comparison of two DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(
    actual: DataFrame,
    expected: DataFrame,
    columns: Sequence[str],
    actual_once_per_group: bool = False,
    status_col: str = "status",
    copies_col: str = "copies",
) -> DataFrame:
    """Rows whose number of occurrences differs between ``actual`` and ``expected``.

    ``status`` is ``missing`` when ``expected`` has more occurrences and ``unexpected`` when
    ``actual`` has more; ``copies`` is the difference.  Nulls compare equal.  Both inputs
    are unioned and counted in one grouped aggregation, so the comparison costs a single
    exchange whatever the number of differences.

    ``actual_once_per_group`` counts every group present in ``actual`` once: use it when
    ``columns`` include an id whose repeated rows are copies of one row, which folds the
    de-duplication of ``actual`` into the same aggregation.
    """
    cols = list(columns)
    a = actual.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_e"))
    e = expected.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    a_count = F.max("_a") if actual_once_per_group else F.sum("_a")
    counts = a.unionByName(e).groupBy(*cols).agg(
        a_count.cast("bigint").alias("_na"), F.sum("_e").cast("bigint").alias("_ne")
    )
    diff = F.col("_na") - F.col("_ne")
    return counts.where(diff != 0).select(
        F.when(diff < 0, F.lit("missing")).otherwise(F.lit("unexpected")).alias(status_col),
        *cols,
        F.abs(diff).alias(copies_col),
    )
