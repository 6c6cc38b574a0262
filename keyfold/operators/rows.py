"""Row-wise operators: mapping, keying and de-duplicating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """One output row per input row, with the given named expressions as its columns."""
    return df.select(
        *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    )


def key_value(
    df: DataFrame, key: Column | str, value: Column | str, *extra: str
) -> DataFrame:
    """Turn each record into a ``(key, value)`` pair, keeping any ``extra`` columns."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(k.alias("key"), v.alias("value"), *extra)


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys``.

    Meant for redelivered copies (rows equal on their id are equal on every column), so any
    copy may be kept.  The plan aggregates map-side first, so a key repeated millions of
    times leaves each task as one row.
    """
    return df.dropDuplicates(list(keys))
