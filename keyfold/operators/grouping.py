"""Co-grouping and grouping of keyed values.

``cogroup`` gives one row per key found in any input, with one sorted array per input that
holds all of that input's values for the key.  Values are never paired across inputs, so
there is no cross product.

Plan: every input is projected to ``(key, side, value)``, the projections are unioned, and
a single hash aggregation on the key builds the arrays, with partial aggregation before the
exchange.  When ``row_id`` is given, values are collected as a set of ``(value, row_id)``
pairs, which removes redelivered copies during that same aggregation instead of in a shuffle
of its own.

Hot keys: a key whose rows exceed one task's share is aggregated in two phases.  Phase one
sorts disjoint slices of its values in parallel tasks, phase two only merges the pre-sorted
slices.  :func:`large_keys` finds these keys, the null key included, by the size of their
rows; they stay a distributed table, which is joined to the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.session import shared_dir, task_bytes

_KEY = "_key"
_SIDE = "_side"
_VAL = "_val"
_SALT = "_salt"
_SLICES = "_slices"
_HOT = "_hot"

# Memory that a value takes in a grouped array besides its own bytes.
_VALUE_OVERHEAD = 24
# A table of large keys is sent to every executor only up to this size.
_BROADCAST_BYTES = 64 * 1024 * 1024
# Counters of the first search for large keys.
_BUCKETS = 4096


def _bytes_by_bucket(sized: DataFrame, buckets: int) -> DataFrame:
    """``bucket, bytes`` of rows with ``key, bytes``; equal keys share a bucket."""
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")
    return sized.groupBy(bucket).agg(F.sum("bytes").alias("bytes"))


def heavy_candidates(sized: DataFrame, share: int) -> DataFrame | None:
    """The rows of ``sized`` (``key, bytes``) whose key may add up to more than ``share`` bytes.

    Keys are hashed into buckets whose bytes are added up, so only counters are exchanged and no
    key above ``share`` can be missed.  Where the input is so large that ordinary keys alone fill
    the buckets, those above ``share`` are counted once more in as many buckets as the input's
    size calls for: four for each ``share``.  None when no bucket is above ``share``.
    """
    above = F.when(F.col("bytes") > share, F.col("bucket"))
    total, heavy = _bytes_by_bucket(sized, _BUCKETS).agg(F.sum("bytes"), F.collect_list(above)).first()
    if not heavy:
        return None
    rows = sized
    if len(heavy) < _BUCKETS // 4:
        rows = sized.where(F.pmod(F.xxhash64("key"), F.lit(_BUCKETS)).isin(heavy))
    buckets = 4 * (total // share + 1)
    if buckets <= _BUCKETS:
        return rows
    # At most a quarter of the buckets can be above the share: 8 bytes for each share of the input.
    finer = _bytes_by_bucket(rows, buckets).where(F.col("bytes") > share).select("bucket")
    finer = F.broadcast(finer) if 2 * buckets <= _BROADCAST_BYTES // 8 else finer
    return rows.join(finer, F.pmod(F.xxhash64("key"), F.lit(buckets)) == F.col("bucket"), "left_semi")


def large_keys(df: DataFrame, key: str, value: str) -> DataFrame | None:
    """Keys whose rows are more than one task should hold: ``key, slices``; None without any.

    A key above the session's ``keyfold.task.bytes`` gets one slice for each such share, whatever
    part of all rows it holds.  Exact sizes are only taken for the keys that
    :func:`heavy_candidates` leaves.  The result is stored in the shared folder.
    """
    share = task_bytes(df.sparkSession)
    width = F.coalesce(F.octet_length(F.col(value).cast("string")), F.lit(0)) + _VALUE_OVERHEAD
    candidates = heavy_candidates(df.select(F.col(key).alias("key"), width.cast("long").alias("bytes")), share)
    if candidates is None:
        return None
    shared_dir(df.sparkSession)
    sizes = candidates.groupBy("key").agg(F.sum("bytes").alias("bytes"))
    large = sizes.where(F.col("bytes") > share).select("key", F.ceil(F.col("bytes") / share).alias("slices")).checkpoint()
    width = F.coalesce(F.octet_length(F.col("key").cast("string")), F.lit(0)) + _VALUE_OVERHEAD
    size = large.agg(F.sum(width)).first()[0]
    if size is None:
        return None
    return F.broadcast(large) if size <= _BROADCAST_BYTES else large


def _with_slices(tagged: DataFrame, hot_keys: DataFrame | Sequence, salt_buckets: int, how: str) -> DataFrame:
    """``tagged`` with the number of slices of each row's key; ``how`` joins hot keys to it."""
    if isinstance(hot_keys, DataFrame):
        hot = hot_keys.select(F.col("key").alias(_HOT), F.col("slices").cast("bigint").alias(_SLICES))
        return tagged.join(hot, F.col(_KEY).eqNullSafe(F.col(_HOT)), how).drop(_HOT)
    is_hot = F.coalesce(F.col(_KEY).isin(hot_keys), F.lit(False)) if hot_keys else F.lit(False)
    if how == "left":
        return tagged.withColumn(_SLICES, F.when(is_hot, F.lit(salt_buckets).cast("bigint")))
    if how == "left_anti":
        return tagged.where(F.col(_KEY).isNull() | ~F.col(_KEY).isin(hot_keys))
    return tagged.where(F.col(_KEY).isin(hot_keys)).withColumn(_SLICES, F.lit(salt_buckets).cast("bigint"))


def _named(hot_keys: DataFrame | Sequence | None) -> DataFrame | list:
    return hot_keys if isinstance(hot_keys, DataFrame) else [k for k in (hot_keys or []) if k is not None]


def _slice(distinct: bool) -> Column:
    """The slice of a row among those of its key."""
    basis = F.col(_VAL)["id"] if distinct else F.xxhash64(F.col(_VAL), F.monotonically_increasing_id())
    return F.pmod(F.xxhash64(basis), F.col(_SLICES))


def _tagged(
    sides: Mapping[str, DataFrame], key: str, value: str, row_id: str | None
) -> DataFrame:
    parts = []
    for i, df in enumerate(sides.values()):
        if row_id:
            val = F.when(
                F.col(value).isNotNull(),
                F.struct(F.col(value).alias("v"), F.col(row_id).alias("id")),
            )
        else:
            val = F.col(value)
        parts.append(df.select(F.col(key).alias(_KEY), F.lit(i).alias(_SIDE), val.alias(_VAL)))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _collect(i: int, distinct: bool, ordered: bool = True) -> Column:
    picked = F.when(F.col(_SIDE) == i, F.col(_VAL))
    collected = F.collect_set(picked) if distinct else F.collect_list(picked)
    return F.sort_array(collected) if ordered else collected


def _finish(arr: Column, distinct: bool) -> Column:
    return F.transform(arr, lambda x: x["v"]) if distinct else arr


def cogroup(
    sides: Mapping[str, DataFrame],
    key: str = "key",
    value: str = "value",
    row_id: str | None = None,
    hot_keys: DataFrame | Sequence | None = None,
    salt_buckets: int = 32,
    ordered: bool = True,
) -> DataFrame:
    """Co-group any number of keyed inputs.

    ``sides`` maps an output column name to a DataFrame with columns ``key`` and ``value``
    (and ``row_id`` when given).  The result has the key column and one array column per
    side: that side's non-null values for the key, ascending (UTF-8 byte order for strings),
    repeats kept, ``[]`` when the side has none.  Null keys form one group.  With ``row_id``,
    rows of one side sharing a ``row_id`` count once.  ``ordered=False`` skips the sort
    when the consumer does not need it.

    ``hot_keys`` are aggregated in slices: the table that :func:`large_keys` gives, or a list
    of keys to deal into ``salt_buckets`` slices each.
    """
    names = list(sides)
    distinct = row_id is not None
    tagged = _tagged(sides, key, value, row_id)

    def single_phase(df: DataFrame) -> DataFrame:
        aggs = [_collect(i, distinct, ordered).alias(n) for i, n in enumerate(names)]
        out = df.groupBy(_KEY).agg(*aggs)
        return out.select(
            F.col(_KEY).alias(key), *[_finish(F.col(n), distinct).alias(n) for n in names]
        )

    hot = _named(hot_keys)
    if isinstance(hot, list) and (not hot or salt_buckets <= 1):
        return single_phase(tagged)

    cold = single_phase(_with_slices(tagged, hot, salt_buckets, "left_anti"))
    salted = _with_slices(tagged, hot, salt_buckets, "inner").withColumn(_SALT, _slice(distinct))
    partial = salted.groupBy(_KEY, _SALT).agg(
        *[_collect(i, distinct, ordered).alias(n) for i, n in enumerate(names)]
    )

    def merge(n: str) -> Column:
        flat = F.flatten(F.collect_list(n))
        return (F.sort_array(flat) if ordered else flat).alias(n)

    merged = partial.groupBy(_KEY).agg(*[merge(n) for n in names])
    hot_part = merged.select(
        F.col(_KEY).alias(key), *[_finish(F.col(n), distinct).alias(n) for n in names]
    )
    return cold.unionByName(hot_part)


def cogroup_staged(
    sides: Mapping[str, DataFrame],
    stage: str,
    key: str = "key",
    value: str = "value",
    row_id: str | None = None,
    hot_keys: DataFrame | Sequence | None = None,
    salt_buckets: int = 32,
) -> DataFrame:
    """:func:`cogroup` that reads its inputs once, staging phase one in a table at ``stage``.

    Every row gets a salt (a slice number for hot keys, 0 otherwise) and one aggregation on
    ``(key, salt)`` does all the grouping, behind a single exchange.  That result is written
    to ``stage``; cold keys are final there, and only the slices of hot keys are merged
    afterwards, from the stored table.  ``hot_keys`` and the result are as in ``cogroup``.
    """
    from keyfold.operators.sinks import write_table

    names = list(sides)
    distinct = row_id is not None
    tagged = _tagged(sides, key, value, row_id)
    hot = _named(hot_keys)
    sliced = _with_slices(tagged, hot, salt_buckets, "left").withColumn(_SLICES, F.coalesce(_SLICES, F.lit(1)))
    salt = F.when(F.col(_SLICES) > 1, _slice(distinct)).otherwise(F.lit(0))
    partial = sliced.withColumn(_SALT, salt).groupBy(_KEY, _SLICES, _SALT).agg(
        *[_collect(i, distinct).alias(n) for i, n in enumerate(names)]
    )
    stored = write_table(partial, stage)
    both = stored.where(F.col(_SLICES) == 1).select(_KEY, *names)
    if isinstance(hot, DataFrame) or hot:
        merged = stored.where(F.col(_SLICES) > 1).groupBy(_KEY).agg(
            *[F.sort_array(F.flatten(F.collect_list(n))).alias(n) for n in names]
        )
        both = both.unionByName(merged)
    return both.select(
        F.col(_KEY).alias(key), *[_finish(F.col(n), distinct).alias(n) for n in names]
    )


def group_values(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    out: str = "values",
    row_id: str | None = None,
    hot_keys: DataFrame | Sequence | None = None,
) -> DataFrame:
    """All non-null values of each key of one input, ascending, repeats kept."""
    return cogroup({out: df}, key=key, value=value, row_id=row_id, hot_keys=hot_keys)
