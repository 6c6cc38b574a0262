"""Global combines: exact sums, capped sums and user-written merge folds.

Sums are taken as ``decimal(38,0)`` and converted back to ``bigint`` with a range check.
That makes them exact and independent of row order and task split: an intermediate
overflow cannot happen, and a total outside the 64-bit range fails the job instead of
wrapping.  Spark plans each of them as a partial aggregate per task, a single-partition
exchange of one row per task, and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint_checked(total: Column, what: str = "sum") -> Column:
    """Convert an exact decimal total to bigint, failing when it does not fit."""
    return F.when(total.isNull(), F.lit(None).cast("bigint")).when(
        total.between(_LONG_MIN, _LONG_MAX), total.cast("bigint")
    ).otherwise(F.raise_error(F.lit(f"{what} outside the bigint range")).cast("bigint"))


def exact_sum(v: Column | str) -> Column:
    """Aggregate: exact sum of the non-null values as bigint; null when there are none."""
    return to_bigint_checked(F.sum(_col(v).cast("decimal(38,0)")))


def bounded_sum(v: Column | str, bound: int) -> Column:
    """Aggregate: sum of non-negative values, capped at ``bound`` when ``bound > 0``.

    Capping once at the end equals capping at every merge, because all summands are
    non-negative; a negative value fails the job when a cap is in force.  With
    ``bound <= 0`` there is no cap.  Null when there is no value.  The sum is exact, so a
    total beyond the bigint range still yields the bound.
    """
    c = _col(v)
    if bound <= 0:
        return exact_sum(c)
    guarded = F.when(c < 0, F.raise_error(F.lit("bounded_sum needs values >= 0"))).otherwise(c)
    total = F.sum(guarded.cast("bigint").cast("decimal(38,0)"))
    capped = F.when(total > F.lit(bound), F.lit(bound).cast("decimal(38,0)")).otherwise(total)
    return capped.cast("bigint")


def combine_global(df: DataFrame, aggregate: Column, name: str) -> DataFrame:
    """Reduce the whole DataFrame to one row holding ``aggregate``."""
    return df.agg(aggregate.alias(name))


@dataclass(frozen=True)
class Merge:
    """A user-written binary merge, optionally with a vectorized form for whole batches.

    ``merge(a, b)`` must be associative and commutative, so the result cannot depend on
    how rows are split across tasks.  ``merge_batch(values)`` folds one Arrow batch of
    non-null ``decimal(38,0)`` values at once (in C++ where it can) and defaults to folding
    ``merge`` over the values as Python ints.
    """

    merge: Callable[[int, int], int]
    merge_batch: Callable[[object], int] | None = None

    def fold(self, values) -> int:
        if self.merge_batch is not None:
            return self.merge_batch(values)
        return reduce(self.merge, (int(v) for v in values.to_pylist()))


def capped_add(bound: int) -> Merge:
    """The merge ``add, then cap at bound when bound > 0``, with its vectorized batch form."""

    def cap(s: int) -> int:
        return bound if bound > 0 and s > bound else s

    def merge(a: int, b: int) -> int:
        return cap(a + b)

    def merge_batch(values) -> int:
        import pyarrow.compute as pc

        return cap(int(pc.sum(values).as_py()))

    return Merge(merge, merge_batch)


def fold_global(df: DataFrame, column: str, merge: Merge, out: str) -> DataFrame:
    """Fold a bigint column with a user merge into one row (null for no input).

    Each task folds its own partition to at most one value (level one, in parallel); the
    partials, one per task, move to a single task that folds them again (level two).  The
    second level sees one row per upstream task, never the data itself.  Intermediate
    values travel as ``decimal(38,0)``, so an uncapped fold cannot overflow between levels.
    """
    import pyarrow as pa

    from keyfold.session import ensure_library_on_executors

    ensure_library_on_executors(df.sparkSession)
    acc_schema = pa.schema([pa.field("acc", pa.decimal128(38, 0))])

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        acc = None
        for batch in batches:
            values = pc.drop_null(batch.column(0))
            if len(values) == 0:
                continue
            part = merge.fold(values)
            acc = part if acc is None else merge.merge(acc, part)
        if acc is not None:
            yield pa.RecordBatch.from_arrays([pa.array([Decimal(acc)], pa.decimal128(38, 0))], schema=acc_schema)

    level_one = df.select(F.col(column).cast("decimal(38,0)").alias("acc")).mapInArrow(
        fold_partition, "acc decimal(38,0)"
    )
    level_two = level_one.repartition(1).mapInArrow(fold_partition, "acc decimal(38,0)")
    return level_two.agg(to_bigint_checked(F.first("acc"), "fold").alias(out))
