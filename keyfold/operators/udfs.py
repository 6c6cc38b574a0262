"""Adapters that run user-written Python functions on Spark.

Column expressions remain the default; these adapters are for logic that can only be
written in Python.  Data crosses to Python workers in Arrow batches.  List-valued inputs
go through Arrow-optimized Python UDFs, which hand the function exact Python ints (a
pandas conversion would turn a list with nulls into floats and round values beyond 2**53).

* :func:`list_udf`       a function from one value (e.g. a list) to one value, per row.
* :func:`emit_udtf`      a function that emits to several named outputs, per row.
* :func:`index_udf`      a function from one row to an output index, for routing.
* :func:`cogroup_apply`  a function over one key and all of its values from several inputs.
* :func:`fold_global`    a binary merge folded over a column (in ``operators.combine``).
* :func:`deliver_lines`  a destination with commit and abort (in ``operators.sinks``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def _ship() -> None:
    from pyspark.sql import SparkSession

    from keyfold.session import ensure_library_on_executors

    spark = SparkSession.getActiveSession()
    if spark is not None:
        ensure_library_on_executors(spark)


def list_udf(fn: Callable, return_type: T.DataType | str = "array<bigint>") -> Callable[..., Column]:
    """Wrap ``fn`` as a per-row UDF; ``fn`` gets Python values (lists, ints, None)."""
    _ship()
    return F.udf(fn, return_type, useArrow=True)


def emit_udtf(
    df: DataFrame,
    value: str,
    fn: Callable[[object, Callable[[str, object], None]], None],
    value_type: str = "array<bigint>",
    tags: Sequence[str] = ("odd", "even"),
) -> DataFrame:
    """Run ``fn(value, emit)`` on each row of ``df``; every emitted pair becomes an output row.

    ``fn`` calls ``emit(tag, members)`` for any of ``tags`` and sees exact Python values.  The
    result has the other columns of ``df``, then ``tag`` and ``members``.  An Arrow table function
    does the work: whole batches cross to Python and back, and the other columns stay in Arrow.
    """
    _ship()
    allowed = frozenset(tags)
    kept = [f for f in df.schema.fields if f.name != value]
    members = T.StructType.fromDDL(f"members {value_type}")
    out_type = T.StructType([*kept, T.StructField("tag", T.StringType()), *members])
    members_type = to_arrow_type(members[0].dataType)

    class Emit:
        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            source, tagged, emitted = [], [], []

            def emit(tag: str, v: object) -> None:
                if tag not in allowed:
                    raise ValueError(f"unknown output {tag!r}; expected one of {sorted(allowed)}")
                tagged.append(tag)
                emitted.append(v)

            for row, item in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                fn(item, emit)
                source += [row] * (len(tagged) - len(source))
            others = [batch.column(i).take(pa.array(source, pa.int64())) for i in range(batch.num_columns - 1)]
            columns = [*others, pa.array(tagged, pa.string()), pa.array(emitted, members_type)]
            yield pa.Table.from_arrays(columns, names=out_type.names)

    rows = df.select(*[f.name for f in kept], value)
    return F.arrow_udtf(Emit, returnType=out_type)(rows.asTable())


def index_udf(fn: Callable, vectorized: bool = False) -> Callable[..., Column]:
    """Wrap an output-index function as a UDF returning bigint.

    With ``vectorized=False`` ``fn`` maps one row's values to an int (or None) and sees
    exact Python ints.  With ``vectorized=True`` it maps pandas Series to a Series and runs
    as a pandas UDF; pandas holds a bigint column with nulls as float64, so use the
    row-wise form when values may exceed 2**53.
    """
    _ship()
    if vectorized:
        @F.pandas_udf("bigint")
        def _vec(*cols: pd.Series) -> pd.Series:
            return pd.Series(fn(*cols), dtype="Int64")

        return _vec
    return F.udf(fn, "bigint", useArrow=True)


def cogroup_apply(
    sides: Mapping[str, DataFrame],
    key: str,
    fn: Callable[..., object],
    value: str = "value",
    row_id: str | None = None,
    out_col: str = "line",
    out_type: str = "string",
    hot_keys: DataFrame | Sequence | None = None,
) -> DataFrame:
    """Call ``fn(key, values_of_side_1, values_of_side_2, ...)`` once per key.

    The inputs are co-grouped natively (one exchange, partial aggregation, copies under one
    ``row_id`` removed), and ``fn`` then runs once per key in an Arrow-batched Python UDF,
    so Python sees one row per key instead of one pandas frame per key.  Values come in
    no guaranteed order.  The result has ``key`` and ``out_col``.
    """
    from keyfold.operators.grouping import cogroup

    _ship()
    names = list(sides)
    grouped = cogroup(
        sides, key=key, value=value, row_id=row_id, hot_keys=hot_keys, ordered=False
    )
    call = F.udf(fn, out_type, useArrow=True)
    return grouped.select(key, call(F.col(key), *[F.col(n) for n in names]).alias(out_col))
