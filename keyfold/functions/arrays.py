"""Array transforms over integer and string lists.

The lambdas below compile to Spark's higher-order functions (``transform``/``filter``), so
lists are processed in the JVM with their order and null members preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_MIN = -(2**63)
_LONG_MAX = 2**63 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def checked_multiply(x: Column, factor: int) -> Column:
    """``x * factor`` that fails on a 64-bit overflow whatever the ANSI setting."""
    if factor == 0:
        return F.when(x.isNotNull(), F.lit(0).cast("bigint"))
    lo, hi = sorted((_LONG_MIN // factor, _LONG_MAX // factor))
    lo = lo if lo * factor >= _LONG_MIN else lo + 1
    hi = hi if hi * factor <= _LONG_MAX else hi - 1
    return F.when(x.isNull() | x.between(lo, hi), x * F.lit(factor)).otherwise(
        F.raise_error(F.lit(f"bigint overflow multiplying by {factor}"))
    )


def scale_evens(xs: Column | str, factor: int = 10) -> Column:
    """Multiply each even member by ``factor``; odd and null members, order and length stay."""
    return F.transform(
        _col(xs), lambda x: F.when(x % 2 == 0, checked_multiply(x, factor)).otherwise(x)
    )


def filter_scale_evens(xs: Column | str, factor: int = 10) -> Column:
    """Keep only the even members, in order, each multiplied by ``factor``."""
    return F.transform(even_members(xs), lambda x: checked_multiply(x, factor))


def odd_members(xs: Column | str) -> Column:
    """Members whose remainder on division by 2 is not zero, in order; nulls dropped."""
    return F.filter(_col(xs), lambda x: x % 2 != 0)


def even_members(xs: Column | str) -> Column:
    """Members whose remainder on division by 2 is zero, in order; nulls dropped."""
    return F.filter(_col(xs), lambda x: x % 2 == 0)


def sort_values(xs: Column | str, drop_nulls: bool = True) -> Column:
    """Ascending sort by the default binary order (UTF-8 bytes for strings), repeats kept."""
    c = _col(xs)
    if drop_nulls:
        c = F.filter(c, lambda x: x.isNotNull())
    return F.sort_array(c)
