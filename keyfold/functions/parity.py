"""Parity and band arithmetic on 64-bit integers.

Everything uses exact integer remainder and truncating division, never a detour through
doubles, so values beyond 2**53 keep their true parity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_even(v: Column | str) -> Column:
    """True when the remainder on division by 2 is zero (0 and negative evens included)."""
    return _col(v) % 2 == 0


def is_odd(v: Column | str) -> Column:
    """True when the remainder on division by 2 is not zero (negative odds included)."""
    return _col(v) % 2 != 0


def parity_index(v: Column | str) -> Column:
    """Signed remainder on division by 2: 0 for even, 1 for positive odd, -1 for negative odd."""
    return _col(v) % 2


def parity_index_nonneg(v: Column | str) -> Column:
    """Remainder on division by 2 taken in 0..1: 0 for every even value, 1 for every odd one."""
    return F.pmod(_col(v), F.lit(2))


def even_or_zero(v: Column | str) -> Column:
    """The value when it is even, 0 when it is odd, null when it is null."""
    c = _col(v)
    return F.when(is_even(c), c).when(is_odd(c), F.lit(0).cast("bigint"))


def decile_index(p: Column | str, width: int = 10) -> Column:
    """Fixed-width band of a value: the value divided by ``width``, truncated toward zero.

    No range check: -9..9 give 0, 100 gives 10, -15 gives -1.
    """
    return F.call_function("div", _col(p), F.lit(width))


def band_predicate(p: Column | str, band: int, width: int = 10) -> Column:
    """``decile_index(p, width) == band`` written as a range, so it reaches the Parquet scan."""
    c = _col(p)
    if band > 0:
        return c.between(band * width, band * width + width - 1)
    if band == 0:
        return c.between(-(width - 1), width - 1)
    return c.between(band * width - (width - 1), band * width)
