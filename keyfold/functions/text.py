"""Text rendering of values, lists and records.

``bracket_list`` prints a list the way a plain list printer does (``[1 2 3]``), and
``quoted_list`` the way the contact report does (``['a', 'b']``).  Nothing is escaped:
the output is for display, not for parsing back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(v: Column | str) -> Column:
    """A scalar in its plain text form (integers in plain decimal)."""
    return _col(v).cast("string")


def bracket_list(xs: Column | str) -> Column:
    """``[m1 m2 ...]``: non-null members in order, separated by single spaces; ``[]`` if none."""
    members = F.transform(_col(xs), lambda x: x.cast("string"))
    return F.concat(F.lit("["), F.array_join(members, " "), F.lit("]"))


def quoted_list(xs: Column | str, quote: str = "'", sep: str = ", ") -> Column:
    """``['a', 'b']``: non-null members in order, each quoted, unescaped; ``[]`` if none."""
    members = F.transform(_col(xs), lambda x: F.concat(F.lit(quote), x.cast("string"), F.lit(quote)))
    return F.concat(F.lit("["), F.array_join(members, sep), F.lit("]"))


def record_text(*fields: Column | str) -> Column:
    """A record in braces with its fields separated by spaces, e.g. ``{42}``."""
    return F.concat(F.lit("{"), F.concat_ws(" ", *[value_text(f) for f in fields]), F.lit("}"))


def format_fields(*fields: Column | str, sep: str = "; ") -> Column:
    """Fields joined by ``sep``; null when any field is null."""
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(f))
    return F.concat(*parts)


def labeled(label: str, text: Column | str) -> Column:
    """A constant label, a space, then the text."""
    return F.concat(F.lit(label + " "), _col(text))


def indexed_line(index: Column | str, v: Column | str) -> Column:
    """An output index, a space, then the value: ``1 7``."""
    return F.concat(value_text(index), F.lit(" "), value_text(v))


def band_line(band: Column | str, p: Column | str) -> Column:
    """Band, the value in braces, band again: ``4 {42} 4``."""
    b = value_text(band)
    return F.concat(b, F.lit(" "), record_text(p), F.lit(" "), b)
