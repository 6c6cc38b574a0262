"""Column expressions.  All of them run inside the JVM; none calls Python."""

from keyfold.functions.arrays import (
    checked_multiply,
    even_members,
    filter_scale_evens,
    odd_members,
    scale_evens,
    sort_values,
)
from keyfold.functions.parity import (
    band_predicate,
    decile_index,
    even_or_zero,
    is_even,
    is_odd,
    parity_index,
    parity_index_nonneg,
)
from keyfold.functions.text import (
    band_line,
    bracket_list,
    format_fields,
    indexed_line,
    labeled,
    quoted_list,
    record_text,
    value_text,
)

__all__ = [
    "checked_multiply",
    "even_members",
    "filter_scale_evens",
    "odd_members",
    "scale_evens",
    "sort_values",
    "band_predicate",
    "decile_index",
    "even_or_zero",
    "is_even",
    "is_odd",
    "parity_index",
    "parity_index_nonneg",
    "band_line",
    "bracket_list",
    "format_fields",
    "indexed_line",
    "labeled",
    "quoted_list",
    "record_text",
    "value_text",
]
