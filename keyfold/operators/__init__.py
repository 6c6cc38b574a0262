"""DataFrame operators: rows, grouping, routing, combining, comparing, sketches, sinks, UDFs."""

from keyfold.operators.combine import (
    Merge,
    bounded_sum,
    capped_add,
    combine_global,
    exact_sum,
    fold_global,
)
from keyfold.operators.compare import multiset_diff
from keyfold.operators.grouping import cogroup, cogroup_staged, group_values, large_keys
from keyfold.operators.routing import (
    Routed,
    multi_output,
    partition_manifest,
    route,
    route_strict,
)
from keyfold.operators.rows import distinct_by, key_value, map_rows
from keyfold.operators.sinks import (
    deliver_lines,
    newest_rows,
    read_stored,
    write_batch,
    write_lines,
    write_snapshot,
    write_table,
)
from keyfold.operators.sketches import (
    approx_distinct,
    frequent_items,
    frequent_keys,
)
from keyfold.operators.udfs import cogroup_apply, emit_udtf, index_udf, list_udf

__all__ = [
    "Merge", "bounded_sum", "capped_add", "combine_global", "exact_sum", "fold_global",
    "multiset_diff", "cogroup", "cogroup_staged", "group_values", "Routed", "multi_output",
    "partition_manifest", "route", "route_strict", "distinct_by", "key_value", "map_rows",
    "deliver_lines", "read_stored", "newest_rows", "write_batch", "write_lines",
    "write_snapshot", "write_table", "approx_distinct", "frequent_items", "frequent_keys", "large_keys", "cogroup_apply",
    "emit_udtf", "index_udf", "list_udf",
]
