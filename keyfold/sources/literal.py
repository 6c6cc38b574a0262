"""In-memory sources: one row per item, or a whole list as one array-valued row.

These serve small literal inputs (examples, tests).  Jobs over real data read tables with
:func:`keyfold.sources.read_table` instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_rows(
    spark: SparkSession, items: Iterable, schema: T.StructType | str
) -> DataFrame:
    """One row per item.  Scalars become one-column rows; tuples map onto the schema."""
    rows = [item if isinstance(item, (tuple, list, dict)) else (item,) for item in items]
    return spark.createDataFrame(rows, schema)


def source_array(
    spark: SparkSession,
    items: Sequence,
    element_type: T.DataType | str = "bigint",
    column: str = "xs",
) -> DataFrame:
    """A single row holding the whole list, order kept, in an array column."""
    if isinstance(element_type, str):
        element_type = T._parse_datatype_string(element_type)
    schema = T.StructType([T.StructField(column, T.ArrayType(element_type, True), True)])
    return spark.createDataFrame([(list(items),)], schema)
