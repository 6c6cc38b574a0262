"""Declared schemas of the input tables and their batch and stream readers.

Every read passes an explicit schema, so no job depends on inference and a drifted file
fails loudly instead of silently changing types.  Column pruning and filters reach the
Parquet scan because all work downstream is written as Column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ts = T.TimestampType()
_long = T.LongType()
_str = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "contact_emails": _schema(
        ("email_row_id", _long), ("name", _str), ("email", _str), ("captured_at", _ts)
    ),
    "contact_phones": _schema(
        ("phone_row_id", _long), ("name", _str), ("phone", _str), ("captured_at", _ts)
    ),
    "contact_handles": _schema(
        ("handle_row_id", _long), ("name", _str), ("handle", _str), ("captured_at", _ts)
    ),
    "student_scores": _schema(
        ("score_id", _long), ("student_id", _long), ("percentile", _long), ("recorded_at", _ts)
    ),
    "score_expectations": _schema(("score_id", _long), ("percentile", _long)),
    "number_lists": _schema(
        ("list_id", _long), ("xs", T.ArrayType(_long, True)), ("created_at", _ts)
    ),
    "word_lists": _schema(
        ("list_id", _long), ("words", T.ArrayType(_str, True)), ("created_at", _ts)
    ),
    "number_rows": _schema(("row_id", _long), ("v", _long), ("created_at", _ts)),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (a file or a folder of part files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema; a missing column is an error."""
    path = table_path(data_dir, name)
    missing = set(SCHEMAS[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A table stored as a folder of part files is streamed file by file; a table stored as a
    single file is picked out of its parent folder with a path filter, since the file
    source only watches folders.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    from keyfold.session import is_directory

    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
