"""Writing results: tables, text lines, per-output folders and keyed changes.

Every writer replaces earlier output at its destination, so rerunning a stopped job leaves
exactly one copy.  Writers that feed later reads return the DataFrame read back from what
was written: downstream work then starts from the stored table instead of recomputing the
plan that produced it, which also cuts the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import path_exists


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; with ``schema`` the partition columns keep their written types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_lines(
    df: DataFrame, line_col: str, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write one text line per row at ``path`` (replacing it).

    With ``partition_by`` each distinct value gets its own folder (``band=4/...``); values
    with no rows get no folder.  Null lines are not written.  A value holding a newline
    spans two physical lines: text output is for reading, not for parsing back.
    """
    cols = list(partition_by or [])
    out = df.where(F.col(line_col).isNotNull()).select(F.col(line_col).alias("value"), *cols)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.text(path)


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    batch_col: str = "batch_id",
    first: bool = False,
) -> None:
    """Write one micro-batch into its own partition of ``path``.

    Only the partitions this batch produces are replaced (dynamic partition overwrite), so
    replaying a batch after a restart rewrites the same files instead of adding copies.  With
    ``first``, the table starts anew: all batches of an earlier run are replaced.
    """
    if first and latest_snapshot(df.sparkSession, path) is not None:
        _publish(df.sparkSession, path, None)  # snapshots of an earlier run no longer hold
    cols = list(partition_by or []) + [batch_col]
    out = df.withColumn(batch_col, F.lit(int(batch_id)))
    if fmt == "text":
        out = out.where(F.col("line").isNotNull()).select(F.col("line").alias("value"), *cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if first else "dynamic")
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def newest_rows(
    spark: SparkSession,
    path: str,
    key: str,
    schema: str,
    batch_col: str = "batch_id",
    as_of: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Each key's row from the last batch that wrote one, of a table kept by :func:`write_batch`.

    Batches only add their changed rows, in a folder each, so a stop while one is written
    touches no earlier row, and repeating that batch completes it.  With ``as_of``, batches after
    that one don't count.  Batches that a snapshot covers are read from there.  ``only`` is a
    condition on the stored rows, which on partition columns spares reading the others.
    """
    stored = read_stored(spark, path, f"{schema}, {batch_col} int")
    if as_of is not None:
        stored = stored.where(F.col(batch_col) <= as_of)
    snapshot = latest_snapshot(spark, path)
    if snapshot is not None and (as_of is None or snapshot <= as_of):
        covered = read_stored(spark, f"{path}_snapshots/{snapshot}", f"{schema}, {batch_col} int")
        stored = stored.where(F.col(batch_col) > snapshot).unionByName(covered)
    if only is not None:
        stored = stored.where(only)
    values = [c for c in stored.columns if c not in (key, batch_col)]
    newest = stored.groupBy(key).agg(F.max_by(F.struct(*values), batch_col).alias("_newest"))
    return newest.select(key, "_newest.*")


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch that the published snapshot of a table covers; None without a snapshot."""
    pointer = f"{path}_snapshot"
    if not path_exists(spark, f"{pointer}/_SUCCESS"):
        return None
    return read_stored(spark, pointer, "batch_id int").first()["batch_id"]


def _publish(spark: SparkSession, path: str, batch_id: int | None) -> None:
    write_table(spark.range(1).select(F.lit(batch_id).cast("int").alias("batch_id")), f"{path}_snapshot")


def write_snapshot(
    spark: SparkSession,
    path: str,
    key: str,
    schema: str,
    batch_id: int,
    batch_col: str = "batch_id",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Merge all batches up to ``batch_id`` into one table, so that readers no longer have to.

    The merged rows go to a folder of their own.  A pointer to it is written last, and the batches
    stay as they are.  So a stop at any point leaves the table readable, with or without the snapshot.
    """
    merged = newest_rows(spark, path, key, schema, batch_col, as_of=batch_id)
    write_table(merged.withColumn(batch_col, F.lit(int(batch_id))), f"{path}_snapshots/{batch_id}", partition_by)
    _publish(spark, path, batch_id)


def deliver_lines(df: DataFrame, line_col: str, target) -> None:
    """Hand every line to ``target``, a user-written destination with commit and abort; no rows result.

    ``target.write(lines)`` gets the lines of one task as an iterator and returns what it staged.
    Once all tasks are done, ``target.commit(staged)`` makes the results visible, given one entry
    per task.  Only attempts that succeeded are among them, so a task that failed halfway and ran
    again, on whatever rows, delivers every line once.  When the job fails, ``target.abort(staged)``
    gets the entries there are.  Null lines are not delivered.

    A plain function ``target(partition, lines)`` also serves.  It delivers by itself, with nothing
    to commit, so a task that runs again calls it again.
    """
    from pyspark import TaskContext
    from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

    from keyfold.session import ensure_library_on_executors

    spark = df.sparkSession
    ensure_library_on_executors(spark)

    class Staged(WriterCommitMessage):
        def __init__(self, entry):
            self.entry = entry

    class Writer(DataSourceArrowWriter):
        def write(self, batches):
            lines = (line for batch in batches for line in batch.column(0).to_pylist())
            return Staged(target(TaskContext.get().partitionId(), lines) if plain else target.write(lines))

        def commit(self, messages):
            if not plain:
                target.commit([m.entry for m in messages])

        def abort(self, messages):
            if not plain:
                target.abort([m.entry for m in messages if m is not None])

    class Lines(DataSource):
        @classmethod
        def name(cls):
            return name

        def writer(self, schema, overwrite):
            return Writer()

    plain = not hasattr(target, "write")
    name = f"keyfold_lines_{uuid.uuid4().hex}"
    spark.dataSource.register(Lines)
    df.select(line_col).where(F.col(line_col).isNotNull()).write.format(name).mode("append").save()
