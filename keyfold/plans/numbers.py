"""Integer-row jobs over ``number_rows``: parity flags, parity routing, sums and sinks.

Parity is the exact integer remainder on division by 2.  The parity router sends a row to
output 0 (remainder 0) or 1 (remainder 1); a negative odd value has remainder -1 and,
like a null value, fits no output.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.parity import even_or_zero, is_even, is_odd, parity_index, parity_index_nonneg
from keyfold.functions.text import indexed_line, value_text
from keyfold.operators.combine import Merge, bounded_sum as bounded_sum_agg, capped_add, exact_sum, fold_global
from keyfold.operators.routing import Routed, route
from keyfold.operators.sinks import deliver_lines, write_lines, write_table
from keyfold.session import full_uri, job_output_dir
from keyfold.sources.tables import read_table

# Default cap of the bounded sum.
DEFAULT_BOUND = 1_000_000_000


def rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``number_rows`` reduced to the two columns the jobs use."""
    return read_table(spark, data_dir, "number_rows").select("row_id", "v")


def route_parity(df: DataFrame) -> Routed:
    """Route rows by signed remainder into outputs 0 (even) and 1 (positive odd)."""
    return route(df, parity_index("v"), 2, range_reason="negative_odd")


def is_even_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with a flag telling whether its value is even (null for a null value)."""
    return rows(spark, data_dir).select("row_id", "v", is_even("v").alias("is_even"))


def parity_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's signed remainder on division by two: the parity router's output index."""
    return rows(spark, data_dir).select("row_id", parity_index("v").alias("idx"))


def even_or_zero_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's value when even, 0 when odd, null when null."""
    return rows(spark, data_dir).select("row_id", even_or_zero("v").alias("out"))


def partition_parity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows routed to output 0 or 1 as ``part``; the rejected-row count is written.

    ``rejected/`` holds one row: the number of rows with a null value or index -1.
    """
    out = out_dir or job_output_dir(spark, "partition_parity", data_dir)
    routed = route_parity(rows(spark, data_dir))
    write_table(routed.rejected.agg(F.count(F.lit(1)).alias("rejected")), f"{out}/rejected")
    return routed.routed


def partition_parity_nonneg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows routed by remainder in 0..1, so every odd value, negative or not, goes to 1."""
    return route(rows(spark, data_dir), parity_index_nonneg("v"), 2).routed


def parity_indexed_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """``index value`` lines for every routed row, written to ``lines/``."""
    out = out_dir or job_output_dir(spark, "parity_indexed_lines", data_dir)
    routed = route_parity(rows(spark, data_dir)).routed
    stored = write_table(
        routed.select("row_id", indexed_line(F.col("part"), F.col("v")).alias("line")),
        f"{out}/table",
    )
    write_lines(stored, "line", f"{out}/lines")
    return stored


def odd_rows_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Output 1 of the parity router written as text lines; unroutable rows quarantined."""
    out = out_dir or job_output_dir(spark, "odd_rows_report", data_dir)
    routed = route_parity(rows(spark, data_dir))
    write_table(routed.rejected, f"{out}/quarantine")
    stored = write_table(
        routed.routed.where(F.col("part") == 1).select("row_id", value_text("v").alias("line")),
        f"{out}/table",
    )
    write_lines(stored, "line", f"{out}/lines")
    return stored


def parity_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of parity outputs 0 and 1 (empty ones included) and of rejected rows.

    One pass: every row is counted under its output, or under ``rejected`` when its value
    is null or negative odd, so the three counts add up to the table's rows.
    """
    index = parity_index("v")
    counts = rows(spark, data_dir).agg(
        F.count_if(index == 0).alias("0"),
        F.count_if(index == 1).alias("1"),
        F.count_if(index.isNull() | (index == -1)).alias("rejected"),
    )
    outputs = [
        F.struct(F.lit(o).alias("output"), F.col(f"`{o}`").cast("bigint").alias("rows"))
        for o in ("0", "1", "rejected")
    ]
    return counts.select(F.inline(F.array(*outputs)))


def sum_per_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact total and row count of each parity output; both outputs always present.

    One pass and one global aggregation: each output's total and count are conditional
    aggregates, so no per-output shuffle or join is needed.
    """
    index = parity_index("v")
    values = rows(spark, data_dir)
    aggs = []
    for part in (0, 1):
        aggs.append(exact_sum(F.when(index == part, F.col("v"))).alias(f"total{part}"))
        aggs.append(F.count_if(index == part).cast("bigint").alias(f"rows{part}"))
    per_output = [
        F.struct(
            F.lit(part).cast("int").alias("part"),
            F.col(f"total{part}").alias("total"),
            F.col(f"rows{part}").alias("rows"),
        )
        for part in (0, 1)
    ]
    return values.agg(*aggs).select(F.inline(F.array(*per_output)))


def global_sum_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exact total of ``v`` as one row and one text line in ``lines/``."""
    out = out_dir or job_output_dir(spark, "global_sum_report", data_dir)
    total = rows(spark, data_dir).agg(exact_sum("v").alias("total"))
    stored = write_table(total.select("total", value_text("total").alias("line")), f"{out}/table")
    write_lines(stored, "line", f"{out}/lines")
    return stored


def bounded_sum(spark: SparkSession, data_dir: str, bound: int = DEFAULT_BOUND) -> DataFrame:
    """Sum of the non-negative values, capped at ``bound`` when ``bound > 0``."""
    nonneg = rows(spark, data_dir).where(F.col("v") >= 0)
    return nonneg.agg(bounded_sum_agg("v", bound).alias("capped"))


def udaf_bounded_sum(
    spark: SparkSession, data_dir: str, merge: Merge | None = None, bound: int = DEFAULT_BOUND
) -> DataFrame:
    """The capped sum computed by folding a user merge function over the values."""
    nonneg = rows(spark, data_dir).where(F.col("v") >= 0)
    return fold_global(nonneg, "v", merge or capped_add(bound), "capped")


class FolderLineTarget:
    """A line target that keeps one text file per task in a folder on any file system.

    Every attempt of a task writes a hidden file of its own.  The commit moves those of the
    successful attempts over ``part-<number>.txt``; what an earlier delivery left in further
    files is emptied, so the folder holds the lines of the last delivery alone.  The folder may
    be a local path or a URI that ``pyarrow.fs`` understands.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _open(self):
        from pyarrow import fs as pafs

        uri = self.folder if "://" in self.folder else "file://" + self.folder.removeprefix("file:")
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))

    def write(self, lines) -> str:
        filesystem, base = self._open()
        filesystem.create_dir(base, recursive=True)
        staged = f"{base}/.staged-{uuid.uuid4().hex}"  # a leading dot hides it from readers of the folder
        try:
            with filesystem.open_output_stream(staged) as out:
                for line in lines:
                    out.write(line.encode("utf-8"))
                    out.write(b"\n")
        except BaseException:
            filesystem.delete_file(staged)
            raise
        return staged

    def commit(self, staged: list[str]) -> None:
        from pyarrow import fs as pafs

        filesystem, base = self._open()
        for number, path in enumerate(staged):
            filesystem.move(path, f"{base}/part-{number:05d}.txt")
        for found in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
            part = re.fullmatch(r"part-(\d+)\.txt", found.base_name)
            if part and int(part[1]) >= len(staged):
                filesystem.open_output_stream(found.path).close()

    def abort(self, staged: list[str]) -> None:
        filesystem, _ = self._open()
        for path in staged:
            filesystem.delete_file(path)


def udf_line_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None, target=None) -> DataFrame:
    """Hand every odd value (negative odds included) as a text line to a user target.

    The target stages the lines of each task and commits them all at the end (see
    :func:`deliver_lines`).  The job returns an empty table with a ``line``.  The default target
    writes the lines into a new ``delivered/run-<id>/`` folder per run.
    """
    out = out_dir or job_output_dir(spark, "udf_line_sink", data_dir)
    sink = target or FolderLineTarget(full_uri(spark, f"{out}/delivered/run-{uuid.uuid4().hex}"))
    odd = rows(spark, data_dir).where(is_odd("v")).select(value_text("v").alias("line"))
    deliver_lines(odd, "line", sink)
    return spark.createDataFrame([], "line string")


# The jobs of this module, in the order they are documented.
JOBS = (
    is_even_rows,
    parity_index_rows,
    even_or_zero_rows,
    partition_parity,
    partition_parity_nonneg,
    parity_manifest,
    parity_indexed_lines,
    odd_rows_report,
    sum_per_parity,
    global_sum_report,
    bounded_sum,
    udaf_bounded_sum,
    udf_line_sink,
)
