"""Streaming jobs: contact report, band routing and manifest, sums, odd rows, list scaling.

Each job takes ``(spark, data_dir, out_dir=None, max_files_per_trigger=None, trigger=None,
until_idle=True)``, runs its query (by default until all available input is processed; see
:func:`run` for continuous triggers), and returns the stored result.  State that
must span batches (seen ids, per-name values, per-band counts, running totals) lives in
Spark's state store; with the RocksDB provider it is spread over executors and disk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from keyfold.functions.arrays import scale_evens as scale_evens_expr
from keyfold.functions.parity import decile_index, parity_index
from keyfold.functions.text import band_line, value_text
from keyfold.operators.combine import to_bigint_checked
from keyfold.operators.routing import route
from keyfold.operators.sinks import newest_rows, read_stored, write_batch, write_snapshot, write_table
from keyfold.plans.contacts import (
    CONTACT_SOURCES,
    REPORT_STORE_SCHEMA,
    SIDE_COLUMNS,
    SNAPSHOT_EVERY,
    render_report,
)
from keyfold.session import job_output_dir, path_exists
from keyfold.sources.tables import stream_table

# Number of percentile bands (outputs 0..9).
BANDS = 10


def run(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> None:
    """Run a streaming query with its checkpoint; failures are raised.

    Without ``trigger`` the query processes everything available now and stops.  With a
    trigger (keyword arguments of ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "1 minute"}``) it runs continuously: until the input available at
    start has been processed when ``until_idle``, otherwise until it is stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(**trigger).start()
        try:
            if until_idle:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            if query.isActive:
                query.stop()
    if query.exception() is not None:
        raise query.exception()


def _contact_stream(spark, data_dir, source, mfpt):
    table, id_col, value_col = CONTACT_SOURCES[source]
    rows = stream_table(spark, data_dir, table, mfpt)
    return rows.select(
        F.lit(source).alias("source"),
        F.col(id_col).alias("row_id"),
        "name",
        F.col(value_col).alias("value"),
    )


# The captures of a name are kept in so many values of streaming state.
SLICES = 16
# Stored slices are kept in so many buckets by name, of which a batch reads those it touches.
BUCKETS = 16


def _store_slices(spark: SparkSession, out: str, batch: DataFrame, batch_id: int, sides: list[str]) -> None:
    """Store the slices that a batch changed, then the lines of their names, merged from all slices."""
    path = f"{out}/slices"
    schema = ", ".join(
        ["part struct<name: string, slice: int>", *(f"{c} array<struct<v: string, id: bigint>>" for c in sides), "bucket int"]
    )
    bucket = F.pmod(F.xxhash64("part.name"), F.lit(BUCKETS)).cast("int")
    write_batch(batch.withColumn("bucket", bucket).hint("rebalance", "bucket"), path, batch_id, partition_by=["bucket"])
    written = read_stored(spark, path, f"{schema}, batch_id int").where(F.col("batch_id") == batch_id)
    changed = written.select("bucket", F.col("part.name").alias("name")).distinct()
    touched = F.col("bucket").isin([r["bucket"] for r in changed.select("bucket").distinct().collect()])
    slices = newest_rows(spark, path, "part", schema, as_of=batch_id, only=touched).withColumn("name", F.col("part.name"))
    whole = slices.join(changed, ["bucket", "name"], "left_semi").groupBy("name").agg(
        *[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in sides]
    )
    lines = render_report(whole.select("name", *[F.transform(c, lambda x: x["v"]).alias(c) for c in sides]), sides)
    write_batch(lines, f"{out}/report", batch_id)
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        write_snapshot(spark, path, "part", schema, batch_id, partition_by=["bucket"])
        write_snapshot(spark, f"{out}/report", "name", REPORT_STORE_SCHEMA, batch_id)


def _stream_report(
    spark: SparkSession,
    data_dir: str,
    out: str,
    sources: tuple[str, ...],
    max_files_per_trigger: int | None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Run the report of ``sources`` as a stream into ``out`` and return the stored lines.

    State is kept per name and slice of the capture ids: the set of ``(value, capture id)`` pairs
    per source, so a capture redelivered in a later batch is not counted twice.  Each batch
    stores the slices it changed in ``slices/``, so a new capture of a very frequent name changes one
    value of state, not all its captures, and the lines of the names they belong to in ``report/``.
    """
    streams = [_contact_stream(spark, data_dir, s, max_files_per_trigger) for s in sources]
    rows = reduce(lambda a, b: a.unionByName(b), streams)
    rows = rows.where(F.col("name").isNotNull() & F.col("value").isNotNull())
    pair = F.struct(F.col("value").alias("v"), F.col("row_id").alias("id"))
    sides = [SIDE_COLUMNS[s] for s in sources]
    part = F.struct("name", F.pmod(F.xxhash64("row_id"), F.lit(SLICES)).cast("int").alias("slice"))
    state = rows.groupBy(part.alias("part")).agg(
        *[F.collect_set(F.when(F.col("source") == s, pair)).alias(SIDE_COLUMNS[s]) for s in sources]
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        _store_slices(spark, out, batch, batch_id, sides)

    run(
        state.writeStream.outputMode("update").foreachBatch(store),
        f"{out}/_checkpoint",
        trigger,
        until_idle,
    )
    return newest_rows(spark, f"{out}/report", "name", REPORT_STORE_SCHEMA)


def stream_contact_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """The contact report kept current as e-mail and phone captures arrive."""
    out = out_dir or job_output_dir(spark, "stream_contact_report", data_dir)
    return _stream_report(
        spark, data_dir, out, ("email", "phone"), max_files_per_trigger, trigger, until_idle
    )


def stream_contact_report_three_way(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """The three-source report (e-mails, phones, chat handles) kept current as captures arrive."""
    out = out_dir or job_output_dir(spark, "stream_contact_report_three_way", data_dir)
    return _stream_report(
        spark, data_dir, out, ("email", "phone", "handle"), max_files_per_trigger, trigger,
        until_idle,
    )


def _scores_stream(spark, data_dir, mfpt, condition=None) -> DataFrame:
    """Distinct results as a stream; ``condition`` filters before the de-duplication state."""
    rows = stream_table(spark, data_dir, "student_scores", mfpt).select(
        "score_id", "student_id", "percentile"
    )
    if condition is not None:
        rows = rows.where(condition)
    return rows.dropDuplicates(["score_id"])


def stream_band_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Band lines appended per band as results arrive; unroutable results quarantined.

    Each batch owns the ``batch_id=<n>`` folders it writes under ``lines/band=<b>/``,
    ``table/band=<b>/`` and ``quarantine/``, and replaying it replaces exactly those.
    """
    out = out_dir or job_output_dir(spark, "stream_band_routing", data_dir)
    results = _scores_stream(spark, data_dir, max_files_per_trigger)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            routed = route(batch, decile_index("percentile"), BANDS, part_col="band")
            lines = routed.routed.select(
                "score_id", F.col("band").cast("bigint").alias("band"),
                band_line(F.col("band"), F.col("percentile")).alias("line"),
            )
            write_batch(lines, f"{out}/table", batch_id, partition_by=["band"])
            write_batch(lines.select("line", "band"), f"{out}/lines", batch_id, fmt="text", partition_by=["band"])
            write_batch(routed.rejected, f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run(results.writeStream.foreachBatch(route_batch), f"{out}/_checkpoint", trigger, until_idle)
    table = f"{out}/table"
    if not path_exists(spark, table):
        return spark.createDataFrame([], "score_id bigint, band bigint, line string")
    stored = read_stored(spark, table, "score_id bigint, line string, band bigint, batch_id int")
    return stored.select("score_id", "band", "line")


def stream_band_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Per-band counts of distinct routed results, kept current as results arrive."""
    out = out_dir or job_output_dir(spark, "stream_band_manifest", data_dir)
    band = decile_index("percentile")
    results = _scores_stream(spark, data_dir, max_files_per_trigger, band.between(0, BANDS - 1))
    counts = (
        results.groupBy(band.cast("int").alias("band"))
        .agg(F.count(F.lit(1)).alias("results"))
    )
    manifest = f"{out}/manifest"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(_manifest_from_counts(spark, batch), manifest)

    run(
        counts.writeStream.outputMode("complete").foreachBatch(store),
        f"{out}/_checkpoint",
        trigger,
        until_idle,
    )
    if not path_exists(spark, manifest):
        return _manifest_from_counts(spark, spark.createDataFrame([], "band int, results bigint"))
    return read_stored(spark, manifest, "band int, results bigint")


def _manifest_from_counts(spark: SparkSession, counts: DataFrame) -> DataFrame:
    bands = spark.range(BANDS).select(F.col("id").cast("int").alias("band"))
    return bands.join(F.broadcast(counts), "band", "left").select(
        "band", F.coalesce(F.col("results"), F.lit(0)).cast("bigint").alias("results")
    )


def stream_global_sum(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """The exact running total of ``v``; the stored row is the total after all batches."""
    out = out_dir or job_output_dir(spark, "stream_global_sum", data_dir)
    values = stream_table(spark, data_dir, "number_rows", max_files_per_trigger).select("v")
    running = values.agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("t"))
    total = f"{out}/total"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.select(to_bigint_checked(F.col("t")).alias("total")), total)

    run(
        running.writeStream.outputMode("complete").foreachBatch(store),
        f"{out}/_checkpoint",
        trigger,
        until_idle,
    )
    if not path_exists(spark, total):
        return spark.createDataFrame([(None,)], "total bigint")
    return read_stored(spark, total, "total bigint")


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """The exact total of ``v`` for each UTC day, and the running total up to that day.

    State is one total per day, without a watermark, so a row counts however late it arrives.
    Every batch stores all days anew, which corrects the day of a late row and all later ones.
    """
    out = out_dir or job_output_dir(spark, "stream_daily_totals", data_dir)
    rows = stream_table(spark, data_dir, "number_rows", max_files_per_trigger).where(F.col("v").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    totals = rows.groupBy(day.alias("day")).agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("total"))
    so_far = F.sum("total").over(Window.orderBy("day"))  # over one row a day
    days, schema = f"{out}/days", "day date, total decimal(38,0), running_total decimal(38,0)"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("running_total", so_far), days)

    run(totals.writeStream.outputMode("complete").foreachBatch(store), f"{out}/_checkpoint", trigger, until_idle)
    if not path_exists(spark, days):
        return spark.createDataFrame([], schema)
    return read_stored(spark, days, schema)


def stream_odd_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Positive odd values appended as text lines as rows arrive; unroutable rows quarantined."""
    out = out_dir or job_output_dir(spark, "stream_odd_rows", data_dir)
    rows = stream_table(spark, data_dir, "number_rows", max_files_per_trigger).select("row_id", "v")

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            routed = route(batch, parity_index("v"), 2, range_reason="negative_odd")
            odd = routed.routed.where(F.col("part") == 1).select(
                "row_id", value_text("v").alias("line")
            )
            write_batch(odd, f"{out}/table", batch_id)
            write_batch(odd.select("line"), f"{out}/lines", batch_id, fmt="text")
            write_batch(routed.rejected, f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run(rows.writeStream.foreachBatch(route_batch), f"{out}/_checkpoint", trigger, until_idle)
    table = f"{out}/table"
    if not path_exists(spark, table):
        return spark.createDataFrame([], "row_id bigint, line string")
    return read_stored(spark, table, "row_id bigint, line string, batch_id int").select("row_id", "line")


def stream_scale_evens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    until_idle: bool = True,
) -> DataFrame:
    """Lists with even members scaled by ten, appended through the exactly-once file sink."""
    out = out_dir or job_output_dir(spark, "stream_scale_evens", data_dir)
    lists = stream_table(spark, data_dir, "number_lists", max_files_per_trigger)
    scaled = lists.select("list_id", "xs", scale_evens_expr("xs").alias("scaled"))
    table = f"{out}/table"
    run(
        scaled.writeStream.format("parquet").option("path", table),
        f"{out}/_checkpoint",
        trigger,
        until_idle,
    )
    return spark.read.parquet(table).select("list_id", "xs", "scaled")


# The jobs of this module, in the order they are documented.
JOBS = (
    stream_contact_report,
    stream_contact_report_three_way,
    stream_band_routing,
    stream_band_manifest,
    stream_global_sum,
    stream_daily_totals,
    stream_odd_rows,
    stream_scale_evens,
)
