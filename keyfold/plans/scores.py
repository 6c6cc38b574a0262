"""Score jobs: ingest, percentile-band routing, band reports and expectation checks.

A result's band is its percentile divided by 10, truncated toward zero (fixed-width bands,
not quantiles).  Bands 0..9 are the outputs; a null percentile or a band outside 0..9 is
quarantined.  Rows repeated under one ``score_id`` are redeliveries and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.parity import band_predicate, decile_index
from keyfold.functions.text import band_line
from keyfold.operators.compare import multiset_diff
from keyfold.operators.grouping import cogroup, large_keys
from keyfold.operators.ranking import next_value, running_total
from keyfold.operators.routing import Routed, partition_manifest, route
from keyfold.operators.rows import distinct_by
from keyfold.operators.sinks import write_lines, write_table
from keyfold.operators.udfs import index_udf
from keyfold.session import job_output_dir
from keyfold.sources.tables import read_table

# Ten fixed-width percentile bands, 0..9, each ten percentiles wide.
BANDS = 10
BAND_WIDTH = 10
RESULT_COLUMNS = ["score_id", "student_id", "percentile"]


def distinct_results(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """``student_scores`` with one row per ``score_id`` (only ``columns`` are read)."""
    cols = list(columns or ["score_id", "student_id", "percentile", "recorded_at"])
    return distinct_by(read_table(spark, data_dir, "student_scores").select(*cols), ["score_id"])


def routable(percentile: str = "percentile"):
    """Percentiles whose band lies in 0..9 (-9..99), as a range the Parquet scan can use."""
    return F.col(percentile).between(-(BAND_WIDTH - 1), BANDS * BAND_WIDTH - 1)


def results_where(spark: SparkSession, data_dir: str, condition, columns=None) -> DataFrame:
    """Distinct results meeting ``condition``, filtered before de-duplication.

    Copies of one result share every column, so filtering first keeps the same results
    while the filter reaches the scan and the shuffle carries only matching rows.
    """
    cols = list(columns or RESULT_COLUMNS)
    rows = read_table(spark, data_dir, "student_scores").select(*cols).where(condition)
    return distinct_by(rows, ["score_id"])


def route_results(results: DataFrame, part_col: str = "part") -> Routed:
    """Route results into the ten percentile bands; the rest are rejected with a reason."""
    return route(results, decile_index("percentile", BAND_WIDTH), BANDS, part_col=part_col)


def load_student_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The clean results table: one row per ``score_id``, values copied unchanged."""
    out = out_dir or job_output_dir(spark, "student_results", data_dir)
    return write_table(distinct_results(spark, data_dir), f"{out}/results")


def quarantine_bad_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Results that fit no band: null percentile (``null``) or band outside 0..9."""
    out = out_dir or job_output_dir(spark, "score_quarantine", data_dir)
    unroutable = F.col("percentile").isNull() | ~routable()
    rejected = route_results(results_where(spark, data_dir, unroutable)).rejected
    return write_table(rejected.select(*RESULT_COLUMNS, "reason"), f"{out}/quarantine")


def decile_index_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result's band without range checks (null for a null percentile)."""
    results = distinct_results(spark, data_dir, ["score_id", "percentile"])
    return results.select("score_id", decile_index("percentile", BAND_WIDTH).alias("band"))


def partition_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed results with their band as ``part``; output ``i`` is ``part == i``."""
    return route_results(results_where(spark, data_dir, routable())).routed


def select_band(spark: SparkSession, data_dir: str, band: int = 4) -> DataFrame:
    """The results of one band (default 4: percentiles 40..49).

    The band test is a range on the percentile, so the Parquet scan filters rows before
    anything is de-duplicated.
    """
    if not 0 <= band < BANDS:
        raise ValueError(f"band must be in 0..{BANDS - 1}")
    rows = read_table(spark, data_dir, "student_scores").select(*RESULT_COLUMNS)
    return distinct_by(rows.where(band_predicate("percentile", band, BAND_WIDTH)), ["score_id"])


def band_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows, bands 0..9, with the number of distinct results routed to each."""
    results = results_where(spark, data_dir, routable(), ["score_id", "percentile"])
    routed = route_results(results, "band").routed
    return partition_manifest(routed, BANDS, "band", "results")


def percentile_band_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route every result and write ``band {percentile} band`` lines, one folder per band.

    The de-duplicated, banded results are written once (``results/``, one folder per band
    plus one for unroutable rows); the text lines (``lines/band=i/``), the quarantine
    (``quarantine/``) and the ten-row manifest (``manifest/``) are all derived from that
    stored table, so the input is scanned and shuffled only once.
    """
    out = out_dir or job_output_dir(spark, "percentile_band_report", data_dir)
    results = distinct_results(spark, data_dir, RESULT_COLUMNS)
    idx = decile_index("percentile", BAND_WIDTH)
    in_range = idx.between(0, BANDS - 1)
    staged = results.select(
        *RESULT_COLUMNS,
        F.when(in_range, idx).alias("band"),
        F.when(F.col("percentile").isNull(), F.lit("null"))
        .when(~in_range, F.lit("out_of_range"))
        .alias("reason"),
    )
    # Rebalancing by band splits large bands over several tasks and joins small ones, so the
    # number of files follows the size of the bands instead of tasks times bands.
    stored = write_table(staged.hint("rebalance", "band"), f"{out}/results", partition_by=["band"])
    routed = stored.where(F.col("band").isNotNull()).select(
        "score_id", "band", band_line(F.col("band"), F.col("percentile")).alias("line")
    )
    write_lines(routed.hint("rebalance", "band"), "line", f"{out}/lines", partition_by=["band"])
    write_table(
        stored.where(F.col("band").isNull()).select(*RESULT_COLUMNS, "reason"),
        f"{out}/quarantine",
    )
    write_table(partition_manifest(routed, BANDS, "band", "results"), f"{out}/manifest")
    return routed


def fortieth_band_check(spark: SparkSession, data_dir: str, band: int = 4) -> DataFrame:
    """Differences between the results routed to ``band`` and the hand-kept expectations.

    Both sides are counted per ``(score_id, percentile)`` in one aggregation; a routed
    result counts once however often it was redelivered.
    """
    actual = (
        read_table(spark, data_dir, "student_scores")
        .select("score_id", "percentile")
        .where(band_predicate("percentile", band, BAND_WIDTH))
    )
    expected = read_table(spark, data_dir, "score_expectations").select("score_id", "percentile")
    return multiset_diff(actual, expected, ["score_id", "percentile"], actual_once_per_group=True)


def group_percentiles_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the percentiles of its distinct results, ascending; ``[]`` if all null."""
    rows = read_table(spark, data_dir, "student_scores").select(
        "student_id", "score_id", "percentile"
    )
    hot = large_keys(rows, "student_id", "percentile")
    return cogroup(
        {"percentiles": rows},
        key="student_id",
        value="percentile",
        row_id="score_id",
        hot_keys=hot,
    )


def band_report_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student, the band of each result by ``score_id``, and how many fit no band."""
    rows = read_table(spark, data_dir, "student_scores").select("student_id", "score_id", "percentile").distinct()
    band = decile_index("percentile")
    entry = F.when(band.between(0, BANDS - 1), F.struct("score_id", band.cast("bigint").alias("band")))
    return rows.groupBy("student_id").agg(
        F.sort_array(F.collect_list(entry)).alias("results"),
        (F.count(F.lit(1)) - F.count(entry)).alias("quarantined"),
    )


def student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's mean percentile and its decile among all students.

    Only results that the percentile bands accept count.  Means are ranked by their value to 18
    decimals, so equal fractions are equal.  Students are counted per mean before the ranking.
    """
    results = results_where(spark, data_dir, routable())
    total, number = F.sum("percentile").cast("decimal(20,0)"), F.count("percentile").cast("decimal(20,0)")
    students = results.groupBy("student_id").agg(
        (F.sum("percentile") / F.count("percentile")).alias("mean_percentile"), (total / number).alias("mean")
    )
    means = students.groupBy("mean").agg(F.count(F.lit(1)).alias("students"))
    ranked = running_total(means, ["mean"], "students", "students_below")
    everyone = ranked.agg(F.sum("students").alias("everyone"))
    return (
        students.join(ranked, "mean")
        .join(F.broadcast(everyone))
        .select(
            "student_id",
            "mean_percentile",
            "students_below",
            F.expr("10 * students_below div everyone").alias("decile"),
        )
    )


def band_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often students move from one percentile band to another with their next result.

    Results that fit no band are skipped.  A student's results follow each other by
    ``recorded_at``, then ``score_id``.  Returns a row for every pair of bands, with the share
    of all moves out of ``from_band``.
    """
    columns = ["score_id", "student_id", "percentile", "recorded_at"]
    results = results_where(spark, data_dir, routable(), columns).withColumn("from_band", decile_index("percentile"))
    results = results.select("student_id", "recorded_at", "score_id", F.col("from_band").cast("int").alias("from_band"))
    followed = next_value(results, ["recorded_at", "score_id"], "from_band", "to_band", within=["student_id"])
    counts = followed.where("to_band IS NOT NULL").groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("moves"))
    pairs = spark.range(BANDS * BANDS).selectExpr(f"int(id div {BANDS}) AS from_band", f"int(id % {BANDS}) AS to_band")
    moves = pairs.join(F.broadcast(counts), ["from_band", "to_band"], "left").na.fill(0, ["moves"])
    leaving = F.sum("moves").over(Window.partitionBy("from_band"))
    return moves.withColumn("share", F.when(leaving > 0, F.col("moves") / leaving))


def reconcile_scores_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``score_id``, the recorded and the expected percentiles, every row counted."""
    recorded = read_table(spark, data_dir, "student_scores").select("score_id", "percentile")
    expected = read_table(spark, data_dir, "score_expectations").select("score_id", "percentile")
    return cogroup({"recorded": recorded, "expected": expected}, key="score_id", value="percentile")


def percentile_band(percentile):
    """A user-side routing function: the band of one result, or None."""
    if percentile is None:
        return None
    q = abs(percentile) // BAND_WIDTH
    return q if percentile >= 0 else -q


def udf_decile_partition(
    spark: SparkSession, data_dir: str, fn=percentile_band, out_dir: str | None = None
) -> DataFrame:
    """Route results by a user function of the percentile; unroutable rows are reported.

    The function runs once per result: the indexed results are written once
    (``indexed/``), and both the routed rows and the report of rows whose index is null
    or outside 0..9 (``rejected/``) are read from that table.
    """
    out = out_dir or job_output_dir(spark, "udf_decile_partition", data_dir)
    results = distinct_results(spark, data_dir, RESULT_COLUMNS)
    indexed = write_table(
        results.withColumn("index", index_udf(fn)(F.col("percentile"))), f"{out}/indexed"
    )
    routed = route(indexed, F.col("index"), BANDS)
    write_table(routed.rejected.drop("index"), f"{out}/rejected")
    return routed.routed.drop("index")


# The jobs of this module, in the order they are documented.
JOBS = (
    load_student_scores,
    quarantine_bad_scores,
    decile_index_scores,
    partition_decile,
    select_band,
    band_manifest,
    percentile_band_report,
    fortieth_band_check,
    group_percentiles_by_student,
    band_report_per_student,
    student_standing,
    band_moves,
    reconcile_scores_cogroup,
    udf_decile_partition,
)
