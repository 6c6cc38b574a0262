"""Streaming jobs over inputs that arrive as several files, with a restart in between.

Each table is split into files (rows dealt round-robin, so copies of one id land in
different files and therefore different micro-batches).  Half the files are streamed,
the query stops, the other half arrive, and the query is started again over the same
output folder.  The final state must equal the batch job over the whole table.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import norm
from keyfold.plans import contacts, lists, numbers, scores
from keyfold.sources.tables import SCHEMAS, table_path
from keyfold.streaming import jobs as streaming



def daily_totals(spark, data_dir, **_):
    rows = spark.read.parquet(table_path(data_dir, "number_rows")).where("v IS NOT NULL")
    days = rows.groupBy(F.to_date("created_at").alias("day")).agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("total"))
    return days.selectExpr("day", "total", "sum(total) OVER (ORDER BY day) AS running_total")


CASES = {
    "stream_contact_report": (("contact_emails", "contact_phones"), contacts.contact_report),
    "stream_contact_report_three_way": (
        ("contact_emails", "contact_phones", "contact_handles"), contacts.contact_report_three_way,
    ),
    "stream_band_routing": (("student_scores",), scores.percentile_band_report),
    "stream_band_manifest": (("student_scores",), scores.band_manifest),
    "stream_global_sum": (("number_rows",), lambda s, d, **k: numbers.global_sum_report(s, d, **k).select("total")),
    "stream_daily_totals": (("number_rows",), daily_totals),
    "stream_odd_rows": (("number_rows",), numbers.odd_rows_report),
    "stream_scale_evens": (("number_lists",), lists.scale_evens),
}


def rows_of(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def arrive(spark, src_dir, dst_dir, tables, parts, half):
    """Append one half of every table's files (``half`` 0 or 1) to ``dst_dir``."""
    for t in tables:
        df = spark.read.schema(SCHEMAS[t]).parquet(table_path(src_dir, t))
        tagged = df.withColumn("_f", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
        chunk = tagged.where((F.col("_f") % 2) == half).drop("_f")
        chunk.repartition(parts // 2, F.rand(seed=7)).write.mode("append").parquet(table_path(dst_dir, t))


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restart_equals_batch(spark, sf_small, tmp_path, name):
    tables, batch_job = CASES[name]
    data = str(tmp_path / "arriving")
    out = str(tmp_path / "stream_out")
    fn = getattr(streaming, name)
    arrive(spark, sf_small, data, tables, parts=6, half=0)
    fn(spark, data, out_dir=out, max_files_per_trigger=1).collect()
    arrive(spark, sf_small, data, tables, parts=6, half=1)
    final = fn(spark, data, out_dir=out, max_files_per_trigger=1)
    kwargs = {"out_dir": str(tmp_path / "batch_out")} if "out_dir" in batch_job.__code__.co_varnames else {}
    expected = batch_job(spark, sf_small, **kwargs)
    assert final.columns == expected.columns
    assert rows_of(final) == rows_of(expected)
    again = fn(spark, data, out_dir=out, max_files_per_trigger=1)
    assert rows_of(again) == rows_of(expected)


def test_band_lines_are_written_per_band(spark, sf_small, tmp_path):
    out = str(tmp_path / "s")
    streaming.stream_band_routing(spark, sf_small, out_dir=out).collect()
    lines = spark.read.text(f"{out}/lines")
    bands = {r.band for r in lines.select("band").distinct().collect()}
    assert bands <= set(range(10))
    sample = lines.where(F.col("band") == 4).first().value
    assert sample.startswith("4 {4") and sample.endswith("} 4")


@pytest.mark.parametrize("name", ["stream_contact_report", "stream_band_routing", "stream_odd_rows"])
def test_stream_restart_on_odd_tables(spark, odd_dir, tmp_path, name):
    tables, batch_job = CASES[name]
    data = str(tmp_path / "arriving")
    out = str(tmp_path / "stream_out")
    fn = getattr(streaming, name)
    arrive(spark, odd_dir, data, tables, parts=4, half=0)
    fn(spark, data, out_dir=out, max_files_per_trigger=1).collect()
    arrive(spark, odd_dir, data, tables, parts=4, half=1)
    final = fn(spark, data, out_dir=out, max_files_per_trigger=1)
    kwargs = {"out_dir": str(tmp_path / "batch_out")} if "out_dir" in batch_job.__code__.co_varnames else {}
    assert rows_of(final) == rows_of(batch_job(spark, odd_dir, **kwargs))


@pytest.mark.parametrize("name", ["stream_contact_report", "stream_global_sum", "stream_band_manifest"])
def test_processing_time_trigger_until_idle(spark, sf_small, tmp_path, name):
    tables, batch_job = CASES[name]
    fn = getattr(streaming, name)
    got = fn(spark, sf_small, out_dir=str(tmp_path / "s"), trigger={"processingTime": "1 second"})
    kwargs = {"out_dir": str(tmp_path / "b")} if "out_dir" in batch_job.__code__.co_varnames else {}
    assert rows_of(got) == rows_of(batch_job(spark, sf_small, **kwargs))


def test_a_frequent_name_is_spread_over_slices_and_batches(spark, tmp_path, monkeypatch):
    """A later capture of a frequent name changes one stored slice, and snapshots keep the report."""
    monkeypatch.setattr(streaming, "SNAPSHOT_EVERY", 2)
    data, out = str(tmp_path / "arriving"), str(tmp_path / "out")
    emails = [(i, "Ada", f"e{i % 70:02}", None) for i in range(200)]
    batches = [emails[:150], [*emails[150:], emails[0]], [(500, "Ada", "new", None)], [(501, "Bo", "b", None)]]
    spark.createDataFrame([], SCHEMAS["contact_phones"]).write.parquet(table_path(data, "contact_phones"))
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS["contact_emails"]).coalesce(1).write.mode("append").parquet(table_path(data, "contact_emails"))
        final = streaming.stream_contact_report(spark, data, out_dir=out)
        assert rows_of(final) == rows_of(contacts.contact_report(spark, data, out_dir=str(tmp_path / "batch")))
    stored = spark.read.parquet(f"{out}/slices")
    changed = Counter(r.batch_id for r in stored.where("part.name = 'Ada'").collect())
    assert max(changed.values()) == streaming.SLICES and changed[sorted(changed)[2]] == 1
