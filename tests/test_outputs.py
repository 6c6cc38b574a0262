"""Written outputs: text read back equals the returned rows, and reruns leave one copy."""

from __future__ import annotations

from collections import Counter

import pytest

from pyspark.sql import functions as F

from keyfold.plans import contacts, lists, numbers, scores


def text_lines(spark, path):
    return Counter(r.value for r in spark.read.text(path).collect())


def test_report_lines_round_trip_and_rerun(spark, sf_small, out_dir):
    first = Counter(r.line for r in contacts.contact_report(spark, sf_small, out_dir).collect())
    lines = Counter(r.line for r in contacts.contact_report(spark, sf_small, out_dir).collect())
    assert lines == first
    if not any("\n" in line for line in lines):
        assert text_lines(spark, f"{out_dir}/lines") == lines
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantine.where(F.col("name").isNotNull() & F.col("value").isNotNull()).count() == 0


def test_band_report_writes_one_folder_per_band(spark, sf_small, out_dir):
    routed = scores.percentile_band_report(spark, sf_small, out_dir)
    on_disk = spark.read.text(f"{out_dir}/lines")
    per_band = {r.band: r.c for r in on_disk.groupBy("band").agg(F.count("*").alias("c")).collect()}
    expected = {r.band: r.c for r in routed.groupBy("band").agg(F.count("*").alias("c")).collect()}
    assert per_band == expected
    manifest = spark.read.parquet(f"{out_dir}/manifest").orderBy("band").collect()
    assert [r.band for r in manifest] == list(range(10))
    assert sum(r.results for r in manifest) == routed.count()
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").count()
    distinct_ids = spark.read.parquet(f"{sf_small}/student_scores.parquet").select("score_id").distinct().count()
    assert quarantined + routed.count() == distinct_ids


def test_band_files_follow_the_data_volume(spark, sf_mid, out_dir):
    def files(folder):
        names = spark.read.text(f"{folder}/lines").select("band", F.input_file_name().alias("file")).distinct()
        return {r.band: r["count"] for r in names.groupBy("band").count().collect()}

    scores.percentile_band_report(spark, sf_mid, f"{out_dir}/whole")
    assert set(files(f"{out_dir}/whole").values()) == {1}
    # With less data a file, the same bands take several.
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = [spark.conf.get(c) for c in sizes]
    for conf in sizes:
        spark.conf.set(conf, "500b")
    try:
        scores.percentile_band_report(spark, sf_mid, f"{out_dir}/split")
    finally:
        for conf, value in zip(sizes, before, strict=True):
            spark.conf.set(conf, value)
    assert max(files(f"{out_dir}/split").values()) > 1


def test_list_lines_round_trip(spark, sf_small, out_dir):
    stored = lists.scale_evens_report(spark, sf_small, out_dir)
    assert text_lines(spark, f"{out_dir}/lines") == Counter(r.line for r in stored.collect())


def test_global_sum_line(spark, sf_small, out_dir):
    row = numbers.global_sum_report(spark, sf_small, out_dir).first()
    assert text_lines(spark, f"{out_dir}/lines") == Counter([row.line])
    assert row.line == str(row.total)


def test_incremental_rerun_leaves_report_unchanged(spark, sf_small, out_dir):
    first = Counter(map(tuple, contacts.contact_report_incremental(spark, sf_small, out_dir).collect()))
    second = Counter(map(tuple, contacts.contact_report_incremental(spark, sf_small, out_dir).collect()))
    batch = Counter(map(tuple, contacts.contact_report(spark, sf_small, out_dir + "_batch").collect()))
    assert first == second == batch


def test_ingest_splits_every_capture_once(spark, sf_small, out_dir):
    keyed = contacts.load_keyed_contacts(spark, sf_small, out_dir + "_keyed")
    bad = contacts.contact_quarantine(spark, sf_small, out_dir + "_quarantine")
    ids = keyed.select("source", "row_id").union(bad.select("source", "row_id"))
    assert ids.count() == ids.distinct().count()
    raw = contacts.tagged_captures(spark, sf_small).select("source", "row_id").distinct().count()
    assert ids.count() == raw


def test_parity_rejects_are_counted(spark, sf_small, out_dir):
    routed = numbers.partition_parity(spark, sf_small, out_dir).count()
    rejected = spark.read.parquet(f"{out_dir}/rejected").first().rejected
    assert routed + rejected == spark.read.parquet(f"{sf_small}/number_rows.parquet").count()


def test_replayed_batch_replaces_its_own_files(spark, tmp_path):
    from keyfold.operators import write_batch

    path = str(tmp_path / "t")
    df = spark.range(10).selectExpr("id", "cast(id % 3 as bigint) as band")
    write_batch(df, path, 0, partition_by=["band"])
    write_batch(df, path, 1, partition_by=["band"])
    write_batch(df, path, 1, partition_by=["band"])
    back = spark.read.parquet(path)
    assert back.count() == 20
    assert sorted(r.batch_id for r in back.select("batch_id").distinct().collect()) == [0, 1]


def test_stopped_batch_loses_no_rows(spark, tmp_path):
    from keyfold.operators import newest_rows, write_batch

    path, schema = str(tmp_path / "store"), "name string, line string"
    write_batch(spark.createDataFrame([(f"k{i}", "old") for i in range(40)], schema), path, 0)
    untouched = {f: f.stat().st_mtime_ns for f in (tmp_path / "store" / "batch_id=0").iterdir()}
    update = spark.createDataFrame([("k1", "new"), ("k39", "new"), ("k99", "new")], schema)
    write_batch(update, path, 1)
    # A stop inside the second write can leave its folder missing; the batch is then repeated.
    (tmp_path / "store" / "batch_id=1").rename(tmp_path / "unfinished")
    assert {r.line for r in newest_rows(spark, path, "name", schema).collect()} == {"old"}
    for _ in range(2):
        write_batch(update, path, 1)
        got = {r.name: r.line for r in newest_rows(spark, path, "name", schema).collect()}
        assert len(got) == 41
        assert got["k1"] == got["k39"] == got["k99"] == "new" and got["k2"] == "old"
    assert untouched == {f: f.stat().st_mtime_ns for f in (tmp_path / "store" / "batch_id=0").iterdir()}


def test_first_batch_replaces_an_earlier_run(spark, tmp_path):
    from keyfold.plans.contacts import REPORT_STORE_SCHEMA, apply_contact_batch
    from keyfold.operators import newest_rows

    def captures(*rows):
        return spark.createDataFrame(rows, "source string, row_id long, name string, value string")

    store = str(tmp_path / "store")
    apply_contact_batch(spark, store, captures(("email", 1, "Ada", "a"), ("email", 2, "Bo", "b")), 1, first=True)
    apply_contact_batch(spark, store, captures(("phone", 1, "Ada", "5"), ("email", 1, "Ada", "a")), 2)
    lines = newest_rows(spark, f"{store}/report", "name", REPORT_STORE_SCHEMA)
    assert sorted(r.line for r in lines.collect()) == ["Ada; ['a']; ['5']", "Bo; ['b']; []"]
    apply_contact_batch(spark, store, captures(("email", 3, "Cy", "c")), 1, first=True)
    apply_contact_batch(spark, store, captures(("email", 3, "Cy", "c")).limit(0), 2)
    lines = newest_rows(spark, f"{store}/report", "name", REPORT_STORE_SCHEMA)
    assert [r.line for r in lines.collect()] == ["Cy; ['c']; []"]
