"""Stored contact reports: buckets of captures, snapshots of lines and the report of each month."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from keyfold.operators import sinks
from keyfold.plans import contacts
from keyfold.plans.contacts import apply_contact_batch, stored_report

SCHEMA = "source string, row_id bigint, name string, value string"


def lines(df) -> dict:
    return {r.name: r.line for r in df.collect()}


def test_a_batch_reads_only_the_buckets_it_touches(spark, out_dir):
    people = [("email", i, f"n{i}", f"e{i}") for i in range(60)]
    apply_contact_batch(spark, out_dir, spark.createDataFrame(people, SCHEMA), 1, first=True, bucket_rows=8)
    folders = glob.glob(f"{out_dir}/batch_captures/bucket=*")
    files = glob.glob(f"{out_dir}/batch_captures/bucket=*/batch_id=1/*.parquet")
    assert 4 <= len(folders) == len(files) <= 8
    later = spark.createDataFrame([("phone", 1, "n7", "5"), ("email", 7, "n7", "e7"), ("email", 90, None, "x")], SCHEMA)
    mine = spark.read.parquet(f"{out_dir}/batch_captures").where("name = 'n7'").first()["bucket"]
    for file in files:  # deliberately corrupted for the test: whoever reads another bucket fails
        if f"bucket={mine}/" not in file:
            with open(file, "wb") as broken:
                broken.write(b"not a table")
            os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    apply_contact_batch(spark, out_dir, later, 2)
    got = lines(stored_report(spark, out_dir))
    assert got == {f"n{i}": f"n{i}; ['e{i}']; []" for i in range(60)} | {"n7": "n7; ['e7']; ['5']"}


def test_a_small_store_has_one_bucket(spark, out_dir):
    people = [("email", i, f"n{i}", f"e{i}") for i in range(60)]
    apply_contact_batch(spark, out_dir, spark.createDataFrame(people, SCHEMA).repartition(7), 1, first=True)
    assert len(glob.glob(f"{out_dir}/batch_captures/bucket=*/batch_id=1/*.parquet")) == 1


@pytest.mark.parametrize("stop", ["before the snapshot", "before the pointer", "never"])
def test_a_stop_around_a_snapshot_loses_no_line(spark, out_dir, monkeypatch, stop):
    def batch(number: int):
        return spark.createDataFrame([("email", number, "Ada", f"a{number}"), ("email", 100 + number, f"n{number}", "x")], SCHEMA)

    def stopped(*_, **__):
        raise KeyboardInterrupt

    apply_contact_batch(spark, out_dir, batch(1), 1, first=True, snapshot_every=2)
    if stop != "never":
        monkeypatch.setattr(sinks, "_publish" if stop == "before the pointer" else "newest_rows", stopped)
        with pytest.raises(KeyboardInterrupt):
            apply_contact_batch(spark, out_dir, batch(2), 2, snapshot_every=2)
        monkeypatch.undo()
    else:
        apply_contact_batch(spark, out_dir, batch(2), 2, snapshot_every=2)
    assert sinks.latest_snapshot(spark, f"{out_dir}/report") == (2 if stop == "never" else None)
    both = {"Ada": "Ada; ['a1', 'a2']; []", "n1": "n1; ['x']; []", "n2": "n2; ['x']; []"}
    assert lines(stored_report(spark, out_dir)) == both
    assert lines(stored_report(spark, out_dir, as_of=1)) == {"Ada": "Ada; ['a1']; []", "n1": "n1; ['x']; []"}
    apply_contact_batch(spark, out_dir, batch(3), 3, snapshot_every=2)
    assert lines(stored_report(spark, out_dir)) == both | {"Ada": "Ada; ['a1', 'a2', 'a3']; []", "n3": "n3; ['x']; []"}
    assert lines(stored_report(spark, out_dir, as_of=2)) == both
    apply_contact_batch(spark, out_dir, batch(4), 1, first=True)  # a new store: the old snapshot no longer counts
    assert lines(stored_report(spark, out_dir)) == {"Ada": "Ada; ['a4']; []", "n4": "n4; ['x']; []"}


def test_months(spark, tmp_path):
    def at(month: int, day: int, hour: int = 0):
        return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)

    emails = [
        (1, "Ada", "x", at(1, 31, 23)), (2, "Ada", "x", at(3, 1)), (3, "Ada", "y", at(3, 1)), (3, "Ada", "y", at(3, 1)),
        (4, "Bo", "", at(3, 31, 23)), (5, None, "z", at(1, 1)), (6, "Cy", None, at(1, 1)),
    ]
    phones = [(1, "Ada", "5", at(3, 9)), (2, "Ada", "5", at(1, 9)), (3, "ada", "5", at(2, 9))]
    for name, rows, columns in (("emails", emails, "email_row_id bigint, name string, email string"), ("phones", phones, "phone_row_id bigint, name string, phone string")):
        spark.createDataFrame(rows, f"{columns}, captured_at timestamp").write.parquet(f"{tmp_path}/in/contact_{name}.parquet")
    out = str(tmp_path / "out")
    expected = {
        ("Ada", dt.date(2026, 1, 1), ("x",), ("5",)), ("ada", dt.date(2026, 2, 1), (), ("5",)),
        ("Ada", dt.date(2026, 3, 1), ("y",), ()), ("Bo", dt.date(2026, 3, 1), ("",), ()),
    }
    for _ in range(2):  # a rerun leaves one copy
        got = contacts.contact_report_monthly(spark, f"{tmp_path}/in", out).collect()
        assert sorted((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in got) == sorted(expected)
    january = lines(contacts.report_of_month(spark, out, dt.date(2026, 1, 31)))
    assert january == {"Ada": "Ada; ['x']; ['5']"}
    whole = lines(contacts.report_of_month(spark, out, dt.date(2026, 12, 1)))
    assert whole == {"Ada": "Ada; ['x', 'x', 'y']; ['5', '5']", "ada": "ada; []; ['5']", "Bo": "Bo; ['']; []"}
