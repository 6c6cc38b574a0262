"""Every job with a SQL statement returns exactly that statement's rows (DuckDB).

Rows are compared as multisets; array order inside a row matters.  The jobs run at the
mid scale and over the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, same_multiset, spark_rows
from keyfold.jobs import job
from keyfold.plans import result_sql_all

STATEMENTS = result_sql_all()


def check(spark, data_dir, name, out_dir):
    fn = job(name)
    kwargs = {"out_dir": out_dir} if "out_dir" in fn.__code__.co_varnames else {}
    cols, got = spark_rows(fn(spark, data_dir, **kwargs))
    expected_cols, expected = duck_rows(data_dir, STATEMENTS[name])
    assert cols == expected_cols
    assert same_multiset(got, expected), diff(got, expected)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, sf_mid, name, out_dir):
    check(spark, sf_mid, name, out_dir)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql_on_odd_tables(spark, odd_dir, name, out_dir):
    check(spark, odd_dir, name, out_dir)


def test_salted_hot_names_match_sql_on_real_tables(spark, sf_mid):
    from keyfold.operators import cogroup, frequent_keys
    from keyfold.plans import contacts

    frames = {contacts.SIDE_COLUMNS[s]: contacts.captures(spark, sf_mid, s) for s in ("email", "phone")}
    names = frames["emails"].select("name").unionByName(frames["phones"].select("name"))
    hot = frequent_keys(names, "name", 0.005)
    assert hot
    _, got = spark_rows(contacts.report_lines(frames, hot))
    _, expected = duck_rows(sf_mid, STATEMENTS["contact_report"])
    assert same_multiset(got, expected), diff(got, expected)
    _, got = spark_rows(cogroup(frames, key="name", value="value", hot_keys=hot, salt_buckets=5))
    _, expected = duck_rows(sf_mid, STATEMENTS["cogroup_contacts"])
    assert same_multiset(got, expected), diff(got, expected)


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_report_quarantine_matches_sql(spark, sf_mid, odd_dir, which, out_dir):
    from keyfold.plans import contacts

    data = sf_mid if which == "mid" else odd_dir
    contacts.contact_report(spark, data, out_dir)
    cols, got = spark_rows(spark.read.parquet(f"{out_dir}/quarantine"))
    expected_cols, expected = duck_rows(data, STATEMENTS["contact_quarantine"])
    assert cols == expected_cols
    assert same_multiset(got, expected), diff(got, expected)


@pytest.fixture
def small_tasks(spark):
    """So little per task that many keys are split."""
    spark.conf.set("keyfold.task.bytes", "600")
    yield
    spark.conf.unset("keyfold.task.bytes")


def test_report_job_with_split_names_matches_sql(spark, sf_mid, out_dir, small_tasks):
    from keyfold.plans import contacts

    rows = contacts.tagged_captures(spark, sf_mid)
    large = {r.key for r in contacts.hot_names([rows]).collect()}
    counts = {r.name: r["count"] for r in rows.groupBy("name").count().collect()}
    assert None in large and sum(counts[n] < 0.005 * sum(counts.values()) for n in large) > 3
    _, got = spark_rows(contacts.contact_report(spark, sf_mid, out_dir))
    _, expected = duck_rows(sf_mid, STATEMENTS["contact_report"])
    assert same_multiset(got, expected), diff(got, expected)
    _, got = spark_rows(spark.read.parquet(f"{out_dir}/quarantine"))
    _, expected = duck_rows(sf_mid, STATEMENTS["contact_quarantine"])
    assert same_multiset(got, expected), diff(got, expected)
