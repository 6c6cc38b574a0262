"""Sketch-based jobs stay within their promised error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyfold.plans import contacts
from keyfold.sources.tables import read_table


def test_distinct_names_within_five_percent(spark, sf_mid):
    est = contacts.approx_distinct_contact_names(spark, sf_mid).first().names
    e = read_table(spark, sf_mid, "contact_emails").select("name")
    p = read_table(spark, sf_mid, "contact_phones").select("name")
    exact = e.union(p).where(F.col("name").isNotNull()).distinct().count()
    assert abs(est - exact) <= 0.05 * exact


def test_hot_names_thresholds_and_shares(spark, sf_mid):
    got = {r.name: r.share for r in contacts.approx_hot_names(spark, sf_mid).collect()}
    emails = read_table(spark, sf_mid, "contact_emails")
    n = emails.count()
    exact = {
        r.name: r.c / n
        for r in emails.where(F.col("name").isNotNull()).groupBy("name").agg(F.count("*").alias("c")).collect()
    }
    must = {k for k, s in exact.items() if s >= 0.01}
    assert must <= set(got)
    assert all(exact[k] >= 0.005 for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 for k in got)
