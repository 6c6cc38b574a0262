"""Physical-plan checks: shuffles where expected, none elsewhere, filters at the scan, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from keyfold.jobs import job
from keyfold.plans import contacts
from keyfold.operators.grouping import cogroup

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonMapInArrow|MapInArrow|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas|PythonUDTF|AggregateInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


NATIVE_PROJECTIONS = [
    "scale_evens", "filter_scale_evens", "split_odd_even", "split_odd_even_tagged",
    "scale_then_split", "sort_words", "quoted_word_lists", "is_even_rows",
    "parity_index_rows", "even_or_zero_rows", "partition_parity_nonneg",
]


@pytest.mark.parametrize("name", NATIVE_PROJECTIONS)
def test_row_jobs_need_no_shuffle_and_no_python(spark, sf_small, name):
    text = plan(job(name)(spark, sf_small))
    assert exchanges(text) == 0
    assert not PYTHON_NODES.search(text)


@pytest.mark.parametrize(
    "name",
    ["cogroup_contacts", "group_emails_by_name", "one_sided_contacts", "contact_key_overlap",
     "fortieth_band_check", "reconcile_scores_cogroup", "band_manifest", "bounded_sum",
     "sum_per_parity", "scaled_list_total", "select_band", "partition_decile"],
)
def test_native_jobs_run_no_python(spark, sf_small, name):
    assert not PYTHON_NODES.search(plan(job(name)(spark, sf_small)))


def test_cogroup_is_one_exchange_with_partial_aggregation(spark, sf_small):
    frames = {contacts.SIDE_COLUMNS[s]: contacts.captures(spark, sf_small, s) for s in ("email", "phone")}
    text = plan(cogroup(frames, key="name", value="value", row_id="row_id"))
    assert exchanges(text) == 1
    assert "partial_collect_set" in text


def test_hot_keys_are_filtered_at_the_scan(spark, sf_small):
    frames = {contacts.SIDE_COLUMNS[s]: contacts.captures(spark, sf_small, s) for s in ("email", "phone")}
    text = plan(cogroup(frames, key="name", value="value", row_id="row_id", hot_keys=["x"]))
    assert "EqualTo(name,x)" in text
    assert exchanges(text) == 3


def test_band_selection_reaches_the_scan(spark, sf_small):
    text = plan(job("select_band")(spark, sf_small))
    assert "GreaterThanOrEqual(percentile,40)" in text and "LessThanOrEqual(percentile,49)" in text
    text = plan(job("fortieth_band_check")(spark, sf_small))
    assert "GreaterThanOrEqual(percentile,40)" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = plan(job("sum_per_parity")(spark, sf_small))
    assert "ReadSchema: struct<v:bigint>" in text
    text = plan(job("group_emails_by_name")(spark, sf_small))
    assert "captured_at" not in text


def test_multiset_check_is_one_shuffle(spark, sf_small):
    assert exchanges(plan(job("fortieth_band_check")(spark, sf_small))) == 1


def test_band_jobs_filter_before_the_shuffle(spark, sf_small, tmp_path):
    text = plan(job("partition_decile")(spark, sf_small))
    assert "GreaterThanOrEqual(percentile,-9)" in text and "LessThanOrEqual(percentile,99)" in text
    text = plan(job("band_manifest")(spark, sf_small))
    assert "GreaterThanOrEqual(percentile,-9)" in text
