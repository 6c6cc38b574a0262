"""Every job over empty tables: no failure, and empty or zero results where they belong."""

from __future__ import annotations

import pytest

from keyfold.jobs import job, job_names
from keyfold.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(root, name))
    return root


FIXED_ROWS = {
    "band_manifest": [(b, 0) for b in range(10)],
    "band_moves": [(a, b, 0, None) for a in range(10) for b in range(10)],
    "stream_band_manifest": [(b, 0) for b in range(10)],
    "contact_key_overlap": [("both", 0), ("email_only", 0), ("phone_only", 0)],
    "parity_manifest": [("0", 0), ("1", 0), ("rejected", 0)],
    "sum_per_parity": [(0, None, 0), (1, None, 0)],
    "global_sum_report": [(None, None)],
    "stream_global_sum": [(None,)],
    "bounded_sum": [(None,)],
    "udaf_bounded_sum": [(None,)],
    "scaled_list_total": [(None,)],
    "approx_distinct_contact_names": [(0.0,)],
}


@pytest.mark.parametrize("name", job_names())
def test_job_on_empty_tables(spark, empty_dir, tmp_path, name):
    fn = job(name)
    kwargs = {"out_dir": str(tmp_path / "out")} if "out_dir" in fn.__code__.co_varnames else {}
    rows = sorted((tuple(r) for r in fn(spark, empty_dir, **kwargs).collect()), key=repr)
    assert rows == sorted(FIXED_ROWS.get(name, []), key=repr)
