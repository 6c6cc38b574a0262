"""Output folders, scratch folders and the shared directory."""

from __future__ import annotations

import pytest

from keyfold.session import (
    OUTPUT_LAYOUT,
    job_output_dir,
    output_root,
    path_exists,
    remove_scratch,
    scratch_dir,
    shared_dir,
)


def test_job_folders_are_per_job_input_and_code(spark):
    a = job_output_dir(spark, "contact_report", "/data/a")
    b = job_output_dir(spark, "contact_report", "/data/b/")
    assert a != b
    assert job_output_dir(spark, "contact_report", "/data/a/") == a
    assert a.startswith(output_root(spark)) and OUTPUT_LAYOUT in a
    assert job_output_dir(spark, "band_manifest", "/data/a") != a


def test_shared_dir_is_set(spark):
    assert shared_dir(spark)


def test_scratch_folders_are_unique_and_only_they_can_be_removed(spark, tmp_path):
    first, second = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert first != second and "/_scratch/" in first
    spark.range(1).write.parquet(f"{first}/marker")
    assert path_exists(spark, first)
    remove_scratch(spark, first)
    assert not path_exists(spark, first)
    with pytest.raises(ValueError):
        remove_scratch(spark, str(tmp_path))
