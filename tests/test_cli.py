"""The command line lists every job and runs one."""

from __future__ import annotations

from keyfold.__main__ import main
from keyfold.jobs import job_names


def test_list(capsys):
    main(["--list"])
    assert capsys.readouterr().out.split() == job_names()


def test_run_one_job(spark, sf_small, capsys, tmp_path):
    main(["band_manifest", sf_small, "--show", "3", "--out", str(tmp_path / "o")])
    out = capsys.readouterr().out
    assert "band" in out and "results" in out
    assert spark.read.parquet(str(tmp_path / "o")).count() == 10
