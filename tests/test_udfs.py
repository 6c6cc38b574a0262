"""User-function adapters agree with their built-in counterparts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyfold.functions import even_members, odd_members, scale_evens
from keyfold.operators import cogroup_apply, deliver_lines, emit_udtf, index_udf, list_udf
from keyfold.plans.lists import scale_evens_py, split_odd_even_py
from keyfold.plans.numbers import FolderLineTarget
from keyfold.plans.scores import percentile_band
from keyfold.sources import source_rows

BIG_ODD = 2**53 + 1

LISTS = [
    (1, [1, 2, -4, None, 7]), (2, []), (3, None), (4, [BIG_ODD, 2**53 + 2, None]), (5, [None]),
]


def lists_df(spark):
    return spark.createDataFrame(LISTS, "id bigint, xs array<bigint>")


def test_list_udf_is_exact_and_equals_builtin(spark):
    df = lists_df(spark)
    got = df.select("id", list_udf(scale_evens_py)("xs").alias("s")).orderBy("id").collect()
    want = df.select("id", scale_evens("xs").alias("s")).orderBy("id").collect()
    assert got == want
    assert got[3].s == [BIG_ODD, (2**53 + 2) * 10, None]


def test_emit_udtf_equals_tagged_split(spark):
    df = lists_df(spark).where(F.col("xs").isNotNull())
    got = emit_udtf(df, "xs", split_odd_even_py)
    native = df.select("id", F.inline(F.array(
        F.struct(F.lit("odd").alias("tag"), odd_members("xs").alias("members")),
        F.struct(F.lit("even").alias("tag"), even_members("xs").alias("members")),
    )))
    def rows(d):
        return Counter((r.id, r.tag, tuple(r.members)) for r in d.collect())

    assert rows(got) == rows(native)
    assert got.count() == 2 * df.count()
    assert (4, "odd", (BIG_ODD,)) in rows(got)
    plan = got._jdf.queryExecution().toString()
    assert "ArrowEvalPythonUDTF" in plan and "BatchEvalPythonUDTF" not in plan


def test_emitting_to_an_unknown_output_fails(spark):
    wrong = emit_udtf(lists_df(spark), "xs", lambda xs, emit: emit("third", xs))
    with pytest.raises(Exception, match="unknown output 'third'"):
        wrong.collect()


def test_index_udf_row_and_vectorized(spark):
    df = source_rows(spark, [42, -3, -10, 100, None, 99], "p bigint")
    row_wise = [r[0] for r in df.select(index_udf(percentile_band)("p")).collect()]
    assert row_wise == [4, 0, -1, 10, None, 9]

    def bands(p):
        return (p.abs() // 10) * p.apply(lambda x: -1 if x < 0 else 1)

    vectorized = [r[0] for r in df.select(index_udf(bands, vectorized=True)("p")).collect()]
    assert vectorized == row_wise


def test_cogroup_apply_sees_every_value_once(spark):
    # Made-up contacts for the test.
    a = source_rows(spark, [("k", "x", 1), ("k", "x", 1), ("k", "y", 2), ("j", "z", 3)], "name string, value string, row_id bigint")
    b = source_rows(spark, [("k", "p", 9), ("m", "q", 8)], "name string, value string, row_id bigint")

    def summary(name, left, right):
        return f"{name}:{','.join(sorted(left))}|{','.join(sorted(right))}"

    got = {r.name: r.line for r in cogroup_apply({"a": a, "b": b}, "name", fn=summary, row_id="row_id").collect()}
    assert got == {"k": "k:x,y|p", "j": "j:z|", "m": "m:|q"}


def test_line_sink_delivers_each_line_once(spark, tmp_path):
    folder = str(tmp_path / "target")
    df = source_rows(spark, [str(i) for i in range(100)], "line string").repartition(7)
    deliver_lines(df, "line", FolderLineTarget(folder))
    deliver_lines(df, "line", FolderLineTarget(folder))
    back = sorted(r.value for r in spark.read.text(folder).collect())
    assert back == sorted(str(i) for i in range(100))
    # A later delivery from fewer tasks replaces all lines of the earlier one.
    deliver_lines(df.where("line < '5'").coalesce(2), "line", FolderLineTarget(folder))
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(str(i) for i in range(100) if str(i) < "5")


def test_line_sink_after_a_failed_attempt(spark, tmp_path):
    folder = str(tmp_path / "target")

    class FailsMidway(FolderLineTarget):
        """Stops after some lines, until a marker file says that it has done so once."""

        def write(self, lines):
            marker = f"{self.folder}.failed"

            def stopping():
                for n, line in enumerate(lines):
                    if n == 5 and not os.path.exists(marker):
                        open(marker, "w").close()
                        raise OSError("stopped for the test")
                    yield line

            return FolderLineTarget.write(self, stopping())

    df = source_rows(spark, [str(i) for i in range(100)], "line string").repartition(3)
    with pytest.raises(Exception, match="stopped for the test"):
        deliver_lines(df, "line", FailsMidway(folder))
    assert spark.read.text(folder).count() == 0  # nothing shows before the commit
    deliver_lines(df.repartition(5), "line", FailsMidway(folder))
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(str(i) for i in range(100))
