"""Column functions on small hand-built rows, including the awkward cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyfold.functions import (
    band_line,
    band_predicate,
    bracket_list,
    decile_index,
    even_members,
    even_or_zero,
    filter_scale_evens,
    format_fields,
    indexed_line,
    is_even,
    labeled,
    odd_members,
    parity_index,
    parity_index_nonneg,
    quoted_list,
    record_text,
    scale_evens,
    sort_values,
)
from keyfold.sources import source_array, source_rows

BIG_ODD = 2**53 + 1
BIG_EVEN = 2**53 + 2


def one(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_list_printer_and_labels(spark):
    ints = source_array(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9])
    words = source_array(spark, ["one", "printed", "line"], "string")
    assert one(ints, bracket_list("xs")) == ["[1 2 3 4 5 6 7 8 9]"]
    assert one(words, bracket_list("xs")) == ["[one printed line]"]
    assert one(ints, labeled("Original List", bracket_list("xs"))) == ["Original List [1 2 3 4 5 6 7 8 9]"]
    assert one(ints, labeled("Transform List", bracket_list(scale_evens("xs")))) == [
        "Transform List [1 20 3 40 5 60 7 80 9]"
    ]
    assert one(ints, labeled("Odd List", bracket_list(odd_members("xs")))) == ["Odd List [1 3 5 7 9]"]
    assert one(ints, labeled("Even List", bracket_list(even_members("xs")))) == ["Even List [2 4 6 8]"]
    assert one(ints, filter_scale_evens("xs")) == [[20, 40, 60, 80]]


def test_scale_evens_keeps_order_nulls_and_input(spark):
    df = spark.createDataFrame(
        [([-3, -2, 0, 7],), ([1, 2, -4, None, 7],), ([],), (None,), ([BIG_ODD, BIG_EVEN],)],
        "xs array<bigint>",
    )
    got = df.select("xs", scale_evens("xs").alias("s")).collect()
    assert [r.s for r in got] == [
        [-3, -20, 0, 7], [1, 20, -40, None, 7], [], None, [BIG_ODD, BIG_EVEN * 10],
    ]
    assert [r.xs for r in got][0] == [-3, -2, 0, 7]


def test_scale_overflow_fails(spark):
    df = spark.createDataFrame([([2**62],)], "xs array<bigint>")
    with pytest.raises(Exception):
        df.select(scale_evens("xs")).collect()


def test_split_keeps_empty_sides_and_exact_parity(spark):
    df = spark.createDataFrame([([2],), ([],), ([BIG_ODD, None, -3, 0],)], "xs array<bigint>")
    got = df.select(odd_members("xs").alias("o"), even_members("xs").alias("e")).collect()
    assert [(r.o, r.e) for r in got] == [([], [2]), ([], []), ([BIG_ODD, -3], [0])]


def test_parity_functions(spark):
    df = source_rows(spark, [1, 2, -3, -4, 0, BIG_ODD, BIG_EVEN, None], "v bigint")
    assert one(df, is_even("v")) == [False, True, False, True, True, False, True, None]
    assert one(df, parity_index("v")) == [1, 0, -1, 0, 0, 1, 0, None]
    assert one(df, parity_index_nonneg("v")) == [1, 0, 1, 0, 0, 1, 0, None]
    assert one(df, even_or_zero("v")) == [0, 2, 0, -4, 0, 0, BIG_EVEN, None]


def test_even_or_zero_on_one_to_nine(spark):
    df = source_rows(spark, range(1, 10), "v bigint")
    assert one(df, even_or_zero("v")) == [0, 2, 0, 4, 0, 6, 0, 8, 0]


def test_decile_truncates_toward_zero(spark):
    df = source_rows(spark, [-10, -9, 9, 10, 57, 99, 100, -15, 250, None], "p bigint")
    assert one(df, decile_index("p")) == [-1, 0, 0, 1, 5, 9, 10, -1, 25, None]


@pytest.mark.parametrize("band", [-2, -1, 0, 1, 4, 9])
def test_band_predicate_equals_decile(spark, band):
    df = spark.range(-40, 120).select(F.col("id").alias("p"))
    by_range = sorted(one(df.where(band_predicate("p", band)), "p"))
    by_div = sorted(one(df.where(decile_index("p") == band), "p"))
    assert by_range == by_div


def test_quoted_list_is_unescaped(spark):
    df = spark.createDataFrame(
        [([],), ([""],), (["o'b"],), (["a", None, "b"],)], "xs array<string>"
    )
    assert one(df, quoted_list("xs")) == ["[]", "['']", "['o'b']", "['a', 'b']"]


def test_sort_values_by_bytes(spark):
    df = source_array(spark, ["b", "B", "é", "a", "10", "9", None, "b"], "string")
    assert one(df, sort_values("xs")) == [["10", "9", "B", "a", "b", "b", "é"]]


def test_record_band_and_indexed_text(spark):
    df = source_rows(spark, [(4, 42), (0, -3)], "b bigint, p bigint")
    assert one(df, record_text("p")) == ["{42}", "{-3}"]
    assert one(df, band_line("b", "p")) == ["4 {42} 4", "0 {-3} 0"]
    assert one(df, indexed_line("b", "p")) == ["4 42", "0 -3"]


def test_format_fields(spark):
    df = source_rows(spark, [("a", "b", "c")], "x string, y string, z string")
    assert one(df, format_fields("x", "y", "z")) == ["a; b; c"]
