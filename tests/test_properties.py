"""Properties over generated inputs: splits are complete, sums ignore partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyfold.functions import even_members, odd_members, scale_evens
from keyfold.functions.parity import parity_index
from keyfold.operators import cogroup, exact_sum, route

EDGE = st.sampled_from([0, -1, 1, 2**53 + 1, -(2**53 + 1), 2**53 + 2, -(2**53 + 3), 10**12])
MEMBER = st.one_of(st.none(), st.integers(-10**6, 10**6), EDGE)
LISTS = st.lists(st.one_of(st.none(), st.lists(MEMBER, max_size=12)), min_size=1, max_size=30)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(LISTS)
def test_odd_and_even_hold_each_member_once(spark, lists):
    df = spark.createDataFrame([(i, xs) for i, xs in enumerate(lists)], "id bigint, xs array<bigint>")
    got = df.select("xs", odd_members("xs").alias("o"), even_members("xs").alias("e"), scale_evens("xs").alias("s")).collect()
    for r in got:
        if r.xs is None:
            assert r.o is None and r.e is None and r.s is None
            continue
        present = [x for x in r.xs if x is not None]
        assert r.o == [x for x in present if x % 2 != 0]
        assert r.e == [x for x in present if x % 2 == 0]
        assert r.s == [None if x is None else (x * 10 if x % 2 == 0 else x) for x in r.xs]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-(2**40), 2**40), EDGE), max_size=60), st.integers(1, 9))
def test_sum_and_routing_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(parts)
    total = df.agg(exact_sum("v")).first()[0]
    present = [v for v in values if v is not None]
    assert total == (sum(present) if present else None)
    routed = route(df, parity_index("v"), 2)
    kept = Counter(r.v for r in routed.routed.collect())
    rejected = Counter(r.v for r in routed.rejected.collect())
    assert kept + rejected == Counter(values)
    assert all(v % 2 in (0, 1) for v in kept)


KEYS = st.sampled_from(["a", "A", "a ", "é", "é", None])
PAIRS = st.lists(st.tuples(KEYS, st.one_of(st.none(), st.text(max_size=3))), max_size=40)


@SETTINGS
@given(PAIRS, PAIRS)
def test_cogroup_keeps_every_value_and_never_pairs(spark, left, right):
    a = spark.createDataFrame(left, "key string, value string")
    b = spark.createDataFrame(right, "key string, value string")
    rows = cogroup({"a": a, "b": b}, hot_keys=["a"], salt_buckets=3).collect()
    keys = [r.key for r in rows]
    assert len(keys) == len(set(keys)) == len({k for k, _ in left + right})
    for side, data in (("a", left), ("b", right)):
        got = Counter((r.key, v) for r in rows for v in r[side])
        assert got == Counter((k, v) for k, v in data if v is not None)
        for r in rows:
            assert r[side] == sorted(r[side], key=lambda s: s.encode("utf-8"))


PAIR = st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(38, 52)))


@SETTINGS
@given(st.lists(PAIR, max_size=30), st.lists(PAIR, max_size=30))
def test_multiset_diff_equals_counter_arithmetic(spark, actual, expected):
    from keyfold.operators import multiset_diff

    a = spark.createDataFrame(actual, "id bigint, p bigint")
    e = spark.createDataFrame(expected, "id bigint, p bigint")
    got = Counter()
    for r in multiset_diff(a, e, ["id", "p"]).collect():
        assert r.copies >= 1
        got[(r.status, r.id, r.p)] += r.copies
    ca, ce = Counter(actual), Counter(expected)
    want = Counter()
    for pair, n in (ca - ce).items():
        want[("unexpected",) + pair] = n
    for pair, n in (ce - ca).items():
        want[("missing",) + pair] = n
    assert got == want
