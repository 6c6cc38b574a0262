"""Whole jobs on tiny hand-built tables with known outputs.

The tables are written as Parquet in a temporary folder with the same schemas as the real
inputs, then the jobs read them exactly as they read production tables.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from keyfold.operators.linking import connected
from keyfold.plans import contacts, lists, numbers, scores
from keyfold.sources.tables import SCHEMAS, table_path

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Made-up contacts for the test.
EMAILS = [("Oda", "oda@a.test"), ("Wim", "w.bos@a.test"), ("Oda", "oda.k@b.test"), ("Rhea", "rhea@b.test")]
PHONES = [("Rhea", "020 222"), ("Zoe", "020 333"), ("Rhea", "020 111"), ("Wim", "020 444")]
REPORT = {
    "Oda": "Oda; ['oda.k@b.test', 'oda@a.test']; []",
    "Rhea": "Rhea; ['rhea@b.test']; ['020 111', '020 222']",
    "Wim": "Wim; ['w.bos@a.test']; ['020 444']",
    "Zoe": "Zoe; []; ['020 333']",
}
PERCENTILES = [3, 9, 12, 30, 41, 47, 66, 71, 98]
BAND_LINES = [
    "0 {3} 0", "0 {9} 0", "1 {12} 1", "3 {30} 3", "4 {41} 4", "4 {47} 4", "6 {66} 6", "7 {71} 7", "9 {98} 9",
]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))

    def put(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(table_path(root, name))

    # Each e-mail is delivered twice under one capture id; one extra row has a null value.
    put("contact_emails", [(i % len(EMAILS), n, e, T0) for i, (n, e) in enumerate(EMAILS * 2)] + [(99, "Oda", None, T0)])
    put("contact_phones", [(100 + i, n, p, T0) for i, (n, p) in enumerate(PHONES)])
    put("contact_handles", [(200, "Zoe", "@zoe", T0)])
    put("student_scores", [(i, 1000 + i % 3, p, T0) for i, p in enumerate(PERCENTILES)] + [(50, 7, None, T0), (51, 7, 100, T0)])
    put("score_expectations", [(4, 41), (5, 47)])
    put("number_lists", [(1, list(range(1, 10)), T0)])
    put("word_lists", [(1, ["plain", "words"], T0)])
    put("number_rows", [(i, v, T0) for i, v in enumerate([1, 2, 3])])
    return root


def test_contact_report(spark, tiny, tmp_path):
    got = {r.name: r.line for r in contacts.contact_report(spark, tiny, str(tmp_path)).collect()}
    assert got == REPORT
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.row_id, r.reason) for r in quarantined] == [(99, "null_value")]
    assert Counter(r.value for r in spark.read.text(str(tmp_path / "lines")).collect()) == Counter(REPORT.values())


def test_udf_and_incremental_reports(spark, tiny, tmp_path):
    assert {r.name: r.line for r in contacts.udf_contact_report(spark, tiny).collect()} == REPORT
    got = contacts.contact_report_incremental(spark, tiny, str(tmp_path))
    assert {r.name: r.line for r in got.collect()} == REPORT


def test_three_way_report(spark, tiny, tmp_path):
    got = {r.name: r.line for r in contacts.contact_report_three_way(spark, tiny, str(tmp_path)).collect()}
    assert got["Zoe"] == "Zoe; []; ['020 333']; ['@zoe']"
    assert got["Oda"] == REPORT["Oda"] + "; []"


def test_band_report_and_manifest(spark, tiny, tmp_path):
    routed = scores.percentile_band_report(spark, tiny, str(tmp_path))
    assert sorted(r.line for r in routed.collect()) == sorted(BAND_LINES)
    manifest = [r.results for r in scores.band_manifest(spark, tiny).orderBy("band").collect()]
    assert manifest == [2, 1, 0, 1, 2, 0, 1, 1, 0, 1]
    assert sorted(r.percentile for r in scores.select_band(spark, tiny).collect()) == [41, 47]
    bad = Counter((r.percentile, r.reason) for r in scores.quarantine_bad_scores(spark, tiny, str(tmp_path / "q")).collect())
    assert bad == Counter([(100, "out_of_range"), (None, "null")])
    assert scores.fortieth_band_check(spark, tiny).count() == 0


def test_list_reports(spark, tiny, tmp_path):
    got = {r.kind: r.line for r in lists.scale_evens_report(spark, tiny, str(tmp_path / "a")).collect()}
    assert got == {
        "Original List": "Original List [1 2 3 4 5 6 7 8 9]",
        "Transform List": "Transform List [1 20 3 40 5 60 7 80 9]",
    }
    got = {r.kind: r.line for r in lists.odd_even_report(spark, tiny, str(tmp_path / "b")).collect()}
    assert got["Odd List"] == "Odd List [1 3 5 7 9]" and got["Even List"] == "Even List [2 4 6 8]"
    assert lists.filter_scale_evens(spark, tiny).first().evens == [20, 40, 60, 80]
    assert lists.word_list_lines(spark, tiny, str(tmp_path / "c")).first().line == "[plain words]"


def test_sums(spark, tiny, tmp_path):
    assert numbers.global_sum_report(spark, tiny, str(tmp_path)).first().line == "6"
    for bound, expected in [(4, 4), (6, 6), (100, 6), (0, 6), (-1, 6)]:
        assert numbers.bounded_sum(spark, tiny, bound).first().capped == expected
        assert numbers.udaf_bounded_sum(spark, tiny, bound=bound).first().capped == expected


def test_hot_key_ranking_breaks_ties_by_bytes(spark, tmp_path):
    # Made-up names for the test: three tie at two rows, ordered by UTF-8 bytes.
    root = str(tmp_path / "ties")
    emails = [(i, n, f"{i}@x.test", T0) for i, n in enumerate(["b", "B", "é", "b", "B", "é", "a"])]
    phones = [(100, "a", "1", T0), (101, None, "2", T0)]
    spark.createDataFrame(emails, SCHEMAS["contact_emails"]).write.parquet(table_path(root, "contact_emails"))
    spark.createDataFrame(phones, SCHEMAS["contact_phones"]).write.parquet(table_path(root, "contact_phones"))
    got = [(r.rank, r.name, r.n_emails, r.n_phones, r.n_total) for r in contacts.contact_hot_keys(spark, root).orderBy("rank").collect()]
    assert got == [(1, "B", 2, 0, 2), (2, "a", 1, 1, 2), (3, "b", 2, 0, 2), (4, "é", 2, 0, 2)]


def test_name_variants_and_student_bands(spark, tmp_path):
    # Made-up names for the test; "e\u0301" is the decomposed form of the last letter of "René".
    root = str(tmp_path / "variants")
    emails = [(i, n, "x@y.test", T0) for i, n in enumerate(["René", "RENE\u0301\t", "Ida", "Ida", " Ul f", None, "ULF"])]
    phones = [(1, "\u2003rené", "1", T0), (2, "ida", None, T0), (3, "STRASSE", "2", T0), (4, "straße", "2", T0)]
    results = [(2, 7, 42, T0), (2, 7, 42, T0), (1, 7, -9, T0), (3, 7, 100, T0), (4, 7, None, T0), (5, 8, -10, T0)]
    for name, rows in (("contact_emails", emails), ("contact_phones", phones), ("student_scores", results)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(root, name))
    got = {r.folded_name: (r.spellings, r.report_lines) for r in contacts.contact_name_variants(spark, root).collect()}
    assert got == {
        "rené": (["RENE\u0301\t", "René", "\u2003rené"], 3),
        "strasse": (["STRASSE", "straße"], 2),
    }
    got = {r.student_id: ([tuple(x) for x in r.results], r.quarantined) for r in scores.band_report_per_student(spark, root).collect()}
    assert got == {7: ([(1, 0), (2, 4)], 2), 8: ([], 1)}


def test_address_book_and_slices(spark, tmp_path):
    # Made-up contacts for the test.
    root, later = str(tmp_path / "book"), T0 + dt.timedelta(days=1)
    emails = [(1, "Ana", "old@x.test", T0), (2, " ANA", "new@x.test", later), (3, "ana\t", " \u2003", later + (later - T0)), (4, "Ana", "a@x.test", T0)]
    phones = [(1, "ana", "1", T0), (2, "ANA", "2", T0), (2, "ANA", "2", T0), (3, None, "3", T0), (4, "Bo", None, T0)]
    handles = [(1, "Cy", "@cy", T0)]
    for name, rows in (("contact_emails", emails), ("contact_phones", phones), ("contact_handles", handles)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(root, name))
    got = {r.folded_name: (r.email, r.phone, r.handle, r.handle_at is None) for r in contacts.address_book(spark, root, f"{root}/out").collect()}
    assert got == {"ana": ("new@x.test", "2", None, True), "cy": (None, None, "@cy", False)}

    # One name holds most values, so that it spans many ranges of the sorted rows.
    many = [(i, "Eve" if i % 5 else "Flo", f"{i * 7 % 1000:03}", T0) for i in range(1000)]
    spark.createDataFrame(many + many[:50], SCHEMAS["contact_phones"]).write.mode("overwrite").parquet(table_path(root, "contact_phones"))
    slices = contacts.contact_report_slices(spark, root, 30, f"{root}/slices").where("side = 'phone'").orderBy("name", "slice").collect()
    for who in ("Eve", "Flo"):
        own = [r for r in slices if r.name == who]
        assert [r.slice for r in own] == list(range(len(own)))
        assert {len(r.contacts) for r in own[:-1]} == {30}
        assert [v for r in own for v in r.contacts] == sorted(v for _, n, v, _ in many if n == who)


def test_student_standing(spark, tmp_path):
    root = str(tmp_path / "standing")
    results = [(1, 1, 10), (2, 2, 50), (3, 3, 49), (4, 3, 51), (4, 3, 51), (5, 4, 90), (6, 4, 100), (7, 5, None)]
    spark.createDataFrame([(*r, T0) for r in results], SCHEMAS["student_scores"]).write.parquet(table_path(root, "student_scores"))
    got = sorted(tuple(r) for r in scores.student_standing(spark, root).collect())
    assert got == [(1, 10.0, 0, 0), (2, 50.0, 1, 2), (3, 50.0, 1, 2), (4, 90.0, 3, 7)]


def test_band_moves(spark, tmp_path):
    root = str(tmp_path / "moves")
    path = table_path(root, "student_scores")
    rows = [(4, 1, 55, 3), (1, 1, 42, 0), (2, 1, None, 1), (3, 1, 57, 2), (3, 1, 57, 2), (5, 2, -9, 0), (6, 2, 100, 1), (7, 2, 99, 1)]
    spark.createDataFrame([(*r, T0 + dt.timedelta(days=d)) for *r, d in rows], SCHEMAS["student_scores"]).write.parquet(path)
    moves = scores.band_moves(spark, root).collect()
    assert len(moves) == 100 and {r.share for r in moves if r.from_band == 9} == {None}
    assert {(r.from_band, r.to_band, r.moves, r.share) for r in moves if r.moves} == {(4, 5, 1, 1.0), (5, 5, 1, 1.0), (0, 9, 1, 1.0)}

    # One student holds most results, so that they span many ranges of the sorted rows.
    many = [(i, 7 if i % 9 else i, i * 37 % 100, T0 + dt.timedelta(minutes=i * 11 % 500)) for i in range(3000)]
    spark.createDataFrame(many, SCHEMAS["student_scores"]).write.mode("overwrite").parquet(path)
    bands = [p // 10 for _, student, p, _ in sorted(many, key=lambda r: (r[3], r[0])) if student == 7]
    got = {(r.from_band, r.to_band): r.moves for r in scores.band_moves(spark, root).collect() if r.moves}
    assert got == Counter(zip(bands, bands[1:], strict=False))


def test_contact_circles(spark, tmp_path, sf_mid):
    # Made-up contacts for the test.
    root = str(tmp_path / "circles")
    emails = [(1, "Dee", " D@X.test", T0), (2, "eli", "d@x.TEST\u2003", T0), (3, " ", "d@x.test", T0), (4, "Flo", " ", T0), (5, None, "d@x.test", T0)]
    phones = [(1, "ANA", "+1 23", T0), (2, "bo", "(12)3", T0), (3, "gil", "-", T0), (4, "hal", "--", T0)]
    handles = [(1, "Bo ", "@b", T0), (2, "cy", "@B", T0), (3, "cy", "123", T0)]
    for name, rows in (("contact_emails", emails), ("contact_phones", phones), ("contact_handles", handles)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(root, name))
    got = {r.folded_name: (r.circle, r.members) for r in contacts.contact_circles(spark, root).collect()}
    assert got == {
        "ana": ("ana", 3), "bo": ("ana", 3), "cy": ("ana", 3), "dee": ("dee", 2), "eli": ("dee", 2),
        "": ("", 1), "gil": ("gil", 1), "hal": ("hal", 1),
    }

    people, first = {}, {}

    def top(name):
        while people[name] != name:
            name = people[name]
        return name

    white = contacts._WHITE_SPACE
    for r in contacts.tagged_captures(spark, sf_mid, ("email", "phone", "handle")).collect():
        if r.name is None or not (r.value or "").strip(white):
            continue
        name, value = contacts.folded_name(r.name), r.value.strip(white)
        people.setdefault(name, name)
        value = "".join(c for c in value if c in "0123456789") if r.source == "phone" else "".join(c.lower() if c.isascii() else c for c in value)
        if name and value:
            low, high = sorted((top(name), top(first.setdefault((r.source, value), name))), key=str.encode)
            people[high] = low
    sizes = Counter(map(top, people))
    got = {r.folded_name: (r.circle, r.members) for r in contacts.contact_circles(spark, sf_mid).collect()}
    assert got == {name: (top(name), sizes[top(name)]) for name in people}


def test_long_chains_of_links(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200) if i != 99]
    got = {r.id: r.component for r in connected(spark.createDataFrame(chain, "u string, v string")).collect()}
    assert got == {f"n{i:03}": "n000" if i < 100 else "n100" for i in range(201) if i not in (0, 100)}


def test_replaced_and_drifted_tables(spark, tmp_path):
    from keyfold.session import job_output_dir
    from keyfold.sources.tables import read_table

    (tmp_path / "number_rows.parquet").write_bytes(b"one")
    before = job_output_dir(spark, "job", str(tmp_path))
    assert before == job_output_dir(spark, "job", str(tmp_path))
    (tmp_path / "number_rows.parquet").write_bytes(b"longer")
    assert before != job_output_dir(spark, "job", str(tmp_path))
    spark.range(3).withColumnRenamed("id", "row").write.parquet(str(tmp_path / "renamed/number_rows.parquet"))
    with pytest.raises(ValueError, match="row_id"):
        read_table(spark, str(tmp_path / "renamed"), "number_rows")


def test_lines_reach_a_target_of_the_user(spark, tiny, tmp_path):
    folder = str(tmp_path)

    def target(partition, lines):
        with open(f"{folder}/{partition}", "w") as out:
            out.writelines(f"{line}\n" for line in lines)

    assert numbers.udf_line_sink(spark, tiny, target=target).collect() == []
    assert sorted("".join(p.read_text() for p in tmp_path.iterdir()).split()) == ["1", "3"]
