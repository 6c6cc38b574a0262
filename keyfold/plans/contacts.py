"""Contact jobs: keyed ingest, quarantine, co-grouping and the per-person contact report.

Inputs are the capture tables ``contact_emails``, ``contact_phones`` and ``contact_handles``,
each keyed by a person name.  Names are compared exactly as stored: case, surrounding
spaces and Unicode form all make names different.  Values are copied as stored.

The report plan is one scan per table, a union, and one hash aggregation on the name.
Redelivered copies (rows sharing a capture id) are removed inside that aggregation by
collecting each side as a set of ``(value, capture id)`` pairs, which also sorts values by
UTF-8 bytes with the id as a tie-breaker.  Names with more rows than one task should hold are
found first, by one aggregation of sizes, and aggregated in slices.
"""

from __future__ import annotations

import datetime
import string
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import format_fields, quoted_list
from keyfold.operators.grouping import cogroup, cogroup_staged, large_keys
from keyfold.operators.linking import connected
from keyfold.operators.ranking import running_total
from keyfold.operators.sinks import newest_rows, read_stored, write_batch, write_lines, write_snapshot, write_table
from keyfold.operators.sketches import approx_distinct, frequent_items
from keyfold.operators.udfs import cogroup_apply
from keyfold.session import (
    ensure_library_on_executors,
    job_output_dir,
    remove_scratch,
    scratch_dir,
    shared_dir,
)
from keyfold.sources.tables import read_table

# Capture sources: source tag -> (table, capture id column, value column).
CONTACT_SOURCES: dict[str, tuple[str, str, str]] = {
    "email": ("contact_emails", "email_row_id", "email"),
    "phone": ("contact_phones", "phone_row_id", "phone"),
    "handle": ("contact_handles", "handle_row_id", "handle"),
}

# Output array column of each source in co-grouped results.
SIDE_COLUMNS = {"email": "emails", "phone": "phones", "handle": "handles"}

def captures(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """One source's rows as stored: ``row_id, name, value, captured_at``."""
    table, id_col, value_col = CONTACT_SOURCES[source]
    return read_table(spark, data_dir, table).select(
        F.col(id_col).alias("row_id"),
        F.col("name"),
        F.col(value_col).alias("value"),
        F.col("captured_at"),
    )


def tagged_captures(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...] = ("email", "phone")
) -> DataFrame:
    """Rows of several sources as ``source, row_id, name, value, captured_at``."""
    parts = [
        captures(spark, data_dir, s).select(F.lit(s).alias("source"), "*") for s in sources
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def usable(df: DataFrame) -> DataFrame:
    """Rows that can enter the report: name and value both non-null."""
    return df.where(F.col("name").isNotNull() & F.col("value").isNotNull())


def hot_names(frames: list[DataFrame]) -> DataFrame | None:
    """Names whose rows in all ``frames`` are too many for one task, with their slices."""
    rows = reduce(lambda a, b: a.unionByName(b), [f.select("name", "value") for f in frames])
    return large_keys(rows, "name", "value")


def render_report(grouped: DataFrame, sides: list[str]) -> DataFrame:
    """``name; ['e1', 'e2']; ['p1']`` from a co-grouped result with the given array columns."""
    return grouped.select(
        "name", format_fields(F.col("name"), *[quoted_list(F.col(s)) for s in sides]).alias("line")
    )


def report_lines(
    frames: dict[str, DataFrame], hot_keys: DataFrame | list | None = None
) -> DataFrame:
    """The report over usable capture rows, copies under one capture id counted once.

    ``frames`` maps an output side (``emails``...) to rows with ``row_id, name, value``.
    """
    grouped = cogroup(
        {side: usable(df) for side, df in frames.items()},
        key="name",
        value="value",
        row_id="row_id",
        hot_keys=hot_keys,
    )
    return render_report(grouped, list(frames))


def _group_key(source: str):
    """Grouping key of a capture: its name when usable, else its own capture id.

    Usable rows group by name (``kind`` 0); a row with a null name or value groups by
    ``(source, row_id)`` (``kind`` 1), which de-duplicates it without ever forming one
    large group of all unusable rows.  Both kinds share one aggregation.
    """
    ok = F.col("name").isNotNull() & F.col("value").isNotNull()
    return F.when(ok, _name_key(F.col("name"))).otherwise(
        F.struct(
            F.lit(1).alias("kind"),
            F.col("name").alias("name"),
            F.lit(source).alias("source"),
            F.col("row_id").alias("row_id"),
        )
    )


def _name_key(name):
    return F.struct(
        F.lit(0).alias("kind"),
        name.alias("name"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("bigint").alias("row_id"),
    )


def _report_job(
    spark: SparkSession, data_dir: str, out: str, sources: tuple[str, ...], quarantine: bool
) -> DataFrame:
    """Report (and quarantine) from one scan of the inputs and one aggregation.

    Phase one of the co-group is staged in a scratch folder of this run; the report, its
    text lines and the quarantine are all derived from it before it is removed.
    """
    frames = {
        SIDE_COLUMNS[s]: captures(spark, data_dir, s).withColumn("_group", _group_key(s))
        for s in sources
    }
    hot = hot_names([usable(f) for f in frames.values()])
    stage = scratch_dir(spark, "report-stage")
    try:
        grouped = cogroup_staged(
            frames,
            stage,
            key="_group",
            value="value",
            row_id="row_id",
            hot_keys=None if hot is None else hot.select(_name_key(F.col("key")).alias("key"), "slices"),
        )
        sides = list(frames)
        usable_groups = grouped.where(F.col("_group.kind") == 0).select(
            F.col("_group.name").alias("name"), *sides
        )
        report = write_table(render_report(usable_groups, sides), f"{out}/report")
        write_lines(report, "line", f"{out}/lines")
        if quarantine:
            bad = grouped.where(F.col("_group.kind") == 1)
            write_table(
                bad.select(
                    F.col("_group.source").alias("source"),
                    F.col("_group.row_id").alias("row_id"),
                    F.col("_group.name").alias("name"),
                    F.coalesce(*[F.try_element_at(F.col(c), F.lit(1)) for c in sides]).alias("value"),
                    F.when(F.col("_group.name").isNull(), F.lit("null_name"))
                    .otherwise(F.lit("null_value"))
                    .alias("reason"),
                ),
                f"{out}/quarantine",
            )
    finally:
        remove_scratch(spark, stage)
    return report


def contact_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-person contact report over e-mails and phones, written as text lines.

    Writes ``lines/`` (one text line per name), ``report/`` (name, line) and
    ``quarantine/`` (distinct captures with a null name or value) below the output folder,
    each replacing earlier output.  The inputs are scanned once: usable and unusable rows
    share one aggregation.  Returns the stored ``(name, line)`` table.
    """
    out = out_dir or job_output_dir(spark, "contact_report", data_dir)
    return _report_job(spark, data_dir, out, ("email", "phone"), quarantine=True)


def contact_report_three_way(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The contact report with chat handles as a third list, written as text lines."""
    out = out_dir or job_output_dir(spark, "contact_report_three_way", data_dir)
    return _report_job(spark, data_dir, out, ("email", "phone", "handle"), quarantine=False)


def ingest_contacts(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the distinct e-mail and phone captures, split into keyed and quarantined rows.

    One pass de-duplicates by ``(source, row_id)`` and writes ``captures/`` with a
    ``status`` folder per outcome: ``status=keyed`` is the keyed table ready for
    co-grouping, ``status=quarantined`` holds rows with a null name or value and a reason.
    """
    # Copies are equal in every column: distinct() aggregates by hash, without a sort.
    rows = tagged_captures(spark, data_dir).select("source", "row_id", "name", "value").distinct()
    bad = F.col("name").isNull() | F.col("value").isNull()
    shaped = rows.select(
        "source",
        "row_id",
        F.col("name").alias("key"),
        "value",
        F.when(F.col("name").isNull(), F.lit("null_name"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .alias("reason"),
        F.when(bad, F.lit("quarantined")).otherwise(F.lit("keyed")).alias("status"),
    )
    return write_table(shaped, f"{out}/captures", partition_by=["status"])


def load_keyed_contacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keyed ``(source, row_id, key, value)`` table of usable captures, one row per capture."""
    out = out_dir or job_output_dir(spark, "load_keyed_contacts", data_dir)
    stored = ingest_contacts(spark, data_dir, out)
    return stored.where(F.col("status") == "keyed").select("source", "row_id", "key", "value")


def contact_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Distinct captures that cannot enter the report, with source and reason.

    Only these rows leave the scan; they are written to a table of their own.
    """
    out = out_dir or job_output_dir(spark, "contact_quarantine", data_dir)
    rows = tagged_captures(spark, data_dir).select("source", "row_id", "name", "value")
    bad = rows.where(F.col("name").isNull() | F.col("value").isNull()).distinct()
    reason = F.when(F.col("name").isNull(), F.lit("null_name")).otherwise(F.lit("null_value"))
    return write_table(bad.withColumn("reason", reason), f"{out}/quarantine")


def contact_report_slices(
    spark: SparkSession, data_dir: str, size: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """The contact report as sorted slices of ``size`` values per name and side.

    For names with too many values for one row: read in order, a name's slices hold the list
    that the contact report has for it.  No task needs all values of a name.
    """
    out = out_dir or job_output_dir(spark, "contact_report_slices", data_dir)
    rows = usable(tagged_captures(spark, data_dir)).select(
        "name", F.col("source").alias("side"), "value", "row_id", F.lit(1).alias("one")
    )
    placed = running_total(rows.distinct(), ["value", "row_id"], "one", "place", within=["name", "side"])
    slices = placed.groupBy("name", "side", F.floor(F.col("place") / size).alias("slice")).agg(
        F.sort_array(F.collect_list("value")).alias("contacts")
    )
    return write_table(slices, f"{out}/slices")


def address_book(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each person's newest e-mail, phone and chat handle, whichever way the name was spelled.

    Spellings are equal as in :func:`contact_name_variants`.  Values without any visible
    character don't count.  Of values captured at the same time, the largest row id wins.
    """
    out = out_dir or job_output_dir(spark, "address_book", data_dir)
    ensure_library_on_executors(spark)

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    rows = usable(tagged_captures(spark, data_dir, tuple(CONTACT_SOURCES)))
    rows = rows.where(F.btrim("value", F.lit(_WHITE_SPACE)) != "")
    newest = [
        F.max(F.when(F.col("source") == s, F.struct("captured_at", "row_id", "value"))).alias(s)
        for s in CONTACT_SOURCES
    ]
    spelled = rows.groupBy("name").agg(*newest)  # so that each spelling is folded once
    people = spelled.withColumn("folded_name", fold("name")).groupBy("folded_name").agg(
        *[F.max(s).alias(s) for s in CONTACT_SOURCES]
    )
    columns = [c for s in CONTACT_SOURCES for c in (F.col(f"{s}.value").alias(s), F.col(f"{s}.captured_at").alias(f"{s}_at"))]
    return write_table(people.select("folded_name", *columns), f"{out}/people")


def contact_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the address book who share an e-mail, phone or chat handle, directly or through others.

    Finds households, and people listed under several names.  E-mails and handles are equal
    whatever the case of A-Z and the white space around them, phones if their digits are.  A blank
    name is linked with nobody.  Returns ``folded_name``, its ``circle`` (the least name in it by
    UTF-8 bytes) and the number of ``members``.
    """
    ensure_library_on_executors(spark)
    shared_dir(spark)

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    value = F.btrim("value", F.lit(_WHITE_SPACE))
    plain = F.when(F.col("source") == "phone", F.regexp_replace(value, "[^0-9]", "")).otherwise(
        F.translate(value, string.ascii_uppercase, string.ascii_lowercase)
    )
    rows = usable(tagged_captures(spark, data_dir, tuple(CONTACT_SOURCES))).where(value != "")
    spelled = rows.select("name", "source", plain.alias("contact")).distinct()
    held = spelled.select(fold("name").alias("folded_name"), "source", "contact").distinct().checkpoint()
    shared = held.where("folded_name <> '' AND contact <> ''")
    # Linking all holders of a contact with the least of them is enough.
    least = shared.groupBy("source", "contact").agg(F.min("folded_name").alias("v"))
    links = shared.join(least, ["source", "contact"]).select(F.col("folded_name").alias("u"), "v")
    people = held.select("folded_name").distinct()
    placed = people.join(connected(links), F.col("folded_name") == F.col("id"), "left").select(
        "folded_name", F.coalesce("component", "folded_name").alias("circle")
    )
    members = placed.groupBy("circle").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(members, "circle").select("folded_name", "circle", "members")


def _cogroup_as_stored(spark: SparkSession, data_dir: str, sources: tuple[str, ...]) -> DataFrame:
    frames = {SIDE_COLUMNS[s]: captures(spark, data_dir, s) for s in sources}
    hot = hot_names(list(frames.values()))
    return cogroup(frames, key="name", value="value", hot_keys=hot)


def cogroup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, every e-mail and every phone as stored (repeats kept), sorted; no pairing."""
    return _cogroup_as_stored(spark, data_dir, ("email", "phone"))


def cogroup_contacts_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, every e-mail, phone and chat handle as stored, sorted."""
    return _cogroup_as_stored(spark, data_dir, ("email", "phone", "handle"))


def group_emails_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, every non-null e-mail (repeats kept), sorted by UTF-8 bytes."""
    return _cogroup_as_stored(spark, data_dir, ("email",))


def group_phones_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, every non-null phone (repeats and empty strings kept), sorted."""
    return _cogroup_as_stored(spark, data_dir, ("phone",))


def quoted_email_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null name, its sorted e-mails rendered as ``['a', 'b']``, unescaped."""
    emails = captures(spark, data_dir, "email").where(F.col("name").isNotNull())
    grouped = cogroup(
        {"emails": emails}, key="name", value="value",
        hot_keys=hot_names([emails]),
    )
    return grouped.select("name", quoted_list("emails").alias("quoted"))


def _side_counts(spark: SparkSession, data_dir: str, only_usable: bool) -> DataFrame:
    rows = tagged_captures(spark, data_dir)
    rows = usable(rows) if only_usable else rows.where(F.col("name").isNotNull())
    return rows.groupBy("name").agg(
        F.count(F.when(F.col("source") == "email", 1)).alias("n_emails"),
        F.count(F.when(F.col("source") == "phone", 1)).alias("n_phones"),
    )


def one_sided_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with usable rows on exactly one side, and how many rows that side holds."""
    counts = _side_counts(spark, data_dir, only_usable=True)
    return counts.where((F.col("n_emails") == 0) != (F.col("n_phones") == 0)).select(
        "name",
        F.when(F.col("n_phones") == 0, F.lit("email_only")).otherwise(F.lit("phone_only")).alias("side"),
        F.greatest("n_emails", "n_phones").alias("values"),
    )


# Characters that Unicode counts as white space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def folded_name(name: str) -> str:
    """A name without outer white space, case and the choice between Unicode forms."""
    plain = unicodedata.normalize("NFD", name.strip(_WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFC", plain)


def contact_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that are one person's in different spellings, each a report line of its own.

    Spellings are equal when they differ only in case, white space around them or Unicode
    form.  Returns ``folded_name``, its ``spellings`` in byte order and their number.
    """
    ensure_library_on_executors(spark)

    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(folded_name)

    spelled = usable(tagged_captures(spark, data_dir)).select("name").distinct()
    return (
        spelled.select(fold("name").alias("folded_name"), "name")
        .groupBy("folded_name")
        .agg(F.sort_array(F.collect_list("name")).alias("spellings"))
        .where(F.size("spellings") > 1)
        .select("folded_name", "spellings", F.size("spellings").cast("bigint").alias("report_lines"))
    )


def contact_hot_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` names holding the most rows across both tables, ranked; ties by name.

    Counting is a partial aggregation per task; the ranking keeps ``top`` rows per task
    and merges them, so no step sees more than the counts and ``top`` rows.
    """
    counts = _side_counts(spark, data_dir, only_usable=False).withColumn(
        "n_total", F.col("n_emails") + F.col("n_phones")
    )
    order = [F.col("n_total").desc(), F.col("name").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "name",
        F.col("n_emails").cast("bigint").alias("n_emails"),
        F.col("n_phones").cast("bigint").alias("n_phones"),
        F.col("n_total").cast("bigint").alias("n_total"),
    )


def contact_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many names are in both tables, only among e-mails, or only among phones.

    One aggregation flags each name's tables; one global aggregation counts the three
    categories, so all three rows exist even when a count is 0.
    """
    rows = tagged_captures(spark, data_dir).where(F.col("name").isNotNull())
    flags = rows.groupBy("name").agg(
        F.max(F.col("source") == "email").alias("e"),
        F.max(F.col("source") == "phone").alias("p"),
    )
    e, p = F.col("e"), F.col("p")
    counts = flags.agg(
        F.count_if(e & p).alias("both"),
        F.count_if(e & ~p).alias("email_only"),
        F.count_if(~e & p).alias("phone_only"),
    )
    categories = [
        F.struct(F.lit(c).alias("category"), F.col(c).cast("bigint").alias("names"))
        for c in ("both", "email_only", "phone_only")
    ]
    return counts.select(F.inline(F.array(*categories)))


def approx_distinct_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null names across e-mails and phones."""
    names = tagged_captures(spark, data_dir).where(F.col("name").isNotNull())
    return names.agg(approx_distinct("name", rsd=0.01).cast("double").alias("names"))


def approx_hot_names(
    spark: SparkSession, data_dir: str, report_share: float = 0.0075
) -> DataFrame:
    """Names holding about 1% or more of ``contact_emails`` rows, with estimated shares.

    The sketch's share error is far below 0.0025, so reporting estimates at or above
    0.0075 includes every name at 1% or more and no name under 0.5%.
    """
    emails = captures(spark, data_dir, "email").select("name")
    return frequent_items(emails, "name", report_share, item_col="name", share_col="share")


def sorted_contact_line(name: str, emails: list, phones: list) -> str:
    """A user-side report function: sort each side by UTF-8 bytes and render it unescaped."""

    def quoted(values: list) -> str:
        ordered = sorted(values, key=lambda s: s.encode("utf-8"))
        return "[" + ", ".join(f"'{v}'" for v in ordered) + "]"

    return f"{name}; {quoted(emails)}; {quoted(phones)}"


def udf_contact_report(spark: SparkSession, data_dir: str, fn=sorted_contact_line) -> DataFrame:
    """The contact report built by a user function called once per name with all its values."""
    frames = {
        SIDE_COLUMNS[s]: usable(captures(spark, data_dir, s)) for s in ("email", "phone")
    }
    hot = hot_names(list(frames.values()))
    return cogroup_apply(frames, "name", fn, row_id="row_id", hot_keys=hot)


# Captures before this instant form the first batch of the incremental report.
INCREMENT_SPLIT = datetime.datetime(2026, 4, 1, tzinfo=datetime.timezone.utc)

# Layouts of the stored report and of the stored captures of the incremental report.
REPORT_STORE_SCHEMA = "name string, line string"
CAPTURE_STORE_SCHEMA = "source string, row_id bigint, name string, value string, bucket int, batch_id int"

# A stored report keeps its captures in one bucket for each so many rows of its first batch.
BUCKET_ROWS, MOST_BUCKETS = 2_000_000, 10_000
# After so many batches the lines of all of them are merged into a snapshot.
SNAPSHOT_EVERY = 16


def apply_contact_batch(
    spark: SparkSession,
    store: str,
    batch: DataFrame,
    batch_id: int,
    first: bool = False,
    bucket_rows: int = BUCKET_ROWS,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Merge one batch of captures into a stored contact report.

    ``batch`` has ``source, row_id, name, value``.  The store keeps the usable captures in
    ``batch_captures/``, in buckets by a hash of the name, and the lines of the names that each
    batch changed in ``report/``; both have one folder per batch.  Only those names are computed,
    from all their captures up to this batch, and only their buckets are read.  Nothing stored
    earlier is written again, but every ``snapshot_every`` batches the newest lines are merged for
    faster reading.  Copies under one capture id count once, whichever batches they arrive in.
    Repeating a batch leaves the store unchanged.

    The ``first`` batch replaces the store and settles the number of its buckets: one for each
    ``bucket_rows`` of its rows.
    """
    captures_path = f"{store}/batch_captures"
    fresh = usable(batch).select("source", "row_id", "name", "value")
    if first:
        buckets = min(MOST_BUCKETS, fresh.count() // bucket_rows + 1)
        write_table(spark.range(1).select(F.lit(buckets).alias("buckets")), f"{store}/layout")
    buckets = read_stored(spark, f"{store}/layout", "buckets int").first()["buckets"]
    dealt = fresh.withColumn("bucket", F.pmod(F.xxhash64("name"), F.lit(buckets)).cast("int")).hint("rebalance", "bucket")
    write_batch(dealt, captures_path, batch_id, partition_by=["bucket"], first=first)
    stored = read_stored(spark, captures_path, CAPTURE_STORE_SCHEMA)
    rows = stored.where(F.col("batch_id") <= batch_id)
    if not first:
        changed = stored.where(F.col("batch_id") == batch_id).select("bucket", "name").distinct()
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]  # at most MOST_BUCKETS
        rows = rows.where(F.col("bucket").isin(touched)).join(changed, ["bucket", "name"], "left_semi")
    frames = {SIDE_COLUMNS[s]: rows.where(F.col("source") == s) for s in ("email", "phone")}
    write_batch(report_lines(frames, hot_names([rows])), f"{store}/report", batch_id, first=first)
    if batch_id % snapshot_every == 0:
        write_snapshot(spark, f"{store}/report", "name", REPORT_STORE_SCHEMA, batch_id)


def stored_report(spark: SparkSession, store: str, as_of: int | None = None) -> DataFrame:
    """``name, line`` of a report kept by :func:`apply_contact_batch`, now or as of an earlier batch."""
    return newest_rows(spark, f"{store}/report", "name", REPORT_STORE_SCHEMA, as_of=as_of)


def contact_report_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_at: datetime.datetime = INCREMENT_SPLIT,
) -> DataFrame:
    """Build the report from captures before ``split_at``, store it, then merge the rest."""
    out = out_dir or job_output_dir(spark, "contact_report_incremental", data_dir)
    rows = tagged_captures(spark, data_dir)
    cut = F.lit(split_at)
    apply_contact_batch(spark, out, rows.where(F.col("captured_at") < cut), 1, first=True)
    apply_contact_batch(spark, out, rows.where(F.col("captured_at") >= cut), 2)
    return stored_report(spark, out)


def _month_number(at: str) -> Column:
    """The UTC calendar month of a timestamp, counted from year 0, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def contact_report_monthly(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge captures month by month into a stored report, and list what each month newly added.

    A value is new to a name in the month of its earliest capture under that name.  Returns one row
    per name and month with new values: ``name, month, new_emails, new_phones``.  Batches are
    numbered by month, so :func:`report_of_month` can read the report as of every month's end, and
    merging a month again leaves one copy.
    """
    out = out_dir or job_output_dir(spark, "contact_report_monthly", data_dir)
    rows = tagged_captures(spark, data_dir).withColumn("month", _month_number("captured_at"))
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())  # a few a year
    for place, month in enumerate(months or [0]):
        apply_contact_batch(spark, out, rows.where(F.col("month") == month), month, first=place == 0)
    stored = read_stored(spark, f"{out}/batch_captures", CAPTURE_STORE_SCHEMA)
    earliest = stored.groupBy("name", "source", "value").agg(F.min("batch_id").alias("n"))
    first_day = F.make_date(F.floor(F.col("n") / 12).cast("int"), F.col("n") % 12 + 1, F.lit(1))
    new = earliest.select("source", F.struct("name", first_day.alias("month")).alias("key"), "value")
    sides = {f"new_{SIDE_COLUMNS[s]}": new.where(F.col("source") == s) for s in ("email", "phone")}
    return cogroup(sides, hot_keys=large_keys(new, "key", "value")).select("key.*", *sides)


def report_of_month(spark: SparkSession, store: str, month: datetime.date) -> DataFrame:
    """The contact report as it stood at the end of a month, from :func:`contact_report_monthly`'s folder."""
    return stored_report(spark, store, as_of=month.year * 12 + month.month - 1)


# The jobs of this module, in the order they are documented.
JOBS = (
    contact_report,
    contact_report_three_way,
    contact_report_incremental,
    contact_report_monthly,
    load_keyed_contacts,
    contact_quarantine,
    cogroup_contacts,
    cogroup_contacts_three_way,
    group_emails_by_name,
    group_phones_by_name,
    quoted_email_lists,
    one_sided_contacts,
    contact_name_variants,
    contact_report_slices,
    address_book,
    contact_circles,
    contact_hot_keys,
    contact_key_overlap,
    approx_distinct_contact_names,
    approx_hot_names,
    udf_contact_report,
)
