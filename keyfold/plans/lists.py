"""List jobs over ``number_lists`` and ``word_lists``: scaling, splitting, sorting, printing.

All list work is done with Spark's higher-order array functions inside the JVM; member
order and null members are preserved unless a job says it drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.arrays import (
    even_members,
    filter_scale_evens as filter_scale_evens_expr,
    odd_members,
    scale_evens as scale_evens_expr,
    sort_values,
)
from keyfold.functions.text import bracket_list, labeled, quoted_list
from keyfold.operators.combine import exact_sum
from keyfold.operators.routing import multi_output
from keyfold.operators.sinks import write_lines, write_table
from keyfold.operators.udfs import emit_udtf, list_udf
from keyfold.session import job_output_dir
from keyfold.sources.tables import read_table

# Even members are multiplied by this factor.
FACTOR = 10


def number_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``number_lists`` reduced to id and list."""
    return read_table(spark, data_dir, "number_lists").select("list_id", "xs")


def word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word_lists`` reduced to id and list."""
    return read_table(spark, data_dir, "word_lists").select("list_id", "words")


def _lines_job(df: DataFrame, out: str) -> DataFrame:
    stored = write_table(df, f"{out}/table")
    write_lines(stored, "line", f"{out}/lines")
    return stored


def number_list_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-null list printed as ``[1 -2 30]``, written as text lines."""
    out = out_dir or job_output_dir(spark, "number_list_lines", data_dir)
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    return _lines_job(lists.select("list_id", bracket_list("xs").alias("line")), out)


def word_list_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-null word list printed as ``[a  b]``, words copied byte for byte."""
    out = out_dir or job_output_dir(spark, "word_list_lines", data_dir)
    lists = word_lists(spark, data_dir).where(F.col("words").isNotNull())
    return _lines_job(lists.select("list_id", bracket_list("words").alias("line")), out)


def _labeled_lines(df: DataFrame, versions: dict[str, F.Column]) -> DataFrame:
    """One ``(list_id, kind, line)`` row per list and labelled version, in one pass."""
    tagged = multi_output(
        df, {kind: labeled(kind, bracket_list(expr)) for kind, expr in versions.items()},
        keep=["list_id"], tag_col="kind", value_col="line",
    )
    return tagged


def scale_evens_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``Original List [...]`` and ``Transform List [...]`` lines for every non-null list."""
    out = out_dir or job_output_dir(spark, "scale_evens_report", data_dir)
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    lines = _labeled_lines(
        lists, {"Original List": F.col("xs"), "Transform List": scale_evens_expr("xs", FACTOR)}
    )
    return _lines_job(lines, out)


def odd_even_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``Original List``, ``Odd List`` and ``Even List`` lines for every non-null list."""
    out = out_dir or job_output_dir(spark, "odd_even_report", data_dir)
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    lines = _labeled_lines(
        lists,
        {"Original List": F.col("xs"), "Odd List": odd_members("xs"), "Even List": even_members("xs")},
    )
    return _lines_job(lines, out)


def scale_evens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list with its even members multiplied by ten, in place; the input kept beside it."""
    lists = number_lists(spark, data_dir)
    return lists.select("list_id", "xs", scale_evens_expr("xs", FACTOR).alias("scaled"))


def filter_scale_evens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list reduced to its even members, each multiplied by ten."""
    lists = number_lists(spark, data_dir)
    return lists.select("list_id", filter_scale_evens_expr("xs", FACTOR).alias("evens"))


def split_odd_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list split into its odd and its even members, order kept, both always present."""
    lists = number_lists(spark, data_dir)
    return lists.select("list_id", odd_members("xs").alias("odd"), even_members("xs").alias("even"))


def split_odd_even_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass yielding a tagged ``odd`` row and a tagged ``even`` row per non-null list."""
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    return multi_output(
        lists, {"odd": odd_members("xs"), "even": even_members("xs")},
        keep=["list_id"], tag_col="tag", value_col="members",
    )


def scale_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale even members by ten, then split the scaled list into odd and even members."""
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    scaled = lists.select("list_id", scale_evens_expr("xs", FACTOR).alias("scaled"))
    return scaled.select(
        "list_id", odd_members("scaled").alias("odd"), even_members("scaled").alias("even")
    )


def scaled_list_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact global total of all members after even members are multiplied by ten.

    Each list is first reduced to its own exact total inside the JVM, so only one number
    per list enters the global aggregation.
    """
    lists = number_lists(spark, data_dir)
    dec = "decimal(38,0)"
    present = F.filter(F.col("xs"), lambda x: x.isNotNull())
    scaled = F.transform(
        present,
        lambda x: F.when(x % 2 == 0, x.cast("decimal(20,0)") * F.lit(FACTOR)).otherwise(
            x.cast("decimal(20,0)")
        ).cast(dec),
    )
    per_list = F.when(
        F.size(present) > 0,
        F.aggregate(scaled, F.lit(0).cast(dec), lambda acc, x: (acc + x).cast(dec)),
    )
    return lists.select(per_list.alias("t")).agg(exact_sum("t").alias("total"))


def sort_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null word list's non-null words, ascending by UTF-8 bytes, repeats kept."""
    lists = word_lists(spark, data_dir).where(F.col("words").isNotNull())
    return lists.select("list_id", sort_values("words").alias("sorted"))


def quoted_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null word list rendered as ``['a', 'b']``, unescaped, order kept."""
    lists = word_lists(spark, data_dir).where(F.col("words").isNotNull())
    return lists.select("list_id", quoted_list("words").alias("quoted"))


def scale_evens_py(xs):
    """A user-side list function: even members times ten, odd and null members kept."""
    if xs is None:
        return None
    return [None if x is None else (x * FACTOR if x % 2 == 0 else x) for x in xs]


def udf_scale_evens(spark: SparkSession, data_dir: str, fn=scale_evens_py) -> DataFrame:
    """``scale_evens`` computed by a user-written Python function run once per list."""
    lists = number_lists(spark, data_dir)
    return lists.select("list_id", "xs", list_udf(fn)("xs").alias("scaled"))


def split_odd_even_py(xs, emit) -> None:
    """A user-side function emitting a list's odd and even members to two outputs."""
    members = [x for x in xs if x is not None]
    emit("odd", [x for x in members if x % 2 != 0])
    emit("even", [x for x in members if x % 2 == 0])


def udtf_split_odd_even(spark: SparkSession, data_dir: str, fn=split_odd_even_py) -> DataFrame:
    """``split_odd_even_tagged`` computed by a user function emitting to named outputs."""
    lists = number_lists(spark, data_dir).where(F.col("xs").isNotNull())
    return emit_udtf(lists.select("list_id", "xs"), "xs", fn)


# The jobs of this module, in the order they are documented.
JOBS = (
    number_list_lines,
    word_list_lines,
    scale_evens_report,
    odd_even_report,
    scale_evens,
    filter_scale_evens,
    split_odd_even,
    split_odd_even_tagged,
    scale_then_split,
    scaled_list_total,
    sort_words,
    quoted_word_lists,
    udf_scale_evens,
    udtf_split_odd_even,
)
