"""Allow or block web pages by their url: prefix rules first, then a list of blocked urls.

Rules and listed urls are entries of one table of keys.  A blocked Bloom filter of all keys (one
64-bit word per block) lets through the few urls that may match, and an exact hash join of those
removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import ascii_lower

#: (host with its subdomains, start of the path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
KEYS_PER_BLOCK = 4
BITS_PER_KEY = 4
#: A filter of at most so many blocks (16 MB) is sent to every executor; a larger one is joined.
SENT_BLOCKS = 1_000_000


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(host: Column, path: Column) -> Column:
    """One form for the urls of a page: without ``www.``, default port and closing slash."""
    return F.concat(F.lit("//"), F.regexp_replace(host, r"^www\.|:(80|443)$", ""), F.regexp_replace(path, "/+$", ""))


def _bits(key: Column) -> Column:
    """The bits that a key sets in the word of its block."""
    mask = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def _possible(keys: DataFrame, entries: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``key`` the Bloom filter of ``entries`` lets through."""
    blocks = max(1, entries.count() // KEYS_PER_BLOCK)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    words = entries.select(block, _bits(F.col("key")).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("word"))
    words = F.broadcast(words) if blocks <= SENT_BLOCKS else words
    probed = keys.select("*", block, _bits(F.col("key")).alias("bits")).join(words, "block")
    return probed.filter(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits")).select(*keys.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every page: ``page_id, host, path, rule, verdict``, one row per input row.

    A rule fits its host and all subdomains, for paths that start with the rule's; the longest
    rule wins.  Without a rule, a url is blocked when its canonical form is among those of
    ``listed`` (a table with a ``url``), and else allowed.  A null url, or one without ``://``,
    has an empty host and path and is allowed.  ``rules`` is a short list kept by hand.
    """
    spark = pages.sparkSession
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    blocked = listed.select(canonical_url(url_host(F.col("url")), url_path(F.col("url"))).alias("key")).filter("key <> '//'")
    entries = blocked.distinct().select("key", F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    if rules:
        table = spark.createDataFrame([(h + p, h + p, v) for h, p, v in rules], "key string, rule string, verdict string")
        entries = entries.unionByName(table)

    labels = F.split("host", r"\.")
    most = max((host.count(".") + 1 for host, _, _ in rules), default=0)
    keys = [canonical_url(F.col("host"), F.col("path"))]
    for count in range(1, most + 1):
        suffix = F.when(F.size(labels) >= count, F.array_join(F.slice(labels, -count, count), "."))
        for size in sorted({len(path) for _, path, _ in rules}):
            keys.append(F.when(F.length("path") >= size, F.concat(suffix, F.substring("path", 1, size))))
    addresses = judged.select("host", "path").distinct()
    asked = addresses.select("host", "path", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    best = F.struct(F.col("rule").isNotNull(), F.length("rule"), F.col("rule"))
    decided = (
        _possible(asked, entries)
        .join(entries, "key")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), best).alias("found"))
    )
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit("allow")).alias("verdict")
    )
