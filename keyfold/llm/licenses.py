"""Licence notices in texts, found through their rarest words.

Only the positions of licence words are kept of each text.  A template is looked up by its word
that fewest documents contain; the positions of its other words, each moved by its place in the
template, are then intersected with those, until only the places where the whole mandatory phrase
stands are left.  The rest of a template's words around such a place raise the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import ascii_lower, corpus_table, stored

#: Words are runs of letters, digits and everything beyond ASCII.
WORD = r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"

#: label: (mandatory phrase, whole notice); ``_`` stands for any word.
BASE = {
    "gpl": ("gnu general public license", "licensed under _ gnu general public license version 3"),
    "apache": ("apache license", "licensed under _ apache license version 2 0"),
    "cc-by": ("cc by", "licensed under cc by"),
    "mit": ("mit license", "released under _ mit license"),
}
MORE = {
    "all-rights-reserved": ("all rights reserved", "all rights reserved"),
    "bsd": ("redistribution _ use _ source _ binary forms", "redistribution _ use _ source _ binary forms"),
    "cc-by-nc": ("cc by nc", "licensed under cc by nc 4 0"),
    "cc-by-sa": ("cc by sa", "licensed under cc by sa 4 0"),
    "lgpl": ("gnu lesser general public license", "licensed under _ gnu lesser general public license"),
    "mpl": ("mozilla public license", "subject to _ terms _ _ mozilla public license"),
}


def _words(phrase: str) -> list[tuple[int, str]]:
    return [(k, word) for k, word in enumerate(phrase.split()) if word != "_"]


VOCABULARY = sorted({word for templates in (BASE, MORE) for pair in templates.values() for _, word in _words(pair[1])})


def _moved(word: str, by: int) -> Column:
    """Where a template would start if ``word`` were its word number ``by``."""
    return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["at"] - by)


def _places(phrase: str, documents: dict[str, int]) -> Column:
    """All starts of a phrase, intersected from its rarest word to its most common one."""
    rarest, *others = sorted(_words(phrase), key=lambda item: (documents.get(item[1], 0), item[0]))
    found = _moved(rarest[1], rarest[0])
    for by, word in others:
        found = F.when(F.size(found) > 0, F.array_intersect(found, _moved(word, by))).otherwise(F.array().cast("array<int>"))
    return found


def _support(places: Column, phrase: str, notice: str) -> Column:
    """The share of a notice's words that stand where a place of its mandatory phrase expects them."""
    shift = next(k for k in range(len(notice)) if notice.split()[k:][: len(phrase.split())] == phrase.split())
    key, others = _words(phrase), [(by - shift, word) for by, word in _words(notice)]
    others = [item for item in others if item not in key]
    total = F.lit(len(key))
    for by, word in others:
        total = total + F.arrays_overlap(places, _moved(word, by)).cast("int")
    return F.when(F.size(places) > 0, total / (len(key) + len(others))).otherwise(F.lit(0.0))


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every document, over its whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``, one
    row per input row.  The ``base`` columns count the four most common licences only.  A null
    text counts as empty; without a notice the positions are null, the labels empty, the score 0.
    """
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(WORD), F.lit(1))

    def licence_words(found: Column) -> Column:
        hits = F.transform(found, lambda word, at: F.when(word.isin(VOCABULARY), F.struct(word.alias("word"), at.alias("at"))))
        return F.struct(F.size(found).cast("long").alias("n_words"), F.array_compact(hits).alias("hits"))

    # A lambda binds the words, so that a text is split once.
    scanned = docs.select("doc_id", F.transform(F.array(words), licence_words)[0].alias("found"))
    scanned = stored(scanned.select("doc_id", "found.*"))

    seen = scanned.select(F.explode(F.array_distinct(F.col("hits.word"))).alias("word")).groupBy("word").count()
    documents = {row["word"]: row["count"] for row in seen.collect()}  # at most one row per vocabulary word

    columns = [_places(phrase, documents).alias(f"at_{label}") for label, (phrase, _) in (BASE | MORE).items()]
    placed = scanned.select("doc_id", "n_words", "hits", *columns)

    def labels(names: list[str]) -> Column:
        found = [F.when(F.size(f"at_{name}") > 0, F.lit(name)) for name in sorted(names)]
        return F.concat_ws(",", *found)

    starts = F.concat(*(F.col(f"at_{label}") for label in BASE))
    scores = [_support(F.col(f"at_{label}"), *pair) for label, pair in (BASE | MORE).items()]
    return placed.select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(list(BASE)).alias("base_labels"),
        labels([*BASE, *MORE]).alias("labels"),
        F.greatest(*scores).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all ``documents``."""
    return license_notices(corpus_table(spark, data_dir, "documents"))
