"""Text quality scores from a sparse rule ensemble.

Shallow trees are grown over simple text statistics, and every path from a root to a node
becomes a rule: a conjunction of thresholds.  A logistic regression with a lasso penalty picks
the few rules that matter and weighs them.  What is left is compiled into one Column
expression, so scoring runs inside Spark's generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import corpus_table, stored

#: The model is fitted on at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
KEEP_FROM = 0.3

#: Characters counted for each statistic, as a share of all characters.
CHARACTERS = {
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "symbols": "#$%&*+<=>@\\^_`{}~",
    "bars": "|",
    "exclamations": "!?",
}
STATISTICS = ["characters", "word_length", "distinct_words", "repeated_words", *CHARACTERS]

Condition = tuple[int, str, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a set of (statistic, "<=" or ">", threshold)."""

    intercept: float
    rules: tuple[tuple[frozenset[Condition], float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def rule_column(rule: frozenset[Condition]) -> Column:
    result = F.lit(True)
    for statistic, sign, threshold in sorted(rule):
        value = F.col(STATISTICS[statistic])
        result = result & (value <= threshold if sign == "<=" else value > threshold)
    return result


def text_statistics(text: Column) -> list[Column]:
    """Statistics of a whole text, one Column each; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def of_words(words: Column) -> Column:
        repeated = F.filter(words, lambda word, i: (i > 0) & (word == F.get(words, i - 1)))
        return F.array(F.size(words), F.size(F.array_distinct(words)), F.size(repeated))

    # A lambda binds the words, so that a text is split once and not once for every word.
    counts = F.transform(F.array(F.split(text, " ")), of_words)[0]
    return [
        F.length(text).cast("double").alias("characters"),
        (size / counts[0]).alias("word_length"),
        (counts[1] / counts[0]).alias("distinct_words"),
        (counts[2] / counts[0]).alias("repeated_words"),
        *(
            ((F.length(text) - F.length(F.translate(text, chars, ""))) / size).alias(name)
            for name, chars in CHARACTERS.items()
        ),
    ]


def tree_rules(description: str) -> set[frozenset[Condition]]:
    """Every path from a root to a node of the trees, from their printed form."""
    rules, path = set(), []
    for node in re.finditer(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        indent, condition = len(node[1]), (int(node[2]), node[3], float(node[4]))
        path = [step for step in path if step[0] < indent] + [(indent, condition)]
        rules.add(frozenset(step[1] for step in path))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Fit the ensemble on a small stored table with the statistics and a ``label`` of 0 or 1.

    Without both labels there is nothing to tell apart: every text then gets the same score, the
    share of label 1 (one half without any label).
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        ones, rows = counts.get(1.0, 0), sum(counts.values())
        return RuleModel(4.0 * ones / rows - 2.0 if rows else 0.0, ())
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, featureSubsetStrategy="0.6", seed=7
    ).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString), key=lambda rule: (len(rule), sorted(rule)))
    fired = labelled.select("label", F.array(*(rule_column(r).cast("double") for r in rules)).alias("fired"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        fired.select("label", array_to_vector("fired").alias("features"))
    )
    weighed = zip(rules, map(float, lasso.coefficients), strict=True)
    return RuleModel(float(lasso.intercept), tuple((rule, weight) for rule, weight in weighed if weight))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every document; learn from ``labels`` (``doc_id``, ``quality``) outside the held-out fifth.

    Returns ``doc_id, held_out, score, predicted``, one row per input row, and the
    columns of ``docs`` named in ``carry``.  Only the text enters the score; null and empty texts are scored alike.  Null labels are ignored, and of several
    labels for one document the lowest counts.
    """
    measured = stored(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *text_statistics(F.col("text")), *carry))
    known = labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    sample = stored(
        measured.filter("NOT held_out")
        .join(known, "doc_id")
        .select("doc_id", "label", *STATISTICS)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    model = fit_rules(sample)
    return measured.select("doc_id", "held_out", *carry, model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_FROM).cast("int")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return quality_scores(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
