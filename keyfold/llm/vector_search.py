"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is summed up by the mean and deviation of each of its segments.  For two vectors these
bound how large the inner product can be (the smallest distance, for vectors of given length):
segment by segment, the product of means plus that of deviations.  Bounds are taken from few long
segments to many short ones, and rows that no query can have among its best are left out of the next
bound and of the exact product.  Only pairs that all bounds leave open count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.common import corpus_table, python_ready

SCALE, EVERY, BEST = 1024, 100, 10
LEVELS = (1, 4, 16)
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512


def whole_numbers(vector: Column) -> Column:
    """``floor(1024 * x)`` for every component; null for vectors with a null or non-finite one."""
    value = vector.cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(value, lambda x: F.floor(x * SCALE).cast("long")))


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations, scaled so that the product of two summaries bounds the inner product."""
    parts = vectors.reshape(len(vectors), segments, vectors.shape[1] // segments).astype(np.float64)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1) * parts.shape[2] ** 0.5


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner products of whole numbers: as floats while those hold every sum exactly."""
    a, b = queries.astype(np.float64), rows.astype(np.float64)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return queries @ rows.T


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, best: int) -> pd.DataFrame:
    """Each query's ``best`` rows of a block: largest product first, then smallest id."""
    width = -(-max(queries.shape[1], 1) // LEVELS[-1]) * LEVELS[-1]
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    bounds = _summary(queries, LEVELS[0]) @ _summary(rows, LEVELS[0]).T
    first = np.argsort(-bounds, axis=1)[:, : best + 1]
    known = np.einsum("qd,qnd->qn", queries, rows[first])
    known[query_ids[:, None] == ids[first]] = np.iinfo(np.int64).min
    # The least product that can still be among the best: every query has as many already.
    least = np.sort(known, axis=1)[:, -best, None] if first.shape[1] >= best else np.full((len(queries), 1), -np.inf)
    slack = 1e-9 * np.abs(bounds).max(initial=0) + 1
    open_ = (bounds + slack >= least) & (query_ids[:, None] != ids)
    for segments in LEVELS[1:]:
        left = open_.any(axis=0)  # rows that no query can have among its best are done with
        rows, ids, open_ = rows[left], ids[left], open_[:, left]
        open_ &= _summary(queries, segments) @ _summary(rows, segments).T + slack >= least
    left = open_.any(axis=0)
    rows, ids, open_ = rows[left], ids[left], open_[:, left]
    scores = _products(queries, rows)
    if len(ids) > best:  # only what reaches a query's last place is sorted
        last = np.partition(np.where(open_, scores, np.iinfo(np.int64).min), -best, axis=1)[:, -best, None]
        open_ &= scores >= last
    i, j = np.nonzero(open_)
    score = scores[i, j]
    order = np.lexsort((ids[j], -score, i))
    i, j, score = i[order], j[order], score[order]
    rank = np.arange(len(i)) - np.searchsorted(i, i)
    keep = rank < best
    return pd.DataFrame({"query_id": query_ids[i[keep]], "vec_id": ids[j[keep]], "score": score[keep]})


def nearest_vectors(vectors: DataFrame, best: int = BEST, every: int = EVERY) -> DataFrame:
    """The ``best`` other rows for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.  Vectors that are null
    or hold a null or non-finite component, and rows without an id, take no part; shorter vectors
    count as ending in zeros.  Queries meet all rows block by block.  Ids are expected to be
    unique; a repeated row is a candidate as often as it is there.
    """
    python_ready(vectors.sparkSession)
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("vector")).filter(
        "vec_id IS NOT NULL AND vector IS NOT NULL"
    )
    queries = usable.filter(F.col("vec_id") % every == 0)
    n_rows, n_queries = usable.agg(F.count(F.lit(1)), F.count_if(F.col("vec_id") % every == 0)).first()
    row_blocks, query_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def blocks(rows: DataFrame, count: int, name: str) -> DataFrame:
        number = F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(count)).alias(name)
        return rows.groupBy(number).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("vector").alias(f"{name}_vectors")
        )

    asked = blocks(queries, query_blocks, "query")
    held = blocks(usable, row_blocks, "row").withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, asked_vectors, ids, held_vectors in batch.itertuples(index=False, name=None):
                width = max(len(v) for v in (*asked_vectors, *held_vectors))
                yield best_in_block(_matrix(asked_vectors, width), query_ids, _matrix(held_vectors, width), ids, best)

    pairs = held.join(asked, "query").repartition(row_blocks * query_blocks, "row", "query")
    found = pairs.select("query_ids", "query_vectors", "row_ids", "row_vectors").mapInPandas(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for every hundredth of them."""
    return nearest_vectors(corpus_table(spark, data_dir, "embeddings"))
