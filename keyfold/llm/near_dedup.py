"""Near-duplicate detection with a forest of sorted MinHash signatures.

Documents with the same shingle set count as one.  Each tree of the forest is one order of all
signatures by its own hash values, and the candidates of a document are the rows next to it, as
long as they share a prefix.  How deep a shared prefix is thus adapts to the region: where many
signatures are alike, the closest rows share long ones, elsewhere short ones are enough.

Nearby rows are compared by the parity sketches of their sets: the bits in which two sketches
differ are never more than the shingles in which the sets do, so no similar pair is lost there.
What is left is confirmed on full shingle sets.  First each document is held against its closest
neighbour, which joins most groups.  Then every row looks much further along each order, but only
at documents that are still in another component, and is held against the most alike of them.

A last round finds every link that the orders missed.  With all shingles in one common order,
similar sets share one of their first few, so documents of different components that do are
compared, however many there are.  Shingles that no document of matching size shares go first.  The order puts frequent shingles last to keep such groups small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import corpus_table, python_ready, shuffle_partitions, stored
from keyfold.llm.components import components
from keyfold.llm.shingles import mixed, shingle_sets

#: Orders, hash values in each, and how many of these neighbours share at least.
TREES, DEPTH, LEAST_DEPTH = 12, 6, 2
#: How many rows to look ahead in an order, in the first and in the second round.
NEAR, FAR = 4, 96
#: A sketch has about as many bits as its set has shingles, within these bounds.
SKETCH_BITS, MOST_BITS = 512, 8192
#: Documents in which frequent shingles are looked for, and how many of those are told apart.
SAMPLE, FREQUENT = 4_000, 1 << 17
#: Documents that share a shingle are compared in blocks of about so many.
BLOCK = 1024
#: Up to so many ids go to the texts; with more, the texts are dealt out by id.
SENT_IDS = 500_000

_FACTORS = mixed(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
_CHUNK = 1 << 14


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        np.minimum(least, (shingles[at : at + _CHUNK, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def _bits(sizes: np.ndarray) -> np.ndarray:
    """The bits of the sketches of sets of some sizes: the power of two up to the size."""
    powers = np.left_shift(1, np.log2(np.maximum(sizes, 1)).astype(np.int64))
    return np.clip(powers, SKETCH_BITS, MOST_BITS)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each cell of a sketch, whether it holds an odd number of shingles."""
    bits = int(_bits(np.array([len(shingles)]))[0])
    cells = np.bincount((mixed(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((cells & 1).astype(np.uint8))


def _folded(sketches: pd.Series, bits: int) -> np.ndarray:
    """Sketches of any size as rows of ``bits`` bits: the cells that then fall together are added up."""
    lengths = sketches.str.len().to_numpy(np.int64)
    out = np.empty((len(sketches), bits // 64), np.uint64)
    for length in np.unique(lengths):
        rows = lengths == length
        cells = np.frombuffer(b"".join(sketches[rows]), np.uint64).reshape(rows.sum(), -1, bits // 64)
        out[rows] = np.bitwise_xor.reduce(cells, axis=1)
    return out


def _frequent(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample share, sorted, and in how many they are.

    They only decide which shingles come last in the common order; any order finds all links.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(found := list(shingle_sets(batch["text"], words))):
                shingles, n = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"shingle": shingles.view(np.int64), "n": n})

    one_in = max(1, docs.count() // SAMPLE)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    counts = sample.mapInPandas(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter("n > 2").orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy(np.int64)[order]


def _leading(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """The first shingles in the common order, one of which every ``percent`` % similar set shares."""
    known, counts = frequent
    wanted = len(shingles) - -(-len(shingles) * percent // 100) + 1
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        shingles = shingles[np.argsort(np.where(known[at] == shingles, counts[at], 0), kind="stable")]
    return shingles[:wanted].view(np.int64)


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, same`` (equal for equal sets, null without words), signature, sketch and leading shingles."""
    frequent = _frequent(docs, words)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch["text"], words):
                if len(shingles):
                    sums = np.array([len(shingles), shingles.sum(), mixed(shingles + np.uint64(1)).sum()], np.uint64)
                    leading = _leading(shingles, frequent, percent)
                    rows.append((len(shingles), sums.tobytes(), _signature(shingles).tobytes(), _sketch(shingles).tobytes(), leading))
                else:
                    rows.append((0, None, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "same", "signature", "sketch", "leading"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), out], axis=1)

    layout = "doc_id string, n_shingles long, same binary, signature binary, sketch binary, leading array<long>"
    return docs.mapInPandas(measure, layout).withColumn("doc_id", F.col("doc_id").cast("long"))


def _forest(signatures: DataFrame) -> DataFrame:
    """One row per document and tree: the tree's own hash values, then four bits of every value."""

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            values = np.frombuffer(b"".join(batch["signature"]), ">u4").reshape(len(batch), TREES, DEPTH)
            low = (values & 15).astype(np.uint8).reshape(len(batch), -1)
            traits = [row.tobytes() for row in low[:, ::2] << 4 | low[:, 1::2]]
            sketch = [row.tobytes() for row in _folded(batch["sketch"], SKETCH_BITS)]
            for tree in range(TREES):
                prefix = [row.tobytes() for row in np.ascontiguousarray(values[:, tree])]
                yield batch[["id", "component", "n_shingles"]].assign(sketch=sketch, tree=tree, prefix=prefix, traits=traits)

    layout = "id long, component long, n_shingles long, sketch binary, tree int, prefix binary, traits binary"
    return signatures.mapInPandas(plant, layout)


def _neighbours(percent: int, apart: bool) -> Callable:
    """Find pairs of nearby rows in the sorted orders that can be ``percent`` % similar.

    With ``apart``, a pair of each row with the most alike one from another component, so there are
    never more pairs than rows, however large a group is; else only the pairs of closest rows, and
    for documents with any such neighbour a pair with themselves.
    """
    share = percent / 100
    least = share - 4.5 * (share * (1 - share) / (TREES * DEPTH)) ** 0.5

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail = None
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            known = 0 if tail is None else len(tail)
            tail = rows.tail(FAR)
            if not len(rows):
                continue
            tree, ids, groups = (rows[c].to_numpy() for c in ("tree", "id", "component"))
            prefix = np.frombuffer(b"".join(rows["prefix"]), ">u4").reshape(len(rows), DEPTH)[:, :LEAST_DEPTH].astype(np.uint64)
            region = (prefix[:, 0] << np.uint64(32) | prefix[:, 1]) ^ mixed(tree.astype(np.uint64))
            traits = np.frombuffer(b"".join(rows["traits"]), np.uint8).reshape(len(rows), -1)
            sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
            sizes = rows["n_shingles"].to_numpy()
            met = np.zeros(len(rows), bool)
            best, partner = np.zeros(len(rows)), np.full(len(rows), -1)
            for step in range(1, min(FAR + 1, len(rows))):
                start = max(step, known)
                near = region[start:] == region[start - step : len(rows) - step]
                if apart:
                    near &= groups[start:] != groups[start - step : len(rows) - step]
                later = start + np.flatnonzero(near)
                unlike = np.bitwise_count(sketch[later] ^ sketch[later - step]).sum(axis=1, dtype=np.int64)
                later = later[unlike * (100 + percent) <= (sizes[later] + sizes[later - step]) * (100 - percent)]
                differ = traits[later] ^ traits[later - step]
                equal = ((differ & 15) == 0).sum(axis=1) + ((differ >> 4) == 0).sum(axis=1)
                alike = equal / (TREES * DEPTH)
                later, alike = later[alike >= least], alike[alike >= least]
                if apart:
                    for row, other in ((later, later - step), (later - step, later)):
                        closer = alike > best[row]
                        best[row[closer]], partner[row[closer]] = alike[closer], other[closer]
                elif step <= NEAR:
                    a, b = ids[later], ids[later - step]
                    yield pd.DataFrame({"u": np.maximum(a, b), "v": np.minimum(a, b), "alike": alike})
                else:
                    met[later] = met[later - step] = True
            if apart:
                found = partner >= 0
                a, b = ids[found], ids[partner[found]]
                yield pd.DataFrame({"u": np.maximum(a, b), "v": np.minimum(a, b), "alike": best[found]}).drop_duplicates()
            else:
                yield pd.DataFrame({"u": ids[met], "v": ids[met], "alike": 1.0})

    return look


def _candidates(classes: DataFrame, percent: int, apart: bool) -> DataFrame:
    parts = 2 * shuffle_partitions(classes.sparkSession)
    order = ["tree", "prefix", "id"]
    ordered = _forest(classes).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.mapInPandas(_neighbours(percent, apart), "u long, v long, alike double").distinct()


def _apart(percent: int) -> Callable:
    """Find all pairs from different components that can be similar, in rows sorted by bits, shingle and cell."""

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        key, low, high, block, ids, groups, sizes, place = (
            rows[c].to_numpy() for c in ("key", "low", "high", "block", "id", "component", "n_shingles", "place")
        )
        sketch = _folded(rows["sketch"], int(rows["bits"].iloc[0]))
        fresh = np.concatenate(([True], (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        rank = np.arange(len(rows)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        left = sizes - place  # shingles from this one on: no more are common if it is the first common one
        found, later, step = [], np.flatnonzero(rank), 1
        while len(later):
            a, b = later, later - step
            both = sizes[a] + sizes[b]
            near = (groups[a] != groups[b]) & (np.minimum(left[a], left[b]) * (100 + percent) >= both * percent)
            near &= (low[a] == high[a]) | (block[a] != block[b])
            a, b, both = a[near], b[near], both[near]
            unlike = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            near = unlike * (100 + percent) <= both * (100 - percent)
            found.append((ids[a[near]], ids[b[near]]))
            step += 1
            later = later[rank[later] >= step]
        u, v = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (ids[:0], ids[:0])
        return pd.DataFrame({"u": np.maximum(u, v), "v": np.minimum(u, v)}).drop_duplicates()

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (rows[["bits", "key", "low", "high"]] == rows[["bits", "key", "low", "high"]].iloc[-1]).all(axis=1)
            waiting = rows[last]
            for _, alike in rows[~last].groupby("bits"):
                yield pairs(alike)
        if waiting is not None:
            yield pairs(waiting)

    return look


def _bits_of(size: Column) -> Column:
    """As :func:`_bits`, for a column of sizes."""
    bits, power = F.lit(SKETCH_BITS), 2 * SKETCH_BITS
    while power <= MOST_BITS:
        bits, power = F.when(size >= power, power).otherwise(bits), 2 * power
    return bits.cast("long")


def _with_company(percent: int) -> Callable:
    """Keep the rows next to one with their key and a size that can match, in rows sorted by key, bits and size.

    Whoever has a similar set in its group has it next to it or has others of matching size in between.
    The first and the last row of a task stay, as their neighbours may be in another one.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tail, met = None, True
        for batch in batches:
            rows = batch if tail is None else pd.concat([tail, batch], ignore_index=True)
            if not len(rows):
                continue
            bits, key, sizes = (rows[c].to_numpy() for c in ("bits", "key", "n_shingles"))
            near = (bits[1:] == bits[:-1]) & (key[1:] == key[:-1]) & (sizes[1:] * percent <= sizes[:-1] * 100)
            keep = np.append(met, near) | np.append(near, False)
            tail, met = rows.tail(1), keep[-1]
            yield rows[:-1][keep[:-1]]
        if tail is not None:
            yield tail

    return look


def _missed(measured: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs from different components that share a leading shingle and can be similar.

    Documents with a frequent shingle are dealt into blocks, and each pair of blocks is a cell of
    its own, so no task gets all of them.
    """
    leading = stored(
        measured.select(F.col("doc_id").alias("id"), "n_shingles", "leading").join(classes.select("id", "component"), "id")
    )
    # Sets that can match have nearly one size: each goes with those of its own sketch size, and near
    # the lower end of that also with those of the next smaller one.
    least = F.ceil(F.col("n_shingles") * percent / 100)
    sizes = F.array_distinct(F.array(_bits_of(F.col("n_shingles")), _bits_of(least)))
    exploded = leading.select("id", "component", "n_shingles", F.explode(sizes).alias("bits"), "leading").select(
        "id", "component", "n_shingles", "bits", F.posexplode("leading").alias("place", "key")
    )
    # Most shingles are in one document only: those rows go before anything is grouped or joined.
    order = ["key", "bits", "n_shingles", "id"]
    ordered = exploded.repartitionByRange(2 * shuffle_partitions(classes.sparkSession), *order).sortWithinPartitions(*order)
    rows = stored(ordered.mapInPandas(_with_company(percent), exploded.schema).drop("n_shingles"))
    shared = stored(
        rows.groupBy("bits", "key")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("n"))
        .filter("least < most")
        .select("bits", "key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    cells = (
        rows.join(shared, ["bits", "key"])
        .join(classes.select("id", "n_shingles", "sketch"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    cell = ["bits", "key", "low", "high"]
    dealt = cells.repartition(2 * shuffle_partitions(classes.sparkSession), *cell).sortWithinPartitions(*cell)
    return dealt.mapInPandas(_apart(percent), "u long, v long").distinct()


def _shingle_table(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                sets = [s.view(np.int64) for s in shingle_sets(part["text"], words)]
                yield pd.DataFrame({"id": part["id"].to_numpy(), "shingles": sets})

    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "id"
    )
    return wanted.mapInPandas(cut, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets have at least ``percent`` % of their union in common."""
    u = sets.select(F.col("id").alias("u"), F.col("shingles").alias("su"))
    v = sets.select(F.col("id").alias("v"), F.col("shingles").alias("sv"))
    common = F.size(F.array_intersect("su", "sv"))
    return (
        pairs.select("u", "v")
        .join(u, "u")
        .join(v, "v")
        .select("u", "v", common.alias("common"), (F.size("su") + F.size("sv")).alias("both"))
        .filter(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent)
        .select("u", "v")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document when similar ones are linked.

    Two documents are linked when their sets of ``words``-word shingles have at least ``percent``
    per cent of their union in common.  Returns ``doc_id, n_shingles, component_id, kept``, one
    row per input row; the smallest id of a component stays.  Documents without words, and rows
    without an id, are linked with nothing.  Expects unique ids; repeated rows come back as often.
    """
    python_ready(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    measured = stored(_signatures(docs.select(F.col("doc_id").cast("string"), "text"), words, percent))
    usable = measured.filter("same IS NOT NULL AND doc_id IS NOT NULL")
    classes = stored(
        usable.groupBy("same").agg(F.min(F.struct(F.col("doc_id").alias("id"), "n_shingles", "signature", "sketch")).alias("first")).select("same", "first.*")
    )
    alone = classes.withColumn("component", F.col("id"))
    near = stored(_candidates(alone, percent, apart=False))
    met = near.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    sets = stored(_shingle_table(docs, met, words))
    closest = near.filter("u <> v").groupBy("u").agg(F.max_by("v", F.struct("alike", -F.col("v"))).alias("v"))
    first = components(_confirmed(closest, sets, percent))

    joined = classes.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # Documents that met no similar one along the orders would not do so now either.
    others = _candidates(joined.join(met, "id", "left_semi"), percent, apart=True).join(closest, ["u", "v"], "left_anti")
    tree_links = first.select(F.col("id").alias("u"), F.col("component").alias("v"))
    second = components(tree_links.unionByName(_confirmed(others, sets, percent)))

    joined = classes.join(second, "id", "left").withColumn("component", F.coalesce("component", "id"))
    missed = stored(_missed(measured, joined, percent))
    sets = stored(_shingle_table(docs, missed.select(F.explode(F.array("u", "v")).alias("id")).distinct(), words))
    tree_links = second.select(F.col("id").alias("u"), F.col("component").alias("v"))
    linked = components(tree_links.unionByName(_confirmed(missed, sets, percent)))

    groups = classes.join(linked, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    return measured.withColumn("same", F.when(F.col("doc_id").isNotNull(), F.col("same"))).join(groups, "same", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates over all ``documents``: three-word shingles, 85 % in common."""
    return near_duplicates(corpus_table(spark, data_dir, "documents"), words=3, percent=85)
