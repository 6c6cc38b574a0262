from __future__ import annotations

from pyspark.sql import functions as F

from keyfold.llm.common import stored


def test_stored_tables_outlive_their_shuffles(spark):
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    kept = stored(counts.repartition(4, "n"))
    assert kept.count() == 100
    assert stored(kept.join(counts, ["k", "n"])).count() == 100  # what led to a stored table can be used again
    assert kept.join(stored(counts), "k").count() == counts.count() == 100
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
