"""Competition ranking ("1, 1, 3") computed without a single-partition window.

The rank of a value is 1 plus the number of rows with a strictly greater
value. That is an exclusive prefix sum over the distinct values in descending
order, done in two levels:

1. count rows per distinct value (an aggregate that combines map-side);
2. cut the distinct values into buckets at approximate quantiles, so bucket
   ``k`` holds a contiguous stretch of values, every value in bucket ``k``
   greater than every value in bucket ``k + 1``, and buckets are of similar
   size; only the cut points (one per bucket) reach the driver;
3. inside each bucket, a window partitioned by bucket gives the count of
   greater values in the same bucket;
4. the per-bucket totals (one number per bucket, so their size is the bucket
   count, not the data size) are summed up in order on the driver, as Spark's
   own ``zipWithIndex`` does with per-partition counts, and broadcast back.

Bucket membership depends only on the values and the cut points, so a retried
or recomputed task lands every value in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.session import workspace

QUANTILE_ERROR = 0.001
# Buckets of distinct values: each value is checked against every cut point,
# and each bucket is one sorted window task, so a few dozen keep both cheap
# for millions of distinct values.
DEFAULT_BUCKETS = 64


def rank_descending(rows: DataFrame, value: str, buckets: int | None = None) -> DataFrame:
    """``rows`` with a ``rank`` column: 1 + rows with a strictly greater ``value``; null for null.

    Two small jobs run while the plan is built: the quantile cut points and
    the per-bucket totals. ``rows`` is checkpointed first to the shared
    checkpoint folder, so those jobs and the final one read it instead of
    recomputing whatever produced it (such as a scan of every raw position).
    """
    spark = rows.sparkSession
    workspace(spark)
    rows = rows.checkpoint()
    buckets = buckets or DEFAULT_BUCKETS
    counts = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = sorted({c for c in counts.approxQuantile(value, probabilities, QUANTILE_ERROR)}, reverse=True)
    # Bucket = how many cut points lie strictly above the value: larger values
    # get smaller buckets, equal values the same bucket.
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = counts.withColumn("_bucket", F.size(F.filter(cut_array, lambda c: c > F.col(value))))
    greater_here = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_above_here", F.coalesce(F.sum("_n").over(greater_here), F.lit(0)))
    totals = sorted((r["_bucket"], r["_total"]) for r in local.groupBy("_bucket").agg(F.sum("_n").alias("_total")).collect())
    offsets, running = [], 0
    for bucket, total in totals:
        offsets.append((bucket, running))
        running += total
    offsets_df = spark.createDataFrame(offsets, "_bucket int, _above_buckets long")
    ranks = local.join(F.broadcast(offsets_df), on="_bucket").select(
        F.col(value).alias("_value"),
        (F.lit(1) + F.col("_above_buckets") + F.col("_above_here")).cast("bigint").alias("rank"),
    )
    return rows.join(ranks, rows[value] == ranks["_value"], "left").drop("_value")
