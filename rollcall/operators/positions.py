"""Distributed running sums: the position of each row in a global sort order.

A global ``row_number`` or running sum over an unpartitioned window moves
every row into one task. Here rows are cut into buckets at approximate
quantiles of the sort key, summed within each bucket by a partitioned window,
and shifted by the running total of the buckets before them; the bucket table
has one row per bucket and is small by construction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 10_000


def with_offsets(df: DataFrame, order_by: str, weight: str, out: str = "pos") -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one in ``order_by`` order.

    ``order_by`` must be unique per row. The first row gets 0.
    """
    n = df.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / ROWS_PER_BUCKET)))
    if buckets == 1:
        bounds: list = []
    else:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = df.agg(F.percentile_approx(order_by, probs, 10_000)).first()[0] or []
        bounds = sorted(set(bounds))
    key = F.col(order_by)
    if bounds:
        edges = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(edges, lambda e: e < key))
    else:
        bucket = F.lit(0)
    tagged = df.withColumn("_bucket", bucket.cast("int"))
    inside = Window.partitionBy("_bucket").orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = tagged.groupBy("_bucket").agg(F.sum(weight).alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
