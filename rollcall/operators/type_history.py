"""Accounts per type as they stood right after every crawl run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.classify import (
    ACTIVE,
    BOT,
    DAY,
    INACTIVE_DAYS,
    NON_ACTIVE,
    deactivation_status,
    mask_codes,
    photo_burst,
    type_mask,
)
from rollcall.operators.audit import shard_stamp
from rollcall.sources.labels import lookup

# A time after every run.
NEVER = (1 << 63) - 1


def type_history(shards: DataFrame, types: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Accounts per type right after every crawl run: ``(run, type, amount)``.

    After a run, an account stands as the latest run up to then stored it, and
    it turns non-active ``days`` days after it was last seen, stored again or
    not. Instead of classifying every account for every run, each stored state
    of an account gives the run in which it begins to count for a type and the
    one in which it ends; the counts are running sums over the runs.
    """
    stamped = shards.select("id", shard_stamp(F.col("shard")).alias("run"), "deactivated", "photos", "last_seen")
    # One number per crawl run.
    runs = sorted(r[0] for r in stamped.select("run").distinct().collect() if r[0] is not None)
    if not runs:
        return lookup(types).where(F.lit(False)).select(F.lit(0).cast("bigint").alias("run"), "type", F.lit(0).cast("bigint").alias("amount"))
    all_runs = F.array(*[F.lit(r).cast("bigint") for r in runs])
    fixed = F.coalesce(deactivation_status(), F.when(photo_burst(), F.lit(BOT)))
    # The first millisecond at which the account is non-active; never when it was never seen.
    turns = F.coalesce(F.try_multiply(F.try_add(F.col("last_seen.time"), F.lit(days * DAY + 1)), F.lit(1000)), F.lit(NEVER))
    states = stamped.select("id", "run", fixed.alias("fixed"), F.when(fixed.isNull(), turns).alias("turns"))
    states = states.groupBy("id", "run").agg(
        F.bit_or(type_mask(F.col("fixed"))).alias("mask"), F.min("turns").alias("first_turn"), F.max("turns").alias("last_turn")
    )
    end = F.lead("run").over(Window.partitionBy("id").orderBy("run"))
    states = states.withColumn("end", F.coalesce(end, F.lit(NEVER)))

    def span(code, first, last):
        return F.struct(code.cast("int").alias("user_type"), first.alias("first"), last.alias("last"))

    held = F.transform(F.coalesce(mask_codes(F.col("mask")), F.array().cast("array<int>")), lambda c: span(c, F.col("run"), F.col("end")))
    live = F.when(
        F.col("first_turn").isNotNull(),
        F.array(
            span(F.lit(ACTIVE), F.col("run"), F.least("last_turn", "end")),
            span(F.lit(NON_ACTIVE), F.greatest("first_turn", "run"), F.col("end")),
        ),
    ).otherwise(F.array().cast("array<struct<user_type:int,first:bigint,last:bigint>>"))
    spans = states.select(F.inline(F.concat(held, live))).where(F.col("first") < F.col("last"))

    def place(t):
        """The place of the first run at or after a time."""
        return F.size(F.filter(all_runs, lambda r: r < t))

    begins = F.struct(place(F.col("first")).alias("place"), F.lit(1).alias("step"))
    ends = F.struct(place(F.col("last")).alias("place"), F.lit(-1).alias("step"))
    steps = spans.select("user_type", F.inline(F.array(begins, ends)))
    per_place = steps.groupBy("user_type", "place").agg(F.sum("step").alias("step"))
    every = F.explode(F.sequence(F.lit(0), F.lit(len(runs) - 1))).alias("place")
    grid = per_place.select("user_type").distinct().select("user_type", every, F.lit(0).cast("bigint").alias("step"))
    summed = per_place.unionByName(grid).groupBy("user_type", "place").agg(F.sum("step").alias("step"))
    running = F.sum("step").over(Window.partitionBy("user_type").orderBy("place"))
    return (
        summed.select("user_type", "place", running.alias("amount"))
        .where((F.col("amount") > 0) & (F.col("place") < len(runs)))
        .join(lookup(types), "user_type")
        .select(F.element_at(all_runs, F.col("place") + 1).alias("run"), "type", F.col("amount").cast("bigint").alias("amount"))
    )
