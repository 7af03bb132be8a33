"""Completeness audit of a crawl: which ids of a range are stored, and which not.

The range is inclusive at both ends. Nothing here brings ids to the driver:
present ids are de-duplicated with a partial aggregate (so an id stored many
times collapses before the shuffle), and gaps are found as runs between
consecutive present ids, bucket by bucket, instead of joining the whole range
against the stored ids.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.classify import mask_codes, type_mask, user_type
from rollcall.schemas import ACCOUNT_COLUMNS

log = logging.getLogger(__name__)

# Gap search works bucket by bucket; at most this many buckets, so the
# per-bucket boundary table stays a small lookup.
MAX_BUCKETS = 100_000
MIN_BUCKET_WIDTH = 1 << 17
# Ranges are expanded into ids this many at a time, so one long gap becomes
# many rows of bounded size instead of one huge array.
EXPAND_CHUNK = 4096


def largest_id(users: DataFrame) -> int | None:
    """The largest stored id (one scalar), or None for an empty table."""
    return users.agg(F.max(F.col("id").cast("bigint"))).first()[0]


def bucket_width(start: int, finish: int) -> int:
    return max(MIN_BUCKET_WIDTH, math.ceil((finish - start + 1) / MAX_BUCKETS))


def ids_in_range(users: DataFrame, start: int, finish: int) -> DataFrame:
    return users.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").between(F.lit(start), F.lit(finish)))


def present_ids(users: DataFrame, start: int, finish: int) -> DataFrame:
    """Distinct stored ids of the range."""
    return ids_in_range(users, start, finish).distinct()


def coverage_counts(users: DataFrame, start: int, finish: int) -> DataFrame:
    """One row: ``missing`` and ``present`` ids of the range; they sum to its size."""
    size = finish - start + 1
    present = ids_in_range(users, start, finish).agg(F.count_distinct("id").cast("bigint").alias("present"))
    return present.select((F.lit(size).cast("bigint") - F.col("present")).alias("missing"), "present")


def coverage_of_stored_range(users: DataFrame) -> DataFrame:
    """``coverage_counts`` over ``1 .. largest stored id`` in one aggregation.

    Every stored id >= 1 lies in that range, so the distinct count and the
    range's end come from the same pass.
    """
    ids = F.col("id").cast("bigint")
    counted = users.agg(
        F.count_distinct(F.when(ids >= 1, ids)).cast("bigint").alias("present"), F.max(ids).alias("largest")
    )
    return counted.select(
        (F.greatest(F.coalesce("largest", F.lit(0)), F.lit(0)) - F.col("present")).cast("bigint").alias("missing"), "present"
    )


def batch_bounds(spark, start: int, finish: int, batch_size: int) -> DataFrame:
    """``(batch_no, lo, hi)`` of the fixed-size batches covering the range."""
    n = max(0, math.ceil((finish - start + 1) / batch_size))
    b = F.col("id")
    lo = F.lit(start) + b * F.lit(batch_size)
    return spark.range(0, n).select(
        b.alias("batch_no"), lo.alias("lo"), F.least(lo + F.lit(batch_size - 1), F.lit(finish)).alias("hi")
    )


def coverage_by_batch(users: DataFrame, start: int, finish: int, batch_size: int = 100_008) -> DataFrame:
    """Stored and missing ids per saved batch of the range, to pick batches to crawl again."""
    spark = users.sparkSession
    batch_no = F.expr(f"(id - {int(start)}) div {int(batch_size)}")
    present = (
        ids_in_range(users, start, finish)
        .groupBy(batch_no.alias("batch_no"))
        .agg(F.count_distinct("id").cast("bigint").alias("present"))
    )
    return (
        batch_bounds(spark, start, finish, batch_size)
        .join(present, "batch_no", "left")
        .select(
            "batch_no",
            "lo",
            "hi",
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            (F.col("hi") - F.col("lo") + 1 - F.coalesce("present", F.lit(0))).cast("bigint").alias("missing"),
        )
    )


def missing_id_ranges(users: DataFrame, start: int, finish: int) -> DataFrame:
    """Maximal runs ``(first_id, last_id, length)`` of ids of the range stored nowhere.

    Present ids are bucketed by ``(id - start) div width``. Inside a bucket a
    gap lies between an id and the next one (a window partitioned by bucket,
    at most ``width`` distinct ids each). Gaps across buckets lie between one
    non-empty bucket's largest id and the next one's smallest, and the
    leading gap before the smallest id; both come from a table of one row per
    bucket (at most ``MAX_BUCKETS`` rows), so the large side is never joined.
    """
    width = bucket_width(start, finish)
    bucket = F.expr(f"(id - {int(start)}) div {int(width)}")
    distinct = ids_in_range(users, start, finish).select(bucket.alias("bucket"), "id").distinct()
    following = distinct.withColumn("next_id", F.lead("id").over(Window.partitionBy("bucket").orderBy("id")))
    inner = following.where(F.col("next_id") > F.col("id") + 1).select(
        (F.col("id") + 1).alias("first_id"), (F.col("next_id") - 1).alias("last_id")
    )
    buckets = distinct.groupBy("bucket").agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"))
    order = Window.orderBy("bucket")
    edges = buckets.select(
        "min_id", "max_id", F.lead("min_id").over(order).alias("next_min"), F.lag("max_id").over(order).alias("prev_max")
    )
    across = edges.select(
        (F.col("max_id") + 1).alias("first_id"), (F.coalesce("next_min", F.lit(finish + 1)) - 1).alias("last_id")
    )
    leading = edges.where(F.col("prev_max").isNull()).select(
        F.lit(start).cast("bigint").alias("first_id"), (F.col("min_id") - 1).alias("last_id")
    )
    nothing = edges.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit(start).cast("bigint").alias("first_id"), F.lit(finish).cast("bigint").alias("last_id")
    )
    runs = inner.unionByName(across).unionByName(leading).unionByName(nothing).where(F.col("first_id") <= F.col("last_id"))
    return runs.select("first_id", "last_id", (F.col("last_id") - F.col("first_id") + 1).alias("length"))


def expand_ranges(ranges: DataFrame, first: str = "first_id", last: str = "last_id") -> DataFrame:
    """One row per id of each inclusive range.

    Ranges are first cut into chunks of ``EXPAND_CHUNK`` ids and the chunks
    are spread over the tasks, so one very long gap is expanded by many
    tasks instead of one.
    """
    chunk = F.explode(F.sequence(F.col(first), F.col(last), F.lit(EXPAND_CHUNK).cast("bigint"))).alias("chunk")
    chunks = ranges.select(chunk, F.col(last).alias("_last")).repartition("chunk")
    ids = F.sequence(F.col("chunk"), F.least(F.col("chunk") + F.lit(EXPAND_CHUNK - 1), F.col("_last")))
    return chunks.select(F.explode(ids).alias("id"))


def missing_ids(users: DataFrame, start: int, finish: int) -> DataFrame:
    """Ids of the range in no stored row, ascending."""
    return expand_ranges(missing_id_ranges(users, start, finish)).orderBy("id")


SHARD_NAME = r"data_(-?[0-9]+)_(-?[0-9]+)_([0-9]+)$"


def shard_first(shard) -> "F.Column":
    return F.regexp_extract(shard, SHARD_NAME, 1).cast("bigint")


def shard_last(shard):
    return F.regexp_extract(shard, SHARD_NAME, 2).cast("bigint")


def shard_stamp(shard):
    """The run stamp (milliseconds) at the end of a shard name."""
    return F.regexp_extract(shard, r"_([0-9]+)/?$", 1).cast("bigint")


def shard_inventory(shards: DataFrame) -> DataFrame:
    """Per shard: rows, distinct ids, id bounds and rows outside the bounds in its name.

    The consolidated copy (``data_0_0_*``) names no bounds, so all its rows count
    as outside.
    """
    first, last = shard_first(F.col("shard")), shard_last(F.col("shard"))
    consolidated = (first == 0) & (last == 0)
    outside = consolidated | (F.col("id") < first) | (F.col("id") > last)
    return shards.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("distinct_ids"),
        F.min("id").cast("bigint").alias("min_id"),
        F.max("id").cast("bigint").alias("max_id"),
        F.sum(F.when(F.coalesce(outside, F.lit(True)), 1).otherwise(0)).cast("bigint").alias("outside_name"),
    )


def duplicate_account_ids(shards: DataFrame) -> DataFrame:
    """Ids stored more than once: row count, distinct versions and distinct shards.

    Versions are counted by grouping on ``(id, row)`` and shards by grouping
    on ``(id, shard)``; each first shuffle is keyed by more than the id, so
    an id stored millions of times still spreads over many tasks, and exact
    copies collapse before they move. The two per-id results share their
    partitioning by id and join without another shuffle.
    """
    version = F.struct(*[F.col(c) for c in ACCOUNT_COLUMNS]).alias("version")
    versions = (
        shards.groupBy("id", version)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("id")
        .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("variants"))
        .where(F.col("rows") > 1)
    )
    spread = shards.groupBy("id").agg(F.count_distinct("shard").cast("bigint").alias("shards"))
    return versions.join(spread, "id").select("id", "rows", "variants", "shards")


def conflicting_account_types(users: DataFrame, as_of: int) -> DataFrame:
    """Ids whose stored rows classify into two or more types, with those types ascending.

    Each id's types are gathered as a bit mask (``bit_or`` of ``1 << type``,
    the five type codes being 0 to 4), a native aggregate that merges before
    the shuffle; only ids with more than one bit set are expanded back into
    their sorted list of codes.
    """
    return _several_types(users, as_of).select("id", mask_codes(F.col("mask")).alias("types"))


def _several_types(users: DataFrame, as_of: int) -> DataFrame:
    """The type mask of every id stored with two or more types."""
    typed = users.select("id", user_type(as_of=as_of).alias("user_type"))
    masks = typed.groupBy("id").agg(F.bit_or(type_mask(F.col("user_type"))).alias("mask"))
    return masks.where(F.col("mask").bitwiseAND(F.col("mask") - 1) != 0)


def conflicting_type_summary(users: DataFrame, as_of: int) -> DataFrame:
    """Per pair of types (``type_a`` the smaller code), the ids stored with both.

    Ids are counted per mask first, so pairs are formed for at most one row
    per combination of types.
    """
    masks = _several_types(users, as_of).groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    a = masks.select("mask", "n", F.explode(mask_codes(F.col("mask"))).alias("type_a"))
    pairs = a.select("n", "type_a", F.explode(mask_codes(F.col("mask"))).alias("type_b")).where("type_a < type_b")
    return pairs.groupBy("type_a", "type_b").agg(F.sum("n").cast("bigint").alias("ids"))


def log_coverage(missing: int, present: int) -> None:
    log.info("coverage: %d ids missing, %d present", missing, present)


def stale_rows_by_shard(shards: DataFrame, days: int = 180) -> DataFrame:
    """Per shard: rows already inactive when that run stored them.

    A row is stale when its ``last_seen.time`` lies more than ``days`` days
    before the run stamp of its shard (milliseconds in the name). ``rows``
    counts the shard's rows, ``stale`` the stale ones and ``stale_ids`` their
    distinct ids; rows never seen are not stale.
    """
    run_seconds = F.floor(shard_stamp(F.col("shard")) / F.lit(1000)).cast("bigint")
    stale = F.coalesce(F.col("last_seen.time") < run_seconds - F.lit(int(days) * 86_400), F.lit(False))
    return shards.groupBy("shard").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(F.when(stale, 1)).cast("bigint").alias("stale"),
        F.count_distinct(F.when(stale, F.col("id"))).cast("bigint").alias("stale_ids"),
    )


def superseded_ids_by_shard(shards: DataFrame) -> DataFrame:
    """Per shard: its distinct ids and how many of them a later run stored again.

    A later run is a shard with a greater run stamp. Each id's distinct
    ``(stamp, shard)`` runs are gathered in one shuffle by id (a set bounded
    by the number of crawl runs, merged before the shuffle), then each run is
    compared with the id's newest stamp. Shows which runs a consolidation
    keeps only as history.
    """
    run = F.struct(shard_stamp(F.col("shard")).alias("stamp"), F.col("shard").alias("shard"))
    per_id = shards.groupBy("id").agg(F.collect_set(run).alias("runs"))
    newest = F.array_max(F.transform("runs", lambda r: r["stamp"]))
    runs = per_id.select(newest.alias("newest"), F.explode("runs").alias("run"))
    return runs.groupBy(F.col("run.shard").alias("shard")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        F.count(F.when(F.col("run.stamp") < F.col("newest"), 1)).cast("bigint").alias("superseded_ids"),
    )
