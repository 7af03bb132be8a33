"""Exact report counts kept per crawl run as bitmaps of account ids.

A distinct count cannot be added up: an id stored by two runs would count
twice. The set of ids behind a count can be merged, though, and as a bitmap
per block of 32,768 ids it stays small. Every run leaves its bitmaps in the
store once; a report merges the bitmaps of all runs and counts their bits, so
a new run updates the reports without reading an older one again.

The store holds one row per ``(shard, kind, user_type, code, block)``:

* ``type``: ids with a row of that type;
* ``city``: ids with a row of that type in the city ``code`` (listed cities only);
* ``platform``: ids last seen on the platform ``code``;
* ``recent``: ids seen at or after the recent-visitor cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.classify import last_platform, user_type
from rollcall.operators.reports import RECENT_ANCHOR, RECENT_DAYS, recent_cutoff
from rollcall.sources import fs
from rollcall.sources.labels import lookup
from rollcall.sources.sinks import run_millis

KEYS = ["shard", "kind", "user_type", "code"]
STORED = "kind string, user_type int, code int, block bigint, ids binary, shard string"


def id_bitmaps(
    users: DataFrame, cities: DataFrame, as_of: int, anchor: int = RECENT_ANCHOR, days: int = RECENT_DAYS
) -> DataFrame:
    """The ids of stored rows as bitmaps, one per shard, group and block of ids."""

    def group(kind: str, when, user_type=None, code=None):
        none = F.lit(None).cast("int")
        value = F.struct(
            F.lit(kind).alias("kind"),
            (none if user_type is None else user_type).alias("user_type"),
            (none if code is None else code).alias("code"),
        )
        return F.when(when, value)

    listed = lookup(cities.select(F.col("city_id").cast("int").alias("city_id")))
    rows = users.select(
        "shard",
        F.col("id").cast("bigint").alias("id"),
        F.col("city.id").alias("city_id"),
        user_type(as_of=as_of).alias("t"),
        last_platform().alias("platform"),
        (F.col("last_seen.time") >= F.lit(recent_cutoff(anchor, days))).alias("recent"),
    ).join(listed.withColumn("listed", F.lit(True)), "city_id", "left")
    groups = F.array_compact(
        F.array(
            group("type", F.lit(True), F.col("t")),
            group("city", F.col("listed"), F.col("t"), F.col("city_id")),
            group("platform", F.col("platform").isNotNull(), code=F.col("platform")),
            group("recent", F.col("recent")),
        )
    )
    return (
        rows.select("shard", "id", F.inline(groups))
        .groupBy(*KEYS, F.bitmap_bucket_number("id").alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"))
    )


def counted_runs(spark: SparkSession, store: str) -> list[str]:
    """The completely written folders of the store, one per call of ``add_shards`` that found new shards."""
    return [p for p in fs.glob(spark, f"{store.rstrip('/')}/run=*") if fs.exists(spark, f"{p}/_SUCCESS")]


def read_bitmaps(spark: SparkSession, store: str) -> DataFrame:
    """The bitmaps of every shard of the store."""
    runs = counted_runs(spark, store)
    if not runs:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).option("basePath", store).parquet(*runs).drop("run")


def add_shards(shards: DataFrame, store: str, cities: DataFrame, as_of: int) -> DataFrame:
    """Store the bitmaps of all shards that the store lacks; returns the bitmaps of every shard.

    ``shards`` are stored rows with their ``shard``; rows of shards counted
    before are dropped before they are classified. A shard counts as one whole,
    so it must be complete when it is first seen.
    """
    spark = shards.sparkSession
    known = read_bitmaps(spark, store).select("shard").distinct()
    fresh = shards.join(known, "shard", "left_anti")
    if not fresh.isEmpty():
        rows = id_bitmaps(fresh, cities, as_of).hint("rebalance", "shard")
        rows.write.partitionBy("shard").parquet(f"{store.rstrip('/')}/run={run_millis()}")
    return read_bitmaps(spark, store)


def _merged(bitmaps: DataFrame, *keys: str) -> DataFrame:
    return bitmaps.groupBy(*keys, "block").agg(F.bitmap_or_agg("ids").alias("ids"))


def count_reports(bitmaps: DataFrame, types: DataFrame, cities: DataFrame, platforms: DataFrame) -> DataFrame:
    """The four count reports ``(report, label, type, amount)`` from the bitmaps of all shards.

    Labels are attached before the bitmaps are merged, so codes that share a
    label count an id once.
    """
    none = F.lit(None).cast("string")
    typed = bitmaps.join(lookup(types), "user_type")
    by_type = _merged(typed.where("kind = 'type'"), "type")
    city_names = lookup(cities.select(F.col("city_id").cast("int").alias("code"), F.col("title").alias("label")))
    by_city = _merged(typed.where("kind = 'city'").join(city_names, "code"), "label", "type")
    platform_names = lookup(platforms.select(F.col("platform").alias("code"), F.col("platform_name").alias("label")))
    by_platform = _merged(bitmaps.where("kind = 'platform'").join(platform_names, "code"), "label")
    recent = _merged(bitmaps.where("kind = 'recent'")).withColumnRenamed("ids", "seen")
    both = by_type.join(recent, "block").select("type", "block", F.explode(F.array("ids", "seen")).alias("ids"))
    recent_by_type = both.groupBy("type", "block").agg(F.bitmap_and_agg("ids").alias("ids"))

    def part(name: str, merged: DataFrame, label, type_) -> DataFrame:
        return merged.select(F.lit(name).alias("report"), label.alias("label"), type_.alias("type"), F.bitmap_count("ids").alias("n"))

    parts = (
        part("type_distribution", by_type, none, F.col("type"))
        .unionByName(part("type_by_city", by_city, F.col("label"), F.col("type")))
        .unionByName(part("platform_distribution", by_platform, F.col("label"), none))
        .unionByName(part("recent_visitors_by_type", recent_by_type, none, F.col("type")))
    )
    return parts.groupBy("report", "label", "type").agg(F.sum("n").cast("bigint").alias("amount")).where(F.col("amount") > 0)
