"""Approximate versions of the distinct-count reports, for full-scale runs.

An exact ``count(distinct id)`` per group shuffles every ``(group, id)``
pair. These estimates instead merge fixed-size HyperLogLog sketches inside
each task and shuffle one sketch per group: the output groups are exact, only
the amounts are estimated (about 1% relative error for the report groups).

For the top last names, where every name is a group, the sketches are
DataSketches HLL sketches, which stay exact and tiny for the many rare names
and grow to a bounded size only for common ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.reports import RECENT_ANCHOR, RECENT_DAYS, recent_cutoff
from rollcall.sources.labels import lookup

RSD = 0.01
TOP_NAMES_LG_K = 14


def _estimate(rsd: float = RSD) -> Column:
    return F.approx_count_distinct("id", rsd).cast("bigint").alias("amount")


def approx_type_distribution(extended: DataFrame, types: DataFrame, rsd: float = RSD) -> DataFrame:
    return extended.select("id", "user_type").join(lookup(types), "user_type").groupBy("type").agg(_estimate(rsd))


def approx_type_by_city(extended: DataFrame, cities: DataFrame, types: DataFrame, rsd: float = RSD) -> DataFrame:
    listed = lookup(cities.select(F.col("city_id").cast("int").alias("city_id"), "title"))
    return (
        extended.select("id", "user_type", F.col("city.id").alias("city_id"))
        .join(listed, "city_id")
        .join(lookup(types), "user_type")
        .groupBy("title", "type")
        .agg(_estimate(rsd))
    )


def approx_platform_distribution(extended: DataFrame, platforms: DataFrame, rsd: float = RSD) -> DataFrame:
    return (
        extended.where(F.col("platform").isNotNull())
        .select("id", "platform")
        .join(lookup(platforms), "platform")
        .groupBy("platform_name")
        .agg(_estimate(rsd))
        .orderBy(F.desc("amount"), F.asc("platform_name"))
    )


def approx_recent_visitors(users: DataFrame, anchor: int = RECENT_ANCHOR, days: int = RECENT_DAYS, rsd: float = RSD) -> DataFrame:
    return users.where(F.col("last_seen.time") >= F.lit(recent_cutoff(anchor, days))).agg(_estimate(rsd))


def approx_top_last_names(users: DataFrame, k: int = 10, lg_k: int = TOP_NAMES_LG_K) -> DataFrame:
    """The ``k`` commonest last names among live accounts by estimated distinct ids."""
    rows = users.where(F.col("deactivated").isNull() & F.col("last_name").isNotNull())
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col("id"), lg_k)).cast("bigint")
    return (
        rows.groupBy("last_name")
        .agg(estimate.alias("amount"))
        .orderBy(F.desc("amount"), F.asc("last_name"))
        .limit(k)
    )
