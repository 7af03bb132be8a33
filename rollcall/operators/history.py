"""The history of the accounts: every version a crawl run stored, once.

A version is one distinct record of the ten account columns. The history keeps
the first and the last run that stored it. It lies in folders per block of
ids, ``{store}/merge_{millis}/id_block={n}``; the newest merge that holds a block
is that block's content, so a new run rewrites only the blocks it touches and
a stopped merge changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.audit import shard_stamp
from rollcall.schemas import ACCOUNT_COLUMNS, USERS_DDL
from rollcall.session import scratch_path
from rollcall.sources import fs
from rollcall.sources.sinks import run_millis

BLOCK = "id_block"
BLOCK_IDS = 1 << 22
BOUNDS = ["first_run", "last_run"]
HISTORY_COLUMNS = [*ACCOUNT_COLUMNS, *BOUNDS, "current"]
STORED = f"{USERS_DDL}, first_run bigint, last_run bigint, current boolean, {BLOCK} bigint"


def versions(rows: DataFrame) -> DataFrame:
    """Each distinct record of ``rows`` with its smallest ``first_run`` and greatest ``last_run``.

    Records are grouped by all their columns, so an id stored many times
    spreads over many tasks and exact repeats collapse before they move.
    """
    return rows.groupBy(*ACCOUNT_COLUMNS).agg(F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"))


def _latest_blocks(spark: SparkSession, store: str) -> dict[int, str]:
    """The folder that holds each block now, by block number."""
    found = {}
    for merge in fs.glob(spark, f"{store}/merge_*"):
        if fs.exists(spark, f"{merge}/_SUCCESS"):
            for path in fs.glob(spark, f"{merge}/{BLOCK}=*"):
                found[int(re.search(rf"{BLOCK}=(-?[0-9]+)", path).group(1))] = path
    return found


def _read_blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], STORED).drop(BLOCK)
    return spark.read.schema(STORED).parquet(*paths).drop(BLOCK)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every account with its runs; ``current`` marks those of the id's greatest run."""
    return _read_blocks(spark, list(_latest_blocks(spark, store.rstrip("/")).values())).select(*HISTORY_COLUMNS)


def merge_runs(shards: DataFrame, store: str, width: int = BLOCK_IDS) -> DataFrame:
    """Merge stored rows (with their ``shard``) into the history at ``store``; the whole history read back.

    Runs may come in any order and may be merged again: the result is that of
    all rows merged at once. ``width`` ids share a block and must stay the same
    for a store. Only the numbers of touched blocks reach the Spark driver.
    """
    spark, store = shards.sparkSession, store.rstrip("/")
    block = F.floor(F.col("id") / F.lit(width)).cast("bigint")
    run = shard_stamp(F.col("shard"))
    added = versions(shards.select(*ACCOUNT_COLUMNS, run.alias("first_run"), run.alias("last_run")))
    latest = _latest_blocks(spark, store)
    work = scratch_path(spark, "versions")
    added.write.parquet(f"{work}/added")
    added = spark.read.parquet(f"{work}/added")
    touched = [r[0] for r in added.select(block).distinct().collect()]
    if touched:
        stored = _read_blocks(spark, [latest[b] for b in touched if b in latest])
        versions(stored.drop("current").unionByName(added)).write.parquet(f"{work}/merged")
        merged = spark.read.parquet(f"{work}/merged")
        newest = merged.groupBy("id").agg(F.max("last_run").alias("newest"))
        flagged = merged.join(newest, "id").withColumn("current", F.col("last_run") == F.col("newest"))
        rows = flagged.select(*HISTORY_COLUMNS, block.alias(BLOCK)).hint("rebalance", BLOCK)
        rows.write.partitionBy(BLOCK).parquet(f"{store}/merge_{run_millis()}")
    fs.delete(spark, work)
    return read_history(spark, store)
