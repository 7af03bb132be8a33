"""A current snapshot of the accounts: one row per id from its latest crawl run.

The run stamp of a row is the number at the end of its shard name
(``data_{first}_{last}_{millis}``). The snapshot is stored partitioned by id
block, so merging a newer shard rewrites only the blocks that shard touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.audit import shard_stamp
from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.sources.sinks import run_millis

SNAPSHOT_COLUMNS = [*ACCOUNT_COLUMNS, "shard"]
BLOCK = "id_block"
BLOCK_WIDTH = 1 << 20
# Marker file of a snapshot written by ``write_snapshot``; merges replace
# blocks only in such folders.
SNAPSHOT_MARKER = "_ROLLCALL_SNAPSHOT"


def latest_rows(shards: DataFrame) -> DataFrame:
    """One row per id: a row from the run with the greatest stamp.

    ``max_by`` is merged partially before the shuffle, so an id stored many
    times collapses inside each task first. Among differing rows with the same
    greatest stamp, any one may be kept.
    """
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    return (
        shards.withColumn("_stamp", shard_stamp(F.col("shard")))
        .groupBy("id")
        .agg(F.max_by(row, "_stamp").alias("_row"))
        .select("_row.*")
    )


def _blocked(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(BLOCK, F.expr(f"id div {int(width)}"))


def write_snapshot(snapshot: DataFrame, path: str, width: int = BLOCK_WIDTH) -> str:
    """Store a snapshot partitioned by id block; fails if ``path`` exists."""
    from rollcall.sources import fs

    _blocked(snapshot, width).repartition(BLOCK).write.mode("errorifexists").partitionBy(BLOCK).parquet(path)
    fs.touch(snapshot.sparkSession, f"{path.rstrip('/')}/{SNAPSHOT_MARKER}")
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def merge_shard(spark: SparkSession, path: str, newer: DataFrame, work: str, width: int = BLOCK_WIDTH) -> DataFrame:
    """Upsert a newer shard's rows into the snapshot at ``path`` by id.

    Only the id blocks the shard touches are read, merged and replaced (dynamic
    partition overwrite); rows of other ids stay as they are. The merged
    blocks are written to ``work`` first, so the snapshot is never read and
    overwritten by the same job. Only snapshots made by ``write_snapshot``
    (which carry its marker file) are merged into.
    """
    from rollcall.sources import fs

    if not fs.exists(spark, f"{path.rstrip('/')}/{SNAPSHOT_MARKER}"):
        raise ValueError(f"{path} is not a snapshot written by write_snapshot")
    incoming = _blocked(newer.select(*SNAPSHOT_COLUMNS), width)
    touched = incoming.select(BLOCK).distinct()
    current = spark.read.parquet(path).join(touched, BLOCK, "left_semi")
    merged = latest_rows(current.select(*SNAPSHOT_COLUMNS).unionByName(incoming.select(*SNAPSHOT_COLUMNS)))
    staged = f"{work.rstrip('/')}/merge_{run_millis()}"
    _blocked(merged, width).repartition(BLOCK).write.partitionBy(BLOCK).parquet(staged)
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK)
        .parquet(path)
    )
    return read_snapshot(spark, path)
