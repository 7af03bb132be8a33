"""Storage jobs over a table folder: scans, writes, consolidation, views, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import history as H
from rollcall.operators import snapshot as SN
from rollcall.operators.audit import shard_stamp
from rollcall.operators.extend import extend_accounts as extend
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.session import scratch_path
from rollcall.sources.id_lists import number_lines, read_id_lines, write_id_list as write_ids
from rollcall.sources.shards import SHARD_GLOB, register_views as register, scan_typed as typed
from rollcall.sources.sinks import consolidate, run_millis, shard_name, write_table as write
from rollcall.sources.tables import ACCOUNT_SHARDS, account_shards, table_path


def scan_typed(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows under the declared account schema (ten columns)."""
    return typed(spark, table_path(root, ACCOUNT_SHARDS))


def write_table(spark: SparkSession, root: str, out_root: str | None = None, files: int = 32) -> DataFrame:
    """Write all stored rows in at most ``files`` files to a new path and read them back."""
    path = f"{(out_root or scratch_path(spark, 'table')).rstrip('/')}/accounts_{run_millis()}"
    write(account_shards(spark, root), path, files)
    return spark.read.parquet(path)


def write_id_list(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the distinct stored ids as an ascending list; the lines read back, numbered over all part files."""
    path = f"{(out_root or scratch_path(spark, 'ids')).rstrip('/')}/non-existing_{run_millis()}"
    write_ids(account_shards(spark, root).select("id").distinct(), path)
    return number_lines(read_id_lines(spark, path)).select("line_no", "line")


def consolidate_shards(spark: SparkSession, root: str, out_root: str | None = None, id_cap: int = 837_015_103) -> DataFrame:
    """All stored rows with ``id < id_cap`` as one consolidated ``data_0_0_{millis}`` table.

    The output goes to its own folder, outside the folder the shard scans
    read, so it is never picked up as an extra shard.
    """
    out_root = (out_root or scratch_path(spark, "consolidated")).rstrip("/")
    path = f"{out_root}/{shard_name(0, 0, run_millis())}"
    consolidate(account_shards(spark, root), path, id_cap, 32, input_glob=f"{root.rstrip('/')}/{SHARD_GLOB}")
    return spark.read.parquet(path)


def extend_accounts(spark: SparkSession, root: str, out_root: str | None = None, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Classify every stored row and write the extended table (at most 32 files)."""
    path = f"{(out_root or scratch_path(spark, 'extended')).rstrip('/')}/data_extended_{run_millis()}"
    write(extend(account_shards(spark, root), as_of), path, 32)
    return spark.read.parquet(path)


def register_views(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Register ``users`` and ``users_extended``; the rows of ``SELECT * FROM users``."""
    users = account_shards(spark, root).select(*ACCOUNT_COLUMNS)
    register(spark, users, extend(users, as_of))
    return spark.sql("SELECT * FROM users")


def latest_account_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The current row of every account, as an upserted snapshot.

    The snapshot is first built from every run but the latest, then the
    latest run's shard is merged into it by id. A single run is the snapshot.
    """
    out_root = (out_root or scratch_path(spark, "snapshot")).rstrip("/")
    shards = account_shards(spark, root)
    newest = shards.agg(F.max(shard_stamp(F.col("shard")))).first()[0]
    is_newest = shard_stamp(F.col("shard")) == newest
    older, newer = shards.where(~is_newest), shards.where(is_newest)
    if older.isEmpty():
        return SN.read_snapshot(spark, SN.write_snapshot(SN.latest_rows(newer), f"{out_root}/snapshot"))
    path = SN.write_snapshot(SN.latest_rows(older), f"{out_root}/snapshot")
    return SN.merge_shard(spark, path, newer, f"{out_root}/work")


def account_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of every account with the runs that bound it, merged into the history at ``store``."""
    return H.merge_runs(account_shards(spark, root), store or scratch_path(spark, "history"))
