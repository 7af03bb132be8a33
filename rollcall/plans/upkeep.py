"""Jobs that keep a crawl complete and current: repair, recheck, close id lists, retire shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import audit as A
from rollcall.operators import requests as Q
from rollcall.operators import upkeep as U
from rollcall.operators.extend import extend_accounts
from rollcall.plans import SNAPSHOT_AS_OF, crawl
from rollcall.plans.ingest import service
from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.session import scratch_path
from rollcall.sources.id_lists import write_id_list
from rollcall.sources.sinks import consolidate, run_millis, shard_name, write_table
from rollcall.sources.tables import ID_LIST_LINES, SERVICE_PROFILES, account_shards, read_table


def repair_and_extend(
    spark: SparkSession, root: str, out_root: str | None = None, id_cap: int = 837_015_103, as_of: int = SNAPSHOT_AS_OF
) -> DataFrame:
    """Bring a crawl to its reporting table: fetch what is missing, consolidate all rows, classify them.

    New shards and id lists go to ``shards`` under ``out_root``, the
    consolidated table to ``consolidated``, where no shard scan reads it again,
    and the extended table, made from it, to ``extended``.
    """
    out_root = (out_root or scratch_path(spark, "repair")).rstrip("/")
    stored = account_shards(spark, root)
    finish = max(A.largest_id(stored) or 0, A.largest_id(read_table(spark, root, SERVICE_PROFILES)) or 0)
    _, results = crawl.repair(spark, service(spark, root), stored, 1, finish, f"{out_root}/shards")
    rows = stored.select(*ACCOUNT_COLUMNS)
    if results:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*[r.shard_path for r in results]))
    whole = consolidate(rows, f"{out_root}/consolidated/{shard_name(0, 0, run_millis())}", id_cap)
    extended = f"{out_root}/extended/data_extended_{run_millis()}"
    write_table(extend_accounts(spark.read.parquet(whole), as_of), extended)
    return spark.read.parquet(extended)


def recheck_live_accounts(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Fetch every account stored as live again; those deleted (3), banned (4) or gone (NULL) since.

    The answers are stored as a new shard, so the next reports know of them.
    """
    out_root = (out_root or scratch_path(spark, "recheck")).rstrip("/")
    planned = f"{out_root}/_requests_{run_millis()}"
    Q.group_id_list(U.live_ids(account_shards(spark, root))).write.parquet(planned)
    requests = spark.read.parquet(planned)
    result = crawl.fetch_requests(spark, service(spark, root), requests, out_root)
    return U.lost_accounts(requests, result.shard, result.rejected)


def backfill_results(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Per id list of an earlier audit: ids stored by then, recovered by later runs, and still missing.

    Writes the ids that are still missing as the next list, and the lines that
    count nowhere as a table beside it.
    """
    out_root = (out_root or scratch_path(spark, "lists")).rstrip("/")
    stamp = run_millis()
    listed, bad = U.listed_ids(read_table(spark, root, ID_LIST_LINES))
    bad.write.parquet(f"{out_root}/_bad_lines_{stamp}")
    U.first_runs(listed, account_shards(spark, root)).write.parquet(f"{out_root}/_listed_{stamp}")
    found = spark.read.parquet(f"{out_root}/_listed_{stamp}")
    write_id_list(found.where("first_run is null").select("id").distinct(), f"{out_root}/non-existing_{stamp}")
    return U.list_results(found)


def retire_shards(spark: SparkSession, root: str) -> DataFrame:
    """Per source shard, whether the consolidated copies hold all its rows, so that scans can leave it out.

    For shard folders, ``rollcall.sources.shards.retire`` keeps the verdict
    beside the shards and ``scan_in_use`` follows it.
    """
    return U.copied_shards(account_shards(spark, root))
