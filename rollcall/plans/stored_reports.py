"""Reports from what earlier jobs stored: the extended table, new shards, and id bitmaps per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import id_bitmaps as B
from rollcall.operators import reports as R
from rollcall.operators.extend import extend_accounts
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.plans.responses import store_responses
from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.session import scratch_path
from rollcall.sources import fs, labels
from rollcall.sources.shards import SHARD_GLOB, scan_typed
from rollcall.sources.sinks import run_millis, write_table
from rollcall.sources.tables import API_RESPONSES, account_shards, read_table, spread


def extended_table_reports(
    spark: SparkSession, root: str, extended_path: str | None = None, as_of: int = SNAPSHOT_AS_OF
) -> DataFrame:
    """The four count reports from the stored extended table, as ``(report, label, type, amount)``.

    The table at ``extended_path`` is written when it is not there yet; when an
    earlier run left it, the reports read it and nothing is classified again.
    """
    users = account_shards(spark, root)
    path = extended_path or f"{scratch_path(spark, 'extended')}/data_extended_{run_millis()}"
    if not fs.exists(spark, f"{path.rstrip('/')}/_SUCCESS"):
        write_table(extend_accounts(users, as_of), path)
    tables = labels.types(spark, root), labels.cities(spark, root), labels.platforms(spark, root)
    return R.count_reports(users, spark.read.parquet(path), *tables)


def report_new_responses(
    spark: SparkSession, root: str, shard_root: str | None = None, as_of: int = SNAPSHOT_AS_OF
) -> DataFrame:
    """Store the users of new raw responses as a shard, then count accounts per type over all shards.

    The new shard goes to ``shard_root`` under a shard name; the report scans
    that folder's shards together with the stored account rows. Rejected
    responses are kept beside the shard with their reason.
    """
    shard_root = (shard_root or scratch_path(spark, "shards")).rstrip("/")
    store_responses(spark, spread(read_table(spark, root, API_RESPONSES)), shard_root)
    added = scan_typed(spark, f"{shard_root}/{SHARD_GLOB}")
    rows = account_shards(spark, root).select(*ACCOUNT_COLUMNS).unionByName(added)
    return R.type_distribution(extend_accounts(rows, as_of), labels.types(spark, root))


def reports_by_shard(spark: SparkSession, root: str, store: str | None = None, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """The four count reports from id bitmaps kept per shard, exact.

    Only shards that ``store`` lacks are read and classified; the reports merge
    the bitmaps of all shards.
    """
    tables = labels.types(spark, root), labels.cities(spark, root), labels.platforms(spark, root)
    bitmaps = B.add_shards(account_shards(spark, root), store or scratch_path(spark, "bitmaps"), tables[1], as_of)
    return B.count_reports(bitmaps, *tables)
