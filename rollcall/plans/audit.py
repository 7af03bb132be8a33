"""Audit jobs over a table folder: coverage, gaps, shards, duplicates, classification.

The crawl range of these jobs is ``1 .. largest stored id``, both inclusive.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import classify as C
from rollcall.operators import audit as A
from rollcall.operators import missing_reasons as M
from rollcall.operators import requests as Q
from rollcall.operators.extend import classify_rows
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.session import scratch_path
from rollcall.sources import fs, labels
from rollcall.sources.id_lists import write_id_list
from rollcall.sources.sinks import run_millis
from rollcall.sources.tables import API_RESPONSES, account_shards, read_table, spread

log = logging.getLogger(__name__)


def crawl_range(users: DataFrame) -> tuple[int, int]:
    return 1, A.largest_id(users) or 0


def coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored and missing ids of the crawl range."""
    return A.coverage_of_stored_range(account_shards(spark, root))


def coverage_by_batch(spark: SparkSession, root: str, batch_size: int = Q.IDS_PER_BATCH) -> DataFrame:
    """Stored and missing ids per saved batch of the crawl range."""
    users = account_shards(spark, root)
    start, finish = crawl_range(users)
    return A.coverage_by_batch(users, start, finish, batch_size)


def missing_id_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of missing ids."""
    users = account_shards(spark, root)
    start, finish = crawl_range(users)
    return A.missing_id_ranges(users, start, finish)


def backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The missing ids as ready-to-send 24-id requests, ascending."""
    users = account_shards(spark, root)
    start, finish = crawl_range(users)
    return Q.group_missing_ranges(A.missing_id_ranges(users, start, finish))


def find_missing_ids(spark: SparkSession, root: str, out_root: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the missing ids as ``non-existing_{millis}`` and return the list read back.

    The counts are logged; ids never pass through the driver.
    """
    users = account_shards(spark, root)
    start, finish = crawl_range(users)
    ranges = A.missing_id_ranges(users, start, finish).cache()
    out_root = out_root or scratch_path(spark, "missing")
    path = f"{out_root.rstrip('/')}/non-existing_{run_millis()}"
    write_id_list(A.expand_ranges(ranges), path, single_file)
    missing = ranges.agg(F.sum("length")).first()[0] or 0
    A.log_coverage(missing, finish - start + 1 - missing)
    ranges.unpersist()
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("id")).orderBy("id")


def shard_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct ids, bounds and out-of-name rows per stored shard."""
    return A.shard_inventory(account_shards(spark, root))


def duplicate_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once, with the number of distinct versions."""
    return A.duplicate_account_ids(account_shards(spark, root))


def explain_missing_ids(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every missing id of the crawl range with the reason why it is missing.

    Ids worth asking for again (``failed`` and ``unrequested``) are also written
    as the id list ``non-existing_{millis}`` in ``out_root``.
    """
    users = account_shards(spark, root)
    start, finish = crawl_range(users)
    out_root, stamp = (out_root or scratch_path(spark, "missing")).rstrip("/"), run_millis()
    gaps = f"{out_root}/_gaps_{stamp}"
    A.missing_id_ranges(users, start, finish).write.parquet(gaps)
    explained = f"{out_root}/missing_reasons_{stamp}"
    M.explain_missing(spark.read.parquet(gaps), spread(read_table(spark, root, API_RESPONSES))).write.parquet(explained)
    fs.delete(spark, gaps)
    reasons = spark.read.parquet(explained)
    write_id_list(reasons.where(F.col("reason").isin("failed", "unrequested")), f"{out_root}/non-existing_{stamp}")
    return reasons


def conflicting_type_summary(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Per pair of account types, the ids stored with both."""
    return A.conflicting_type_summary(account_shards(spark, root), as_of)


def conflicting_account_types(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Ids whose stored rows disagree on the account type."""
    return A.conflicting_account_types(account_shards(spark, root), as_of)


def id_range(spark: SparkSession, root: str) -> DataFrame:
    """Ids from 1 to 1 + largest stored id (a start and a count, both ends inclusive)."""
    users = account_shards(spark, root)
    return Q.id_range(spark, 1, A.largest_id(users) or 0)


def classify_accounts(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Every stored row's account type, repeats kept."""
    return classify_rows(account_shards(spark, root), as_of, keep=("id", "shard"))


def deactivation_status(spark: SparkSession, root: str) -> DataFrame:
    """Deleted (3) or banned (4) code of each stored row; NULL for live ones."""
    return account_shards(spark, root).select("id", "deactivated", C.deactivation_status().alias("status"))


def photo_burst(spark: SparkSession, root: str) -> DataFrame:
    """Photo count and burst flag of each stored row."""
    return account_shards(spark, root).select("id", C.photo_count().alias("n_photos"), C.photo_burst().alias("burst"))


def inactive_flag(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Last-seen time and 180-day inactivity flag of each stored row."""
    return account_shards(spark, root).select(
        "id", F.col("last_seen.time").alias("last_seen_time"), C.inactive_flag(as_of=as_of).alias("inactive")
    )


def last_platform(spark: SparkSession, root: str) -> DataFrame:
    """Last-used platform code of each stored row."""
    return account_shards(spark, root).select("id", C.last_platform().alias("platform"))


def label_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type, city and platform labels as one ``(kind, code, label)`` lookup."""
    return labels.label_tables(labels.types(spark, root), labels.cities(spark, root), labels.platforms(spark, root))


def stale_rows_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, rows whose account was already inactive when the run stored it."""
    return A.stale_rows_by_shard(account_shards(spark, root))


def superseded_ids_by_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, its distinct ids and how many a later crawl run stored again."""
    return A.superseded_ids_by_shard(account_shards(spark, root))
