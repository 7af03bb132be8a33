"""Jobs over stored raw API responses (``api_responses`` of a table folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import responses as RS
from rollcall.plans.crawl import save_decoded
from rollcall.session import scratch_path
from rollcall.sources import fs
from rollcall.sources.sinks import run_millis, shard_name, write_table
from rollcall.sources.tables import API_RESPONSES, read_table, spread


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, API_RESPONSES))


def parse_responses(spark: SparkSession, root: str) -> DataFrame:
    """Decode flag and envelope array lengths of every stored response."""
    return RS.parse_responses(_raw(spark, root))


def reject_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected response with its body and the reason."""
    return RS.reject_responses(_raw(spark, root))


def flatten_users(spark: SparkSession, root: str) -> DataFrame:
    """One row per user of the good responses, raw values."""
    return RS.flatten_users(RS.split_responses(_raw(spark, root))[0])


def attach_photos(spark: SparkSession, root: str) -> DataFrame:
    """Each user's photo dates from its own response."""
    return RS.attach_photos(RS.split_responses(_raw(spark, root))[0])


def strip_geo_titles(spark: SparkSession, root: str) -> DataFrame:
    """City and country ids of each user, titles dropped."""
    return RS.strip_geo_titles(RS.split_responses(_raw(spark, root))[0])


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Each user's names with placeholders turned into NULL."""
    return RS.clean_names(RS.split_responses(_raw(spark, root))[0])


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of responses, rejects and users carried."""
    return RS.reject_summary(_raw(spark, root))


def fetch_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses and requests per HTTP status and attempt count."""
    return RS.fetch_outcome_summary(_raw(spark, root))


def ingest_response_bodies(spark: SparkSession, root: str, out_root: str | None = None, files: int = 32) -> DataFrame:
    """Decode stored responses, write good users as a new shard and rejects beside it; the new shard read back."""
    return spark.read.parquet(store_responses(spark, _raw(spark, root), out_root or scratch_path(spark, "ingest"), files))


def store_responses(spark: SparkSession, raw: DataFrame, out_root: str, files: int = 32) -> str:
    """Store the users of good responses as a new shard in ``out_root``; returns its path.

    The shard is named after the ids asked for, so that shard scans of the
    folder find it. Rejected responses (request, status, body, reason) go to
    ``rejected_{millis}`` beside it.
    """
    out_root, stamp = out_root.rstrip("/"), run_millis()
    decoded = f"{out_root}/_decoded_{stamp}"
    rows, rejected = save_decoded(raw, decoded)
    bounds = spark.read.parquet(decoded).agg(F.min(F.array_min("user_ids")), F.max(F.array_max("user_ids"))).first()
    shard = f"{out_root}/{shard_name(bounds[0] or 0, bounds[1] or 0, stamp)}"
    write_table(rows, shard, files)
    write_table(rejected, f"{out_root}/rejected_{stamp}", files)
    fs.delete(spark, decoded)
    return shard
