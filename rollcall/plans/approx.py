"""Approximate report jobs over a table folder (see ``rollcall.operators.approx``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import approx as AP
from rollcall.operators.extend import extend_accounts
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.sources import labels
from rollcall.sources.tables import account_shards


def approx_type_distribution(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Estimated accounts per account type (exact groups, HyperLogLog amounts)."""
    return AP.approx_type_distribution(extend_accounts(account_shards(spark, root), as_of), labels.types(spark, root))


def approx_type_by_city(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Estimated accounts per listed city and account type."""
    extended = extend_accounts(account_shards(spark, root), as_of)
    return AP.approx_type_by_city(extended, labels.cities(spark, root), labels.types(spark, root))


def approx_platform_distribution(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Estimated accounts per last-used platform name, largest first."""
    return AP.approx_platform_distribution(extend_accounts(account_shards(spark, root), as_of), labels.platforms(spark, root))


def approx_recent_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated accounts seen since the recent-visitor cutoff."""
    return AP.approx_recent_visitors(account_shards(spark, root))


def approx_top_last_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest last names among live accounts, by sketch estimates."""
    return AP.approx_top_last_names(account_shards(spark, root))
