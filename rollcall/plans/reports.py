"""Report jobs over a table folder.

Every report reads the stored account rows (``account_shards``) and, where it
needs them, the label tables of the same folder. Reports over the extended
table classify rows on the fly with one fixed ``as_of``; ``extend_accounts``
writes the same rows as a table for reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import reports as R
from rollcall.operators.extend import extend_accounts
from rollcall.operators.type_history import type_history as history_of_types
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.sources import labels
from rollcall.sources.tables import account_shards


def _extended(spark: SparkSession, root: str, as_of: int) -> DataFrame:
    return extend_accounts(account_shards(spark, root), as_of)


def type_distribution(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Accounts per account type: the flagship report."""
    return R.type_distribution(_extended(spark, root, as_of), labels.types(spark, root))


def type_by_city(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Accounts per listed city and account type."""
    return R.type_by_city(_extended(spark, root, as_of), labels.cities(spark, root), labels.types(spark, root))


def city_type_matrix(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """``type_by_city`` pivoted: one row per listed city, one column per type."""
    names = [label for _, label in labels.TYPES]
    return R.city_type_matrix(type_by_city(spark, root, as_of), names)


def platform_distribution(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Accounts per last-used platform name, largest first."""
    return R.platform_distribution(_extended(spark, root, as_of), labels.platforms(spark, root))


def platform_codes(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Accounts per raw platform code, NULL included, largest first."""
    return R.platform_codes(_extended(spark, root, as_of))


def preview_accounts(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """The first ten extended rows."""
    return R.preview(_extended(spark, root, as_of), 10)


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest city ids by accounts, named where listed."""
    return R.top_cities(account_shards(spark, root), labels.cities(spark, root), 10)


def privacy_split(spark: SparkSession, root: str) -> DataFrame:
    """Open against closed profiles among live accounts."""
    return R.privacy_split(account_shards(spark, root))


def namesake_count(spark: SparkSession, root: str, first: str = "Mirela", last: str = "Tovan") -> DataFrame:
    """Accounts with exactly the given first and last name."""
    return R.namesake_count(account_shards(spark, root), first, last)


def top_last_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest last names among live accounts."""
    return R.top_last_names(account_shards(spark, root), 10)


def top_first_names(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest first names among live accounts."""
    return R.top_first_names(account_shards(spark, root), 10)


def photos_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Profile-photo uploads per 365-day year."""
    return R.photos_per_year(account_shards(spark, root))


def accounts_without_photos(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts with no profile photo."""
    return R.accounts_without_photos(account_shards(spark, root))


def recent_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Accounts seen in the 45 days before the anchor date, or later."""
    return R.recent_visitors(account_shards(spark, root))


def recent_visitors_by_type(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Recent visitors split by account type."""
    return R.recent_visitors_by_type_of_rows(account_shards(spark, root), as_of, labels.types(spark, root))


def type_changes(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Ids per (type in the earliest run, type in the latest run), for ids stored by several runs."""
    return R.type_changes(account_shards(spark, root), labels.types(spark, root), as_of)


def last_seen_age(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Accounts per 30-day bucket of time since last seen."""
    return R.last_seen_age(account_shards(spark, root), as_of)


def type_history(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per type as they stood right after every crawl run."""
    return history_of_types(account_shards(spark, root), labels.types(spark, root))
