"""The extended account table: stored rows with their type and last platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.classify import last_platform, now_seconds, user_type


def classify_rows(users: DataFrame, as_of: int | None = None, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Each input row with its ``user_type``; repeats are kept."""
    as_of = now_seconds() if as_of is None else as_of
    return users.select(*keep, user_type(as_of=as_of).alias("user_type"))


def extend_accounts(users: DataFrame, as_of: int | None = None) -> DataFrame:
    """One extended row per stored row, same row count.

    Adds ``platform`` and ``user_type`` and drops ``last_seen``,
    ``can_access_closed``, ``photos`` and ``deactivated``. A single ``as_of``
    covers the whole run, so every row is classified against the same clock.
    """
    as_of = now_seconds() if as_of is None else as_of
    return users.select(
        F.col("id").cast("bigint").alias("id"),
        "city",
        "country",
        "first_name",
        "last_name",
        last_platform().alias("platform"),
        "is_closed",
        user_type(as_of=as_of).alias("user_type"),
    )
