"""The account report suite: register the views, run the twelve reports.

The reports run over the registered ``users`` and ``users_extended`` views,
so the same suite serves ad-hoc SQL sessions. The result is one table of
``(report, position, row)`` with each report row as JSON, in report order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.operators import reports as R
from rollcall.operators.extend import extend_accounts
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.sources import labels
from rollcall.sources.shards import register_views
from rollcall.sources.tables import account_shards


def run_reports(spark: SparkSession, types: DataFrame, cities: DataFrame, platforms: DataFrame) -> dict[str, DataFrame]:
    """The twelve reports over the registered views."""
    users, extended = spark.table("users"), spark.table("users_extended")
    return {
        "type_distribution": R.type_distribution(extended, types),
        "type_by_city": R.type_by_city(extended, cities, types),
        "platform_distribution": R.platform_distribution(extended, platforms),
        "top_cities": R.top_cities(users, cities),
        "privacy_split": R.privacy_split(users),
        "namesake_count": R.namesake_count(users, "Mirela", "Tovan"),
        "top_last_names": R.top_last_names(users),
        "top_first_names": R.top_first_names(users),
        "photos_per_year": R.photos_per_year(users),
        "accounts_without_photos": R.accounts_without_photos(users),
        "recent_visitors": R.recent_visitors(users),
        "recent_visitors_by_type": R.recent_visitors_by_type(users, extended, types),
    }


def account_report_suite(spark: SparkSession, root: str, as_of: int = SNAPSHOT_AS_OF) -> DataFrame:
    """Register the views and return every report's rows as ``(report, position, row)``."""
    users = account_shards(spark, root).select(*ACCOUNT_COLUMNS)
    register_views(spark, users, extend_accounts(users, as_of))
    results = run_reports(spark, labels.types(spark, root), labels.cities(spark, root), labels.platforms(spark, root))
    parts = []
    for name, df in results.items():
        cols = df.columns
        order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in cols])
        if name in {"platform_distribution", "top_cities", "top_last_names", "top_first_names"}:
            order = Window.orderBy(F.desc(cols[-1]), *[F.col(c).asc_nulls_last() for c in cols[:-1]])
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                F.row_number().over(order).cast("int").alias("position"),
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
