"""A table folder: one Parquet dataset per table, at ``{root}/{name}.parquet``.

This is how the crawl's tables are exchanged between jobs: the stored account
rows (``account_shards``, one row per stored record with the shard it came
from), the service's own profile and photo stores, raw API responses, id-list
lines and the three label tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_SHARDS = "account_shards"
SERVICE_PROFILES = "service_profiles"
SERVICE_PHOTOS = "service_photos"
API_RESPONSES = "api_responses"
ID_LIST_LINES = "id_list_lines"
CITY_LABELS = "city_labels"
PLATFORM_LABELS = "platform_labels"
TYPE_LABELS = "type_labels"


def _schemas() -> dict[str, str]:
    from rollcall.schemas import GEO, LAST_SEEN, USERS_DDL

    return {
        ACCOUNT_SHARDS: f"{USERS_DDL}, shard string",
        SERVICE_PROFILES: (
            f"id bigint, city {GEO}, country {GEO}, first_name string, last_name string, last_seen {LAST_SEEN}, "
            "can_access_closed boolean, is_closed boolean, deactivated string, has_photo_list boolean"
        ),
        SERVICE_PHOTOS: "photo_id bigint, owner_id bigint, album_id string, date bigint",
        API_RESPONSES: (
            "request_no bigint, batch_no bigint, user_ids array<bigint>, status int, attempts int, "
            "fetched_at timestamp, body string"
        ),
        ID_LIST_LINES: "source_file string, line_no bigint, line string",
        CITY_LABELS: "city_id int, title string",
        PLATFORM_LABELS: "platform int, platform_name string",
        TYPE_LABELS: "user_type int, type string",
    }


# Declared schema of every table of a table folder. Reading under it skips
# schema inference from file footers and fixes the column types (32-bit ids
# and times in older files widen to bigint).
TABLE_SCHEMAS = _schemas()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder, under its declared schema when it has one."""
    ddl = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(root, name))


def account_shards(spark: SparkSession, root: str) -> DataFrame:
    """Stored account rows, repeats kept, with the ``shard`` they were read from."""
    return read_table(spark, root, ACCOUNT_SHARDS)


def stored_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten account columns of every stored row (``shard`` dropped)."""
    from rollcall.schemas import ACCOUNT_COLUMNS

    return account_shards(spark, root).select(*ACCOUNT_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """A table spread over all cores when it reads as fewer partitions.

    Decoding response bodies is CPU-bound. A small table stored in one
    Parquet row group reads as a single task, so it is spread round-robin
    first; a large table already reads as many partitions and is returned
    unchanged, with no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
