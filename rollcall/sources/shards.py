"""Account shards: Parquet folders named ``data_{first}_{last}_{run millis}``.

Every crawl run writes one shard; the consolidated copy is named
``data_0_0_{millis}``. Shards are never de-duplicated on read: an id can be
stored by several runs, and reports count distinct ids explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import ACCOUNT_COLUMNS, USERS_DDL, users_schema
from rollcall.sources import fs

SHARD_GLOB = "data_*_*_*"
COPY_GLOB = "data_0_0_*"
RETIRED = "_retired"  # beside the shards, where shard scans do not look


def shard_of_file(file_path) -> F.Column:
    """The shard folder a Parquet file was read from."""
    return F.regexp_extract(file_path, r"([^/]+)/[^/]+$", 1)


def scan_shards(spark: SparkSession, glob: str) -> DataFrame:
    """Every shard folder matching ``glob`` as one table, with a ``shard`` column."""
    df = spark.read.parquet(glob)
    return df.select(*df.columns, shard_of_file(F.col("_metadata.file_path")).alias("shard"))


def retire(spark: SparkSession, folder: str, verdicts: DataFrame, millis: int) -> str:
    """Note which shards of ``folder`` later scans can leave out; no shard is moved or changed.

    ``verdicts`` has ``shard`` and ``retired``. The consolidated copies present
    now are noted too, because the retired rows live on in them alone.
    """
    copies = F.array(*[F.lit(_name(path)) for path in fs.glob(spark, f"{folder}/{COPY_GLOB}")]).cast("array<string>")
    path = f"{folder}/{RETIRED}/{millis:020d}"
    verdicts.where("retired").select("shard", copies.alias("copies")).coalesce(1).write.parquet(path)
    return path


def scan_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """All shards of ``folder`` but those the latest ``retire`` left out, with a ``shard`` column.

    When a consolidated copy noted then is gone, every shard is read again.
    """
    paths = {_name(path): path for path in fs.glob(spark, f"{folder}/{SHARD_GLOB}")}
    notes = [path for path in fs.glob(spark, f"{folder}/{RETIRED}/*") if fs.exists(spark, f"{path}/_SUCCESS")]
    for note in spark.read.parquet(notes[-1]).collect() if notes else []:  # one row per retired shard
        if set(note.copies) <= paths.keys():
            paths.pop(note.shard, None)
    df = spark.read.schema(users_schema()).parquet(*paths.values())
    return df.select(*df.columns, shard_of_file(F.col("_metadata.file_path")).alias("shard"))


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]


def scan_typed(spark: SparkSession, glob: str) -> DataFrame:
    """Shards under the declared account schema: exactly the ten columns.

    A column or nested field a file lacks reads as NULL, 32-bit ids and times
    widen to bigint, and extra columns are dropped.
    """
    return spark.read.schema(users_schema()).parquet(glob)


def as_typed(df: DataFrame) -> DataFrame:
    """Cast an account table to the declared schema (for data already loaded)."""
    types = dict(tuple(f.strip().split(" ", 1)) for f in _split_ddl(USERS_DDL))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in ACCOUNT_COLUMNS])


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    return parts


def register_views(spark: SparkSession, users: DataFrame, extended: DataFrame) -> DataFrame:
    """Expose ``users`` and ``users_extended`` to SQL. Registration reads no data."""
    users.createOrReplaceTempView("users")
    extended.createOrReplaceTempView("users_extended")
    return spark.table("users")
