"""Writing account tables: bounded file counts, fresh paths, staged batches.

Every write goes to a new path and fails if it exists, so a rerun never mixes
with an earlier output. Staging folders are removed only after the data they
hold has been written elsewhere successfully.
"""

from __future__ import annotations

import fnmatch
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import ACCOUNT_COLUMNS
from rollcall.sources import fs


def run_millis() -> int:
    """The stamp of a run: wall-clock milliseconds, read once."""
    return int(time.time() * 1000)


def shard_name(first: int, last: int, millis: int) -> str:
    """Folder name of a stored shard: ``data_{first}_{last}_{millis}``."""
    return f"data_{first}_{last}_{millis}"


def batch_name(lo: int, hi: int, millis: int) -> str:
    """Folder name of a saved batch of a crawl run: ``data_batch_{lo}_{hi}_{millis}``."""
    return f"data_batch_{lo}_{hi}_{millis}"


# Marker file a staging area carries when this library created it; only such
# folders are ever removed.
STAGING_MARKER = "_ROLLCALL_STAGING"


def open_staging(spark: SparkSession, path: str) -> str:
    """Create (or reopen) a staging folder owned by the library."""
    if not fs.exists(spark, path):
        fs.mkdirs(spark, path)
        fs.touch(spark, f"{path.rstrip('/')}/{STAGING_MARKER}")
    return path


def remove_staging(spark: SparkSession, path: str) -> None:
    """Remove a staging folder, but only one created by ``open_staging``."""
    if not fs.exists(spark, f"{path.rstrip('/')}/{STAGING_MARKER}"):
        raise ValueError(f"{path} is not a staging folder made by this library; it is left in place")
    fs.delete(spark, path)


def write_table(df: DataFrame, path: str, max_files: int = 32) -> str:
    """Write Parquet in at most ``max_files`` files; fails if ``path`` exists.

    Rows are dealt out to the files by a shuffle, so the work above the write
    (decoding, classifying) runs in as many tasks as the input has.
    """
    df.repartition(max_files).write.mode("errorifexists").parquet(path)
    return path


def compact_batches(spark: SparkSession, batch_paths: list[str], out: str, staging: str | None = None, files: int = 1) -> DataFrame:
    """Merge saved batch folders into one shard at ``out``, then drop the staging area.

    ``staging`` (a folder made by ``open_staging`` that holds the batches) is
    removed only after the merged shard is written; if the write fails, the
    batches stay where they are and a rerun can start again from them.
    """
    if not batch_paths:
        raise ValueError("no batch folders to compact")
    merged = spark.read.parquet(*batch_paths).select(*ACCOUNT_COLUMNS)
    write_table(merged, out, files)
    if staging is not None:
        remove_staging(spark, staging)
    return spark.read.parquet(out)


def consolidate(users: DataFrame, out: str, id_cap: int = 837_015_103, files: int = 32, input_glob: str | None = None) -> str:
    """All stored rows with ``id < id_cap`` in one table, never de-duplicated.

    ``out`` should be a ``data_0_0_{millis}`` folder outside the folder that
    shard scans read; passing the scan's glob as ``input_glob`` turns an
    accidental overlap into an error instead of a table that later scans read
    twice.
    """
    if input_glob is not None and fnmatch.fnmatch(out.rstrip("/"), input_glob.rstrip("/")):
        raise ValueError(f"{out} would be read again by scans of {input_glob}")
    rows = users.select(*ACCOUNT_COLUMNS).where(F.col("id") < F.lit(id_cap))
    return write_table(rows, out, files)
