"""Shared steps of the corpus operators: reading tables, storing results, batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.session import scratch_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a table folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files: a lost executor costs a reread, never
    the whole chain, and the work above is not repeated for each reader.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_values(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each string of an Arrow column, None for null."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py()
