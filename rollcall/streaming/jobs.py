"""Streaming jobs: type counts, coverage counts, photos per year, response ingest.

Each ``*_stream`` function builds the streaming DataFrame; ``run`` drives it
to a sink with a checkpoint. The ``stream_*`` jobs over a table folder run
with an available-now trigger: they process every file present, stop, and
return the result table read back. Running again with the same ``work``
folder resumes from the checkpoint and only reads new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.classify import user_type
from rollcall.operators import responses as RS
from rollcall.operators.reports import photo_year
from rollcall.plans import SNAPSHOT_AS_OF
from rollcall.session import scratch_path
from rollcall.sources import fs, labels
from rollcall.sources.shards import SHARD_GLOB, scan_shards
from rollcall.sources.sinks import run_millis, shard_name
from rollcall.sources.tables import ACCOUNT_SHARDS, API_RESPONSES, read_table, table_path


def table_files(root: str, name: str) -> str:
    """A file-source pattern for exactly this table, be it one file or a folder of files.

    A streaming source takes a single file only as a pattern, so the last
    letter is written as a set of one: no sibling of a similar name matches.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, pattern: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(pattern)


def type_counts_stream(rows: DataFrame, as_of: int) -> DataFrame:
    """``(user_type, amount)``: distinct ids per type, kept exact by de-duplicating
    ``(id, user_type)`` in the state store before counting."""
    typed = rows.select("id", user_type(as_of=as_of).alias("user_type")).dropDuplicates(["id", "user_type"])
    return typed.groupBy("user_type").agg(F.count(F.lit(1)).cast("bigint").alias("amount"))


def coverage_stream(rows: DataFrame) -> DataFrame:
    """``(present, largest)``: distinct ids from 1 up, and the largest id seen."""
    ids = rows.select(F.col("id").cast("bigint").alias("id")).where(F.col("id") >= 1).dropDuplicates(["id"])
    return ids.agg(F.count(F.lit(1)).cast("bigint").alias("present"), F.max("id").alias("largest"))


def photos_per_year_stream(rows: DataFrame) -> DataFrame:
    return (
        rows.select(F.explode("photos").alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(photo_year(F.col("t")).alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("photos_amount"))
    )


def run(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def overwrite_sink(path: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """Sink of a complete-mode result: each batch replaces the stored result."""

    def sink(df: DataFrame, epoch: int) -> None:
        (shape(df) if shape else df).write.mode("overwrite").parquet(path)

    return sink


def _work(spark: SparkSession, work: str | None, purpose: str) -> str:
    return (work or scratch_path(spark, purpose)).rstrip("/")


def _account_schema(spark: SparkSession, root: str):
    return read_table(spark, root, ACCOUNT_SHARDS).schema


def stream_type_distribution(
    spark: SparkSession, root: str, work: str | None = None, as_of: int = SNAPSHOT_AS_OF, max_files: int | None = None
) -> DataFrame:
    """Accounts per type, kept current as stored rows stream in."""
    work = _work(spark, work, "stream-types")
    types = labels.types(spark, root)
    rows = read_stream(spark, table_files(root, ACCOUNT_SHARDS), _account_schema(spark, root), max_files)
    result = f"{work}/result"

    def shape(df: DataFrame) -> DataFrame:
        return df.join(labels.lookup(types), "user_type").select("type", "amount")

    run(type_counts_stream(rows, as_of), "complete", overwrite_sink(result, shape), f"{work}/checkpoint")
    return spark.read.parquet(result)


def stream_coverage_counts(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stored and missing ids of ``1 .. largest id seen``, kept current."""
    work = _work(spark, work, "stream-coverage")
    rows = read_stream(spark, table_files(root, ACCOUNT_SHARDS), _account_schema(spark, root), max_files)
    result = f"{work}/result"

    def shape(df: DataFrame) -> DataFrame:
        return df.select((F.coalesce("largest", F.lit(0)) - F.col("present")).alias("missing"), "present")

    run(coverage_stream(rows), "complete", overwrite_sink(result, shape), f"{work}/checkpoint")
    return spark.read.parquet(result)


def stream_photos_per_year(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Photo uploads per 365-day year, kept current."""
    work = _work(spark, work, "stream-photos")
    rows = read_stream(spark, table_files(root, ACCOUNT_SHARDS), _account_schema(spark, root), max_files)
    result = f"{work}/result"
    run(photos_per_year_stream(rows), "complete", overwrite_sink(result), f"{work}/checkpoint")
    return spark.read.parquet(result).orderBy("year")


def stream_ingest_responses(spark: SparkSession, root: str, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Decode responses as they arrive; append good users as shards to a folder that shard scans read.

    Every micro-batch writes its good rows to ``shards/data_{n}_{n}_{millis}``
    and its rejects (with reasons) to ``rejected/batch={n}``, ``n`` being the
    batch's number. The stamp counts on from the start of the first run, so a
    replay of a batch replaces what it wrote before. No watermark is used: late
    responses are processed like any other.
    """
    work = _work(spark, work, "stream-ingest")
    schema = read_table(spark, root, API_RESPONSES).schema
    raw = read_stream(spark, table_files(root, API_RESPONSES), schema, max_files)
    started = first_start(spark, work)

    def sink(df: DataFrame, epoch: int) -> None:
        decoded = f"{work}/decoded/batch={epoch}"
        RS.decode(df).write.mode("overwrite").parquet(decoded)
        good, bad = RS.split_decoded(df.sparkSession.read.parquet(decoded))
        shard = f"{work}/shards/{shard_name(epoch, epoch, started + epoch)}"
        RS.clean_users(good).write.mode("overwrite").parquet(shard)
        bad.write.mode("overwrite").parquet(f"{work}/rejected/batch={epoch}")
        fs.delete(spark, decoded)

    run(raw, "append", sink, f"{work}/checkpoint")
    return scan_shards(spark, f"{work}/shards/{SHARD_GLOB}").drop("shard")


def first_start(spark: SparkSession, work: str) -> int:
    """When the job of this work folder first started, in milliseconds."""
    marks = fs.glob(spark, f"{work}/_started_*")
    if marks:
        return int(marks[0].rsplit("_", 1)[1])
    stamp = run_millis()
    fs.touch(spark, f"{work}/_started_{stamp}")
    return stamp
