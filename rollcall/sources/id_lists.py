"""Id lists: text files with one decimal id per line.

Lists of missing ids are written by the completeness audit and read back by
the backfill. Reading keeps every line's file and 1-based line number, and
quarantines lines that do not hold one integer instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.idlines import invalid_reason, parse_id_line
from rollcall.session import shared_dir


def read_id_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(source_file, line_no, line)`` for every line of the text files at ``path``.

    Line numbers are counted per file without moving a file into one task: a
    file is read in splits, each row's place inside its split comes from the
    task's row order, and each split is shifted by the line count of the
    splits before it in the same file.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    shared_dir(spark)
    raw = raw.checkpoint(eager=True)
    splits = raw.groupBy("source_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("source_file", "_split", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return raw.join(splits, ["source_file", "_split"]).select(
        "source_file", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("line_no"), "line"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """The same lines with ``line_no`` running on from file to file, in the order of the file names.

    Part files of a sorted list are named in order, so this numbers the whole
    list. Only one row per file is sorted in a single task.
    """
    files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("source_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return lines.join(files, "source_file").select("source_file", (F.col("line_no") + F.col("_before")).alias("line_no"), "line")


def parse_id_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split id-list lines into ``(source_file, line_no, id)`` and quarantined lines.

    A valid line, trimmed of spaces, tabs, CR and LF, is an optional sign and 1
    to 18 digits. Repeated ids, ids <= 0 and ids of unknown accounts are kept:
    deciding what to fetch is the backfill's job.
    """
    parsed = lines.select("source_file", "line_no", "line", parse_id_line("line").alias("id"))
    valid = parsed.where(F.col("id").isNotNull()).select("source_file", "line_no", "id")
    bad = parsed.where(F.col("id").isNull()).select("source_file", "line_no", "line", invalid_reason("line").alias("reason"))
    return valid, bad


def write_id_list(ids: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ids ascending, one plain decimal per line, as text files under ``path``.

    The sort is a range-partitioned sort, so part files are in id order;
    ``single_file`` merges the sorted partitions into one file in order.
    """
    out = ids.select(F.col("id").cast("bigint").alias("id")).orderBy("id")
    if single_file:
        out = out.coalesce(1)
    out.select(F.col("id").cast("string").alias("value")).write.text(path)
    return path
