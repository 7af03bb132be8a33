"""What the stored shards still need: accounts to look at again, lists to close, shards to retire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.classify import deactivation_status
from rollcall.functions.idlines import parse_id_line
from rollcall.operators.audit import shard_stamp
from rollcall.schemas import ACCOUNT_COLUMNS

# Id lists are folders named after the audit that wrote them.
LIST_FILE = r"^non-existing_([0-9]{1,18})/[^/]+\z"
CONSOLIDATED = r"^data_0_0_[0-9]+\z"


def live_ids(shards: DataFrame) -> DataFrame:
    """Ids with at least one row without deactivation in the latest run that stored them."""
    state = F.struct(shard_stamp(F.col("shard")).alias("run"), F.col("deactivated").isNull().alias("live"))
    return shards.groupBy("id").agg(F.max(state).alias("latest")).where("latest.live").select("id")


def lost_accounts(requests: DataFrame, profiles: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(id, status)`` of requested ids that are deleted (3), banned (4) or unknown to the service (NULL).

    ``rejected`` holds the requests without a usable answer. Their ids are left
    out: nothing is known of them.
    """
    answered = requests.join(rejected.select("request_no").distinct(), "request_no", "left_anti")
    asked = answered.select(F.explode("ids").alias("id")).distinct()
    found = profiles.select("id", F.lit(True).alias("found"), deactivation_status().alias("status")).distinct()
    joined = asked.join(found, "id", "left")
    return joined.where(F.col("found").isNull() | F.col("status").isNotNull()).select("id", "status")


def listed_ids(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Id-list lines as distinct ``(list_run, id)``, and the lines that belong to no list or hold no id.

    ``source_file`` is relative to the folder of the lists: ``non-existing_{millis}/{part}``.
    """
    run = F.regexp_extract("source_file", LIST_FILE, 1).try_cast("bigint")
    parsed = lines.select("source_file", "line_no", "line", run.alias("list_run"), parse_id_line("line").alias("id"))
    counts = F.col("list_run").isNotNull() & F.col("id").isNotNull()
    return parsed.where(counts).select("list_run", "id").distinct(), parsed.where(~counts).select("source_file", "line_no", "line")


def first_runs(listed: DataFrame, shards: DataFrame) -> DataFrame:
    """Each ``(list_run, id)`` with ``first_run``, the earliest run that stored the id, or NULL."""
    stored = shards.groupBy("id").agg(F.min(shard_stamp(F.col("shard"))).alias("first_run"))
    return listed.join(stored, "id", "left").select("list_run", "id", "first_run")


def list_results(found: DataFrame) -> DataFrame:
    """Per list, how many ids were stored by then (``known``), later (``recovered``) or never (``missing``)."""

    def count(condition: Column, name: str) -> Column:
        return F.count_if(condition).cast("bigint").alias(name)

    return found.groupBy("list_run").agg(
        F.count("*").alias("ids"),
        count(F.col("first_run") <= F.col("list_run"), "known"),
        count(F.col("first_run") > F.col("list_run"), "recovered"),
        count(F.col("first_run").isNull(), "missing"),
    )


def copied_shards(shards: DataFrame) -> DataFrame:
    """Per shard that is no consolidated copy: its rows, those the copies do not hold, and whether it can retire.

    A record is held when the copies have it at least as often as all other
    shards together. Equal rows of a shard are counted before they move, so a
    record that is stored very often costs one row per shard.
    """
    counted = shards.groupBy("shard", *ACCOUNT_COLUMNS).agg(F.count("*").alias("n"))
    is_copy = F.col("shard").rlike(CONSOLIDATED)
    record = Window.partitionBy(*ACCOUNT_COLUMNS)
    spare = F.sum(F.when(is_copy, F.col("n")).otherwise(-F.col("n"))).over(record)
    judged = counted.select("shard", "n", is_copy.alias("copy"), spare.alias("spare")).where("not copy")
    uncovered = F.sum(F.when(F.col("spare") < 0, F.col("n")).otherwise(0))
    totals = judged.groupBy("shard").agg(F.sum("n").alias("rows"), uncovered.alias("uncovered"))
    return totals.withColumn("retired", F.col("uncovered") == 0)
