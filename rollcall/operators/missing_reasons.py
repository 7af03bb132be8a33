"""Why ids of the crawl range are missing from the stored shards.

Both sides are kept as runs of ids: the gaps of the crawl, and what each raw
response says about the ids it was asked for. Runs are cut at the borders of
small blocks and meet by block, so ids are written out one by one only where
they are missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.audit import expand_ranges
from rollcall.operators.responses import decode

# In the order in which they count when responses disagree.
REASONS = ["unstored", "unregistered", "failed", "unrequested"]
UNSTORED, UNREGISTERED, FAILED, UNREQUESTED = range(4)
BLOCK_IDS = 1024


def id_runs(ids: Column) -> Column:
    """The maximal runs ``(first_id, last_id)`` of consecutive ids in an array, ascending."""
    known = F.array_sort(F.array_distinct(F.array_compact(ids)))

    def edge(step: int):
        # The neighbour's place counts from 1; there is none before the first and after the last id.
        def alone(x: Column, i: Column) -> Column:
            place = i + F.lit(1 + step)
            neighbour = F.when(place > 0, F.try_element_at(known, F.greatest(place, F.lit(1)).cast("int")))
            return F.coalesce(neighbour != x + F.lit(step), F.lit(True))

        return alone

    firsts, lasts = F.filter(known, edge(-1)), F.filter(known, edge(1))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first_id"), b.alias("last_id")))


def _cut(runs: DataFrame) -> DataFrame:
    """The same runs cut at block borders, with their ``block``."""
    first, last = F.col("first_id"), F.col("last_id")
    block = F.col("block")
    blocks = F.sequence(F.floor(first / BLOCK_IDS), F.floor(last / BLOCK_IDS))
    others = [c for c in runs.columns if c not in ("first_id", "last_id")]
    return runs.select("*", F.explode(blocks).alias("block")).select(
        *others,
        "block",
        F.greatest(first, block * BLOCK_IDS).alias("first_id"),
        F.least(last, block * BLOCK_IDS + F.lit(BLOCK_IDS - 1)).alias("last_id"),
    )


def answered_runs(responses: DataFrame) -> DataFrame:
    """Runs of ids with what a raw response tells of them: ``(first_id, last_id, reason)``, repeats removed."""
    good = F.col("reason").isNull()
    asked = F.struct(F.when(good, F.lit(UNREGISTERED)).otherwise(F.lit(FAILED)).alias("reason"), id_runs(F.col("user_ids")).alias("runs"))
    returned = F.struct(
        F.lit(UNSTORED).alias("reason"), F.when(good, id_runs(F.col("envelope.response.users.id"))).alias("runs")
    )
    return decode(responses).select(F.inline(F.array(asked, returned))).select("reason", F.inline("runs")).distinct()


def explain_missing(gaps: DataFrame, responses: DataFrame) -> DataFrame:
    """One row ``(id, reason)`` per id of ``gaps`` (runs ``first_id .. last_id``).

    ``unstored``: a good response held the account, yet no shard has it.
    ``unregistered``: a good response was asked for it and had no such account.
    ``failed``: only rejected responses were asked for it. ``unrequested``: none was.
    ``gaps`` is read twice and should be a stored table.
    """
    missing, told = _cut(gaps.select("first_id", "last_id")), _cut(answered_runs(responses))
    m, t = missing.alias("m"), told.alias("t")
    overlap = (F.col("m.block") == F.col("t.block")) & (F.col("m.first_id") <= F.col("t.last_id")) & (F.col("t.first_id") <= F.col("m.last_id"))
    met = m.join(t, overlap).select(
        F.greatest("m.first_id", "t.first_id").alias("first_id"), F.least("m.last_id", "t.last_id").alias("last_id"), "reason"
    )
    ids = F.explode(F.sequence("first_id", "last_id")).alias("id")
    explained = met.distinct().select(ids, "reason").groupBy("id").agg(F.min("reason").alias("reason"))
    names = F.array(*[F.lit(r) for r in REASONS])
    return (
        expand_ranges(gaps)
        .join(explained, "id", "left")
        .select("id", F.element_at(names, F.coalesce("reason", F.lit(UNREQUESTED)) + 1).alias("reason"))
    )
