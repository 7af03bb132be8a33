"""The account reports.

``amount`` is always an exact count of distinct account ids: an id may be
stored several times, and its rows may even land in different groups, in
which case it counts once in each. Catalyst plans every distinct count as a
partial aggregate on ``(group, id)`` followed by a final count, so the first
shuffle is keyed by id and a hot group (one city holding a tenth of all
accounts) spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.classify import DAY
from rollcall.sources.labels import lookup

# The recent-visitor window: 45 days before 2021-05-23 00:00 UTC.
RECENT_ANCHOR = 1_621_728_000
RECENT_DAYS = 45


def _amount(col: str = "id") -> Column:
    return F.count_distinct(F.col(col)).cast("bigint").alias("amount")


def type_distribution(extended: DataFrame, types: DataFrame) -> DataFrame:
    """Accounts per type label; a type with no account has no row."""
    return (
        extended.select("id", "user_type")
        .join(lookup(types), "user_type")
        .groupBy("type")
        .agg(_amount())
    )


def type_by_city(extended: DataFrame, cities: DataFrame, types: DataFrame) -> DataFrame:
    """Accounts per listed city and type label (a fixed list of cities)."""
    listed = lookup(cities.select(F.col("city_id").cast("int").alias("city_id"), "title"))
    return (
        extended.select("id", "user_type", F.col("city.id").alias("city_id"))
        .join(listed, "city_id")
        .join(lookup(types), "user_type")
        .groupBy("title", "type")
        .agg(_amount())
    )


def city_type_matrix(by_city: DataFrame, type_names: list[str]) -> DataFrame:
    """``type_by_city`` as a matrix: one row per city, one column per type label."""
    return by_city.groupBy("title").pivot("type", type_names).agg(F.sum("amount"))


def platform_distribution(extended: DataFrame, platforms: DataFrame) -> DataFrame:
    """Accounts per last-used platform name, largest first; unknown codes drop out."""
    return (
        extended.where(F.col("platform").isNotNull())
        .select("id", "platform")
        .join(lookup(platforms), "platform")
        .groupBy("platform_name")
        .agg(_amount())
        .orderBy(F.desc("amount"), F.asc("platform_name"))
    )


def platform_codes(extended: DataFrame) -> DataFrame:
    """Accounts per raw platform code, NULL as its own group, largest first."""
    return (
        extended.groupBy("platform")
        .agg(_amount())
        .orderBy(F.desc("amount"), F.asc_nulls_last("platform"))
    )


def preview(extended: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` extended rows by ``id, user_type, platform``, NULLs last."""
    return extended.orderBy(
        F.asc_nulls_last("id"), F.asc_nulls_last("user_type"), F.asc_nulls_last("platform")
    ).limit(n)


def top_cities(users: DataFrame, cities: DataFrame, k: int = 10, drop_unknown: bool = False) -> DataFrame:
    """Rank city ids by distinct accounts, keep ``k``, then name the listed ones.

    The NULL city and unlisted ids take places in the ranking and then vanish in
    the join, so fewer than ``k`` rows may come back; ``drop_unknown`` removes
    the NULL city before ranking.
    """
    ranked = users.select("id", F.col("city.id").alias("city_id"))
    if drop_unknown:
        ranked = ranked.where(F.col("city_id").isNotNull())
    top = (
        ranked.groupBy("city_id")
        .agg(F.count_distinct("id").cast("bigint").alias("number_of_users"))
        .orderBy(F.desc("number_of_users"), F.asc_nulls_last("city_id"))
        .limit(k)
    )
    named = cities.select(F.col("city_id").cast("int").alias("city_id"), "title")
    return top.join(named, "city_id").select("title", "number_of_users").orderBy(F.desc("number_of_users"), F.asc("title"))


def privacy_split(users: DataFrame) -> DataFrame:
    """Open against closed profiles where ``deactivated`` is NULL or ``''``."""
    live = F.col("deactivated").isNull() | (F.col("deactivated") == F.lit(""))
    return users.where(live).groupBy("is_closed").agg(_amount())


def namesake_count(users: DataFrame, first: str, last: str) -> DataFrame:
    """Accounts with exactly this first and last name; always one row.

    The names are bound as literal values, never spliced into SQL text.
    """
    return users.where((F.col("first_name") == F.lit(first)) & (F.col("last_name") == F.lit(last))).agg(
        F.count_distinct("id").cast("bigint").alias("Amount")
    )


def _top_names(users: DataFrame, column: str, k: int, exclude: list[str]) -> DataFrame:
    rows = users.where(F.col("deactivated").isNull() & F.col(column).isNotNull())
    for value in exclude:
        rows = rows.where(F.col(column) != F.lit(value))
    return (
        rows.groupBy(column)
        .agg(_amount())
        .orderBy(F.desc("amount"), F.asc(column))
        .limit(k)
    )


def top_last_names(users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest last names among live accounts; ties by name."""
    return _top_names(users, "last_name", k, [])


def top_first_names(users: DataFrame, k: int = 10) -> DataFrame:
    """As ``top_last_names`` for first names, with the ``DELETED`` placeholder excluded."""
    return _top_names(users, "first_name", k, ["DELETED"])


YEAR_SECONDS = 365 * DAY


def photo_year(t: Column) -> Column:
    """The 365-day year bucket of an upload time: ``floor(t / 31536000) + 1970``."""
    return (F.floor(t / F.lit(YEAR_SECONDS)) + F.lit(1970)).cast("bigint")


def photos_per_year(users: DataFrame) -> DataFrame:
    """Photo uploads per 365-day year; every element of every row counts."""
    return (
        users.select(F.explode("photos").alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy(photo_year(F.col("t")).alias("year"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("photos_amount"))
        .orderBy("year")
    )


def accounts_without_photos(users: DataFrame) -> DataFrame:
    """Live accounts (``deactivated`` NULL) whose photo list is NULL or empty."""
    no_photos = F.coalesce(F.size("photos"), F.lit(0)) == 0
    return users.where(F.col("deactivated").isNull() & no_photos).agg(_amount())


def recent_cutoff(anchor: int = RECENT_ANCHOR, days: int = RECENT_DAYS) -> int:
    return int(anchor) - int(days) * DAY


def recent_visitors(users: DataFrame, anchor: int = RECENT_ANCHOR, days: int = RECENT_DAYS) -> DataFrame:
    """Accounts seen at or after ``anchor - days``; deactivated accounts included."""
    cutoff = recent_cutoff(anchor, days)
    return users.where(F.col("last_seen.time") >= F.lit(cutoff)).agg(_amount())


def recent_visitors_by_type(
    users: DataFrame,
    extended: DataFrame,
    types: DataFrame,
    anchor: int = RECENT_ANCHOR,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Recent visitors split by the types of their extended rows.

    An id is recent when any of its stored rows was seen after the cutoff; it
    then counts once for every type among its extended rows. Instead of joining
    the two large tables (many-to-many when ids repeat), both are reduced to
    ``(id, recent?, type)`` rows and grouped by id once.
    """
    cutoff = recent_cutoff(anchor, days)
    seen = users.select(
        "id",
        (F.col("last_seen.time") >= F.lit(cutoff)).alias("recent"),
        F.lit(None).cast("int").alias("user_type"),
    )
    typed = extended.select("id", F.lit(None).cast("boolean").alias("recent"), "user_type")
    return recent_types(seen.unionByName(typed), types)


def recent_types(signals: DataFrame, types: DataFrame) -> DataFrame:
    """Per type label, the ids that are recent and have a row of that type.

    ``signals`` holds ``(id, recent, user_type)`` rows; either flag may be
    NULL. Labels are attached first, so each id carries the set of its labels
    (at most one per label) and a plain count per label is exact. The partial
    aggregate collapses repeated ids before the one shuffle by id.
    """
    labelled = signals.join(lookup(types), "user_type", "left")
    per_id = (
        labelled.groupBy("id")
        .agg(F.max("recent").alias("recent"), F.collect_set("type").alias("labels"))
        .where(F.col("recent"))
    )
    return (
        per_id.select(F.explode("labels").alias("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("amount"))
    )


def recent_visitors_by_type_of_rows(
    users: DataFrame, as_of: int, types: DataFrame, anchor: int = RECENT_ANCHOR, days: int = RECENT_DAYS
) -> DataFrame:
    """``recent_visitors_by_type`` when the extended rows are the stored rows
    classified with ``as_of``: one scan gives both the recent flag and the type.

    Each id's types are gathered as a bit mask (``bit_or`` of ``1 << type``),
    a native aggregate merged before the one shuffle by id; the recent ids
    are then expanded to their codes and labelled.
    """
    from rollcall.functions.classify import mask_codes, type_mask, user_type

    cutoff = recent_cutoff(anchor, days)
    per_id = (
        users.select("id", (F.col("last_seen.time") >= F.lit(cutoff)).alias("recent"), user_type(as_of=as_of).alias("user_type"))
        .groupBy("id")
        .agg(F.max("recent").alias("recent"), F.bit_or(type_mask(F.col("user_type"))).alias("mask"))
        .where(F.col("recent"))
    )
    return (
        per_id.select("id", F.explode(mask_codes(F.col("mask"))).alias("user_type"))
        .join(lookup(types), "user_type")
        .groupBy("type")
        .agg(_amount())
    )


def count_reports(
    users: DataFrame,
    extended: DataFrame,
    types: DataFrame,
    cities: DataFrame,
    platforms: DataFrame,
    anchor: int = RECENT_ANCHOR,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """The four count reports over the extended table in one pass: ``(report, label, type, amount)``.

    Each extended row names the groups it belongs to; an id's groups are
    gathered as a set (at most one entry per group, merged before the one
    shuffle by id), so a plain count per group is a count of distinct ids.
    ``users`` only tells which ids were seen at or after the cutoff.
    """
    none = F.lit(None).cast("string")

    def group(report: str, when: Column, label: Column = none, type_: Column = none) -> Column:
        return F.when(when, F.struct(F.lit(report).alias("report"), label.alias("label"), type_.alias("type")))

    listed = lookup(cities.select(F.col("city_id").cast("int").alias("city_id"), "title"))
    named = (
        extended.select("id", "user_type", "platform", F.col("city.id").alias("city_id"))
        .join(lookup(types), "user_type", "left")
        .join(listed, "city_id", "left")
        .join(lookup(platforms), "platform", "left")
    )
    title, type_, platform = F.col("title"), F.col("type"), F.col("platform_name")
    groups = F.array_compact(
        F.array(
            group("type_distribution", type_.isNotNull(), type_=type_),
            group("type_by_city", type_.isNotNull() & title.isNotNull(), title, type_),
            group("platform_distribution", platform.isNotNull(), platform),
            group("recent_visitors_by_type", type_.isNotNull(), type_=type_),
        )
    )
    seen = users.where(F.col("last_seen.time") >= F.lit(recent_cutoff(anchor, days)))
    signals = named.select("id", groups.alias("groups"), F.lit(False).alias("recent")).unionByName(
        seen.select("id", F.lit(None).alias("groups"), F.lit(True).alias("recent"))
    )
    per_id = signals.groupBy("id").agg(F.collect_set("groups").alias("groups"), F.max("recent").alias("recent"))
    return (
        per_id.select("recent", F.inline(F.array_distinct(F.flatten("groups"))))
        .where(F.col("recent") | (F.col("report") != F.lit("recent_visitors_by_type")))
        .groupBy("report", "label", "type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("amount"))
    )


def type_changes(users: DataFrame, types: DataFrame, as_of: int) -> DataFrame:
    """How account types changed between the earliest and the latest crawl run.

    For every id stored by at least two runs (shards with different stamps):
    its type in the earliest run and in the latest one, counted as
    ``(from_type, to_type, amount)``. When one run stored differing rows of
    an id, the earliest run counts its lowest type and the latest run its
    highest. Both ends come from ``min``/``max`` over ``(stamp, type)``
    structs, which merge partially before the shuffle, so an id stored many
    times never gathers its rows in one task.
    """
    from rollcall.functions.classify import user_type
    from rollcall.operators.audit import shard_stamp

    rows = users.select(
        "id", F.struct(shard_stamp(F.col("shard")).alias("stamp"), user_type(as_of=as_of).alias("t")).alias("run")
    )
    ends = rows.groupBy("id").agg(F.min("run").alias("first"), F.max("run").alias("last"))
    moved = ends.where(F.col("first.stamp") < F.col("last.stamp")).select(
        F.col("first.t").alias("from_code"), F.col("last.t").alias("to_code")
    )
    per_pair = moved.groupBy("from_code", "to_code").agg(F.count(F.lit(1)).cast("bigint").alias("amount"))
    names = lookup(types)
    return (
        per_pair.join(names.select(F.col("user_type").alias("from_code"), F.col("type").alias("from_type")), "from_code")
        .join(names.select(F.col("user_type").alias("to_code"), F.col("type").alias("to_type")), "to_code")
        .groupBy("from_type", "to_type")
        .agg(F.sum("amount").cast("bigint").alias("amount"))
    )


MONTH_SECONDS = 30 * DAY


def last_seen_age(users: DataFrame, as_of: int) -> DataFrame:
    """Accounts per 30-day bucket of time since last seen, as of ``as_of``.

    ``months_since_seen`` is ``(as_of - last_seen.time) div 2592000``, with
    times after ``as_of`` in bucket 0 and never-seen accounts in the NULL
    bucket; ``amount`` counts distinct ids, an id counting in every bucket
    its rows fall in.
    """
    seen = F.col("last_seen.time")
    age = F.when(seen.isNotNull(), F.greatest(F.lit(int(as_of)) - seen, F.lit(0)))
    months = F.floor(age / F.lit(MONTH_SECONDS)).cast("bigint")
    return users.groupBy(months.alias("months_since_seen")).agg(_amount()).orderBy(F.asc_nulls_last("months_since_seen"))
