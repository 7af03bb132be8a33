"""Fixity audit of WARC archives kept in several copies.

Every record is hashed. Above the records lies a tree of hashes per archive: a
node covers a fixed range of byte offsets and hashes its children in order, up
to one root for the whole archive. Two copies are compared from the roots down,
and only below nodes that differ, so an intact archive costs one comparison and
a damaged record is found along a single path.

Ranges, not counts, bound the nodes: however large an archive is, a node has a
limited number of children.

A lost or resized record moves all records behind it. Where ranges differ,
records are therefore matched by hash first, and those that only moved are intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import stored

RANGE_BITS = 16  # the lowest ranges cover 64 KiB
FAN_BITS = 4  # every node above joins 16 ranges
LEVELS = 2 + (40 - RANGE_BITS) // FAN_BITS  # records, then ranges, up to archives of 1 TiB


def archive_pages(pages: DataFrame, pages_per_archive: int = 5000) -> DataFrame:
    """Pages ``(page_id, url, html)`` as WARC response records with their place in an archive.

    Returns ``archive``, ``offset``, ``page_id`` and ``record``. Archives hold
    runs of page ids; null addresses and pages count as empty.
    """
    url, html = F.coalesce("url", F.lit("")), F.coalesce("html", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    archive = F.coalesce(F.floor(F.col("page_id") / pages_per_archive), F.lit(-1)).alias("archive")
    records = pages.select(archive, "page_id", F.concat(head, html, F.lit("\r\n\r\n")).alias("record"))
    return laid_out(records, "page_id", "record").select("archive", "offset", "page_id", "record")


def laid_out(records: DataFrame, *order: str) -> DataFrame:
    """``records`` with the ``offset`` each has when its archive is written in this order."""
    size = F.octet_length("record").cast("long")
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(size).over(before), F.lit(0)))


def joined_hash(children: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.sort_array(children), lambda c: F.concat_ws(":", c.place, c.hash)), ","), 256)


def hash_tree(records: DataFrame) -> DataFrame:
    """``(level, archive, place, hash, record_id)`` for all nodes; level 0 holds the records, by offset.

    Rows that repeat a record at the same offset count once; different records
    at one offset are hashed together. A null record has a hash of its own, and
    a null offset counts as -1. Records with a null archive share one.
    """
    place = F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("place")
    head = F.substring_index("record", "\r\n\r\n", 1)
    record_id = F.nullif(F.regexp_extract(head, r"WARC-Record-ID: *(<[^>]*>)", 1), F.lit("")).alias("record_id")
    leaves = records.select("archive", place, F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash"), record_id).distinct()
    hashes = F.array_join(F.sort_array(F.collect_list("hash")), ",")  # without the place, so that a moved record keeps its hash
    nodes = leaves.groupBy("archive", "place").agg(hashes.alias("hash"), F.min("record_id").alias("record_id"))
    levels = [stored(nodes, "fixity")]
    for level in range(1, LEVELS):
        above = F.shiftright("place", RANGE_BITS if level == 1 else FAN_BITS).alias("above")
        nodes = levels[-1].select("archive", above, F.struct("place", "hash").alias("child"))
        nodes = nodes.groupBy("archive", F.col("above").alias("place")).agg(joined_hash(F.collect_list("child")).alias("hash"))
        levels.append(stored(nodes, "fixity"))
    levels[1:] = [nodes.withColumn("record_id", F.lit(None).cast("string")) for nodes in levels[1:]]
    tree = [nodes.select(F.lit(level).alias("level"), "archive", "place", "hash", "record_id") for level, nodes in enumerate(levels)]
    whole = tree[0]
    for nodes in tree[1:]:
        whole = whole.union(nodes)
    return whole


def find_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``(archive, offset, damage)`` for every record that differs between two trees of ``hash_tree``.

    ``damage`` is ``changed``, ``missing`` (in the original only) or ``extra``.
    A changed record has the id or the offset of the original one. Offsets are
    those in the original, for extra records those in the replica.
    """
    # In a struct a null equals a null, so joins keep records without an archive.
    original, replica = (tree.withColumn("archive", F.struct("archive")) for tree in (original, replica))
    suspects = None
    for level in reversed(range(LEVELS)):
        sides = []
        for tree, name in ((original, "ours"), (replica, "theirs")):
            nodes = tree.where(F.col("level") == level).select("archive", "place", F.col("hash").alias(name), F.col("record_id").alias(f"{name}_id"))
            if suspects is not None:
                above = F.shiftright("place", RANGE_BITS if level == 0 else FAN_BITS)
                nodes = nodes.withColumn("above", above).join(suspects, ["archive", "above"], "left_semi").drop("above")
            sides.append(nodes)
        differ = sides[0].join(sides[1], ["archive", "place"], "full").where(~F.col("ours").eqNullSafe(F.col("theirs")))
        if level:
            suspects = stored(differ.select("archive", F.col("place").alias("above")), "suspects")
    differ = stored(differ, "suspects")
    ours, theirs = (differ.where(F.col(name).isNotNull()).select("archive", "place", F.col(name).alias("hash"), F.col(f"{name}_id").alias("record_id")) for name in ("ours", "theirs"))
    ours, theirs = unmatched(ours, theirs, "hash")
    left, extra = unmatched(ours, theirs, "record_id")
    changed = ours.join(left, ["archive", "place"], "left_anti").select("archive", F.col("place").alias("offset"), F.lit("changed").alias("damage"))
    sides = left.select("archive", "place", F.lit(1).alias("ours")).join(extra.select("archive", "place", F.lit(1).alias("theirs")), ["archive", "place"], "full")
    damage = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    found = changed.union(sides.select("archive", F.col("place").alias("offset"), damage.alias("damage")))
    return found.select("archive.archive", "offset", "damage")


def unmatched(ours: DataFrame, theirs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The records of each side without a partner of equal ``name``; repeats pair up in order, nulls never."""
    turn = F.row_number().over(Window.partitionBy("archive", name).orderBy("place"))
    ours, theirs = ours.withColumn("turn", turn), theirs.withColumn("turn", turn)
    keys = ["archive", name, "turn"]
    return tuple(stored(a.join(b.select(*keys), keys, "left_anti").drop("turn"), "unmatched") for a, b in ((ours, theirs), (theirs, ours)))
