"""Finds benchmark items inside documents, copied as they are or lightly edited.

Every window that could match is compared, but only those are built: a match
shares word 5-grams with its item, and a shared 5-gram fixes where a window as
long as the item would start. Each such window gets a 64-bit SimHash. Items and
windows meet through a multi-index: fingerprints within ``RADIUS`` bits agree,
up to ``RADIUS // 4`` bits, in one of four 16-bit blocks, so no pair within the
radius is missed. The similarity of the 5-grams themselves, weighted by how
often each occurs, decides.

Items of fewer than five words are one n-gram each and found word for word.

Words are separated by ASCII white space and compared in lower case. Texts
without words match nothing. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import read, stored

WORDS = 5
RADIUS = 19
# Largest number of item 5-grams sent to every task (about 100 MB); beyond it the join shuffles.
BROADCAST_GRAMS = 2_000_000


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` and its lambdas refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    words = F.split(F.lower(text), r"[ \t\n\x0B\f\r]+")
    return F.filter(words, lambda w: w != "")


def grams_of(words: Column, width: int = WORDS) -> Column:
    """Hashes of the word n-grams of an array of words, in order; empty for fewer than ``width`` words."""

    def grams(words: Column) -> Column:
        hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)]))
        return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))

    return bound(words, grams)


def simhash(grams: Column) -> Column:
    """Bit ``b`` is set if more than half of the hashes, repeats counted, have it set."""

    def bit(grams: Column, b: Column) -> Column:
        ones = F.aggregate(grams, F.lit(0), lambda n, g: n + F.getbit(g, b).cast("int"))
        return F.when(2 * ones > F.size(grams), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    bits = bound(grams, lambda g: F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: bit(g, b)))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda all_bits, b: all_bits.bitwiseOR(b))


def blocks(fingerprint: Column) -> Column:
    """The four 16-bit blocks as ``(no, value)``."""
    return F.array(*[F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fingerprint, 16 * i).bitwiseAND(0xFFFF).alias("value")) for i in range(4)])


def similarity(left: Column, right: Column) -> Column:
    """Shared over total weight of two lists of 5-grams; the weight of a 5-gram is its number of occurrences."""

    def times(grams: Column, gram: Column) -> Column:
        return F.size(F.filter(grams, lambda g: g == gram))

    shared = F.aggregate(
        F.array_intersect(left, right), F.lit(0), lambda n, g: n + F.least(times(left, g), times(right, g))
    )
    return bound(shared, lambda s: s / (F.size(left) + F.size(right) - s))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    items = items.select("item_id", F.size("words").alias("n_words"), grams_of(F.col("words")).alias("item_grams"))
    return stored(items.where("size(item_grams) > 0").withColumn("item_hash", simhash(F.col("item_grams"))), "items")


def candidate_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(id, hashed, windows)``: for each id and hash of a text, the item-sized windows that share a 5-gram with an item in its place.

    Each window carries the items it shares one with, so that it is compared with no others.
    """
    grams = items.select("item_id", "n_words", F.posexplode("item_grams").alias("item_at", "gram")).distinct()
    if grams.count() <= BROADCAST_GRAMS:
        grams = F.broadcast(grams)
    places = documents.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hashed"), F.posexplode(grams_of(words_of(F.col("text")))).alias("at", "gram"))
    start = F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start")
    windows = places.join(grams, "gram").groupBy("id", "hashed", start, "n_words").agg(F.collect_set("item_id").alias("item_ids"))
    return windows.groupBy("id", "hashed").agg(F.collect_list(F.struct("start", "n_words", "item_ids")).alias("windows"))


def short_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """The rows of ``matches`` for items of fewer than five words; None if there are none."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    items = stored(items.where(F.col("n_words").between(1, WORDS - 1)), "short-items")
    found = None
    for width, count in sorted(map(tuple, items.groupBy("n_words").count().collect())):  # at most four rows
        grams = items.where(F.col("n_words") == width).select("item_id", "n_words", F.get(grams_of(F.col("words"), width), F.lit(0)).alias("gram"))
        if count <= BROADCAST_GRAMS:
            grams = F.broadcast(grams)
        places = documents.select("doc_id", "text_hash", F.posexplode(grams_of(words_of(F.col("text")), width)).alias("start", "gram"))
        rows = places.join(grams, "gram").groupBy("doc_id", "text_hash", "item_id", "n_words").agg(F.min("start").alias("start"))
        rows = rows.select("doc_id", "text_hash", "item_id", "start", "n_words", F.lit(0).alias("distance"), F.lit(1.0).alias("similarity"))
        found = found.union(rows) if found else rows
    return found


def matches(documents: DataFrame, benchmark: DataFrame, least: float) -> DataFrame:
    """``(doc_id, text_hash, item_id, start, n_words, distance, similarity)`` for every window that holds an item."""
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    items = benchmark_items(benchmark)
    found = candidate_windows(documents, items)
    texts = documents.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hashed")))
    windows = texts.select("doc_id", "text_hash", words_of(F.col("text")).alias("words"), F.explode("windows").alias("w"))
    part = F.slice("words", F.col("w.start") + 1, F.col("w.n_words"))
    windows = windows.select("doc_id", "text_hash", "w.start", "w.n_words", "w.item_ids", grams_of(part).alias("grams")).where("size(grams) > 0")
    windows = stored(windows.withColumn("hash", simhash(F.col("grams"))), "windows")

    near = documents.sparkSession.range(2**16).where(F.bit_count("id") <= RADIUS // 4).select(F.col("id").alias("flips"))
    index = items.select("item_id", F.explode(blocks(F.col("item_hash"))).alias("b")).join(F.broadcast(near))
    index = index.select("item_id", F.col("b.no").alias("no"), F.col("b.value").bitwiseXOR(F.col("flips")).alias("value"))
    keys = windows.select("hash", F.explode("item_ids").alias("item_id")).distinct()
    keys = keys.select("hash", "item_id", F.explode(blocks(F.col("hash"))).alias("b"))
    keys = keys.select("hash", "item_id", F.col("b.no").alias("no"), F.col("b.value").alias("value"))
    met = keys.join(index, ["item_id", "no", "value"]).select("hash", "item_id").distinct()

    pairs = windows.drop("n_words").withColumn("item_id", F.explode("item_ids")).drop("item_ids")
    pairs = pairs.join(met, ["hash", "item_id"]).join(items, "item_id")
    distance = F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash")))
    pairs = pairs.withColumn("distance", distance).where(F.col("distance") <= RADIUS)
    pairs = pairs.withColumn("similarity", similarity(F.col("grams"), F.col("item_grams"))).where(F.col("similarity") >= least)
    pairs = pairs.select("doc_id", "text_hash", "item_id", "start", "n_words", "distance", "similarity")
    short = short_matches(documents, benchmark)
    return pairs.union(short) if short else pairs


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """``(doc_id, item_id, start_word, n_words, distance, similarity)`` for every item found in a document.

    One row per document and item, at the window where they are most alike,
    the first of equals. Rows that repeat an id count as one document.
    """
    pairs = matches(documents, benchmark, least)
    best = F.max_by(F.struct("start", "n_words", "distance", "similarity"), F.struct("similarity", -F.col("start"))).alias("best")
    leaks = pairs.groupBy("doc_id", "item_id").agg(best)
    return leaks.select("doc_id", "item_id", F.col("best.start").alias("start_word"), "best.n_words", "best.distance", "best.similarity")


def drop_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """The documents that hold no benchmark item, with the columns they came with.

    Texts under one id, or under none, are judged one by one.
    """
    leaked = matches(documents, benchmark, least).select(F.col("doc_id").alias("leaked_id"), "text_hash").distinct()
    same = documents["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(documents["text"]) == leaked["text_hash"])
    return documents.join(leaked, same, "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents of the table folder."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))
