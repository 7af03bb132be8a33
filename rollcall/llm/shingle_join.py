"""Joins documents whose word 5-grams overlap by a Jaccard similarity of at least 0.75.

The overlaps of all documents are the product of the document by n-gram
incidence matrix with its transpose. That product is almost empty, so only the
blocks that can hold a link are computed:

1. Documents with equal n-gram sets become one row of the matrix.
2. Rows meet by min-hash bands. Two rows at the least similarity miss each
   other in all bands with a chance of about one in 100 million.
3. Rows that meet are compared by short sketches, and only those that may be
   similar are tied into a group. Pages that share a footer and little else
   meet often, yet form no group.
4. Each group is a block of the product. A group beyond ``block`` rows, or with
   very many n-grams, is cut into parts, and every pair of parts is a block of
   its own, so no task holds more than two parts whatever the group's size.
5. Within a block overlap counts are summed n-gram by n-gram, and a pair is
   dropped when its count stays below the bound its two sizes set.

Words are runs of anything but ASCII white space, with A-Z in lower case.
Fewer than five words count as one n-gram. Documents without words or with a
null text have no n-grams and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.tables import read, stored, utf8_values

WORDS = 5
BANDS, BAND_ROWS = 48, 4
# Low bytes of all min-hashes sketch a set. At the least similarity 144 of 192 agree on average,
# and fewer than 108 with a chance of about one in a billion.
ALIKE = 108
SKETCHES = 4096  # sketches in a part of a band
GRAMS = 2**22  # n-grams in a part of a group
FEW = 16  # n-grams in up to this many rows of a block are counted pair by pair, the others as a dense product
COLUMNS = 512  # n-grams of a dense product at a time

_random = np.random.default_rng(5)
_WEIGHTS = _random.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SCALES = _random.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_ODD = np.uint64(0x9E3779B97F4A7C15)


# Hash values of the 256 byte values, with A-Z as a-z, and which of them separate words.
_BYTES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 ** 64."""
    bases = (_BASE, pow(_BASE, -1, 2**64))
    return tuple(np.cumprod(np.full(2**bits, base, np.uint64)) for base in bases)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word, in order: differences of one running polynomial over the text."""
    codes = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(max(17, len(codes).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[codes] * powers[: len(codes)]))
    words = (sums[ends] - sums[starts]) * inverses[starts]
    return (words ^ (words >> np.uint64(32))) * _ODD


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams."""
    words = word_hashes(text or b"")
    width = min(WORDS, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    count = len(words) - width + 1
    grams = words[:count] * _WEIGHTS[0] + np.uint64(width)
    for i in range(1, width):
        grams += words[i : i + count] * _WEIGHTS[i]
    return np.unique((grams ^ (grams >> np.uint64(31))) * _ODD)


def set_key(grams: np.ndarray) -> int:
    """One number for a whole set; 0 for the empty set."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - 2**63 if len(grams) else 0


def band_keys(grams: np.ndarray) -> tuple[np.ndarray, bytes]:
    """One key per band of min-hashes, and the set's sketch. Sets of similarity s share a given band with chance s ** 4."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_SCALES), 2**32 - 1, np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(lowest, (short[i : i + 256, None] * _SCALES + _SHIFTS).min(0), out=lowest)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ row) * _ODD
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64), lowest.astype(np.uint8).tobytes()


def signed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``key`` of the n-gram set, its ``bands`` and ``sketch``, one row per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [np.zeros(0, np.int64)], []
            for text in utf8_values(batch.column("text")):
                grams = shingle_set(text)
                sizes.append(len(grams))
                keys.append(set_key(grams))
                band, sketch = band_keys(grams) if len(grams) else (bands[0], None)
                bands.append(band)
                sketches.append(sketch)
            offsets = np.append(0, np.cumsum(np.array(sizes, np.int64) > 0) * BANDS).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(bands)))
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), lists]
            columns.append(pa.array(sketches, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_shingles", "key", "bands", "sketch"])

    text = F.col("text").cast("string")
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, key long, bands array<long>, sketch binary")


def clusters(sketches: np.ndarray) -> np.ndarray:
    """For each row, the first row it is connected to over sketches that agree in at least ``ALIKE`` places.

    A row is compared only with rows not yet reached, so a group of near copies takes one comparison per row.
    """
    labels = np.arange(len(sketches))
    left = labels.copy()
    while len(left):
        first, reached = left[0], [sketches[0]]
        left, sketches = left[1:], sketches[1:]
        while reached and len(left):
            alike = np.count_nonzero(sketches == reached.pop(), axis=1) >= ALIKE
            if alike.any():
                labels[left[alike]] = first
                reached.extend(sketches[alike])
                left, sketches = left[~alike], sketches[~alike]
    return labels


def in_parts(rows: DataFrame) -> DataFrame:
    """Each row once for every pair ``(low, high)`` that its ``part`` forms; its group has ``parts`` parts."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")


def similar_groups(classes: DataFrame) -> DataFrame:
    """``(key, component)`` of the n-gram sets that may be similar to another; sets without such a partner are left out.

    ``classes`` has ``key``, ``bands`` and ``sketch``, one row per set.
    """

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, keys, sketches = None, [], []

        def ties() -> pa.RecordBatch:
            found = np.array(keys, np.int64)
            first = found[clusters(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(keys), -1))]
            tied = found != first
            return pa.RecordBatch.from_arrays([pa.array(found[tied]), pa.array(first[tied])], names=["a", "b"])

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("band", "low", "high", "key", "sketch")))
            for *block, key, sketch in rows:
                if block != place:
                    if len(keys) > 1:
                        yield ties()
                    place, keys, sketches = block, [], []
                keys.append(key)
                sketches.append(sketch)
        if len(keys) > 1:
            yield ties()

    bands = classes.select("key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = bands.join(shared, "band").select("band", "key", F.ceil(F.col("n") / SKETCHES).alias("parts"))
    rows = in_parts(met.join(classes.select("key", "sketch"), "key")).select("band", "low", "high", "key", "sketch")
    rows = rows.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return connected_components(rows.mapInArrow(tie, "a long, b long")).withColumnRenamed("node", "key")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every two sets: the block of the matrix product."""
    count = len(sets)
    rows = np.repeat(np.arange(count), [len(s) for s in sets])
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.append(True, np.diff(grams[order]) > 0))
    lengths = np.diff(np.append(starts, len(rows)))
    product = np.zeros(count * count, np.float32)
    for length in range(2, FEW + 1):
        columns = starts[lengths == length]
        for i in range(length) if len(columns) else ():
            for j in range(i + 1, length):
                places, times = np.unique(rows[columns + i] * count + rows[columns + j], return_counts=True)
                product[places] += times
    product = product.reshape(count, count)
    product += product.T
    many = np.flatnonzero(lengths > FEW)
    for first in range(0, len(many), COLUMNS):
        columns = many[first : first + COLUMNS]
        dense = np.zeros((count, len(columns)), np.float32)
        for place, column in enumerate(columns):
            dense[rows[starts[column] : starts[column] + lengths[column]], place] = 1
        product += dense @ dense.T
    return product


def solve_block(sets: list[np.ndarray], parts: np.ndarray, between: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a block: the first row it is connected to, and its number of links.

    A block ``between`` two parts only counts links across them; links within
    a part belong to that part's own block.
    """
    sizes = np.array([len(s) for s in sets])
    linked = 7 * overlaps(sets) >= 3 * (sizes[:, None] + sizes)  # the same as overlap / union >= 0.75
    np.fill_diagonal(linked, False)
    if between:
        linked &= parts[:, None] != parts
    labels = np.arange(len(sets))
    while True:
        lowest = np.minimum(labels, np.where(linked, labels, len(sets)).min(1))
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels, linked.sum(1)
        labels = lowest


def block_links(rows: DataFrame) -> DataFrame:
    """``(a, b, n_links)``: each row key with the first key of its block that it is connected to.

    ``rows`` has ``component``, ``low`` and ``high`` (the two parts of the
    block), ``part``, ``key`` and ``text``.
    """

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = None, {}

        def links() -> pa.RecordBatch:
            keys = np.array(sorted(found), np.int64)
            rows = [found[key] for key in keys.tolist()]
            labels, counts = solve_block([grams for grams, _ in rows], np.array([part for _, part in rows]), block[1] != block[2])
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys[labels]), pa.array(counts.astype(np.int64))], names=["a", "b", "n_links"])

        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high")))
            rest = zip(batch.column("part").to_pylist(), batch.column("key").to_pylist(), utf8_values(batch.column("text")))
            done = []
            for place, (part, key, text) in zip(places, rest):
                if place != block:
                    if len(found) > 1:
                        done.append(links())
                    block, found = place, {}
                grams = shingle_set(text)
                if set_key(grams) == key:  # another text under a repeated id is left out
                    found[key] = grams, part
            yield from done
        if len(found) > 1:
            yield links()

    ordered = rows.repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
    return ordered.mapInArrow(solve, "a long, b long, n_links long")


def join_similar(documents: DataFrame, block: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; ``n_links`` counts the other n-gram sets it links to (copies
    of a set count once). Repeated rows and ids are kept; a null id joins its
    component like any other.
    """
    return join_texts(documents, block).drop("text_hash")


def join_texts(documents: DataFrame, block: int = 1024) -> DataFrame:
    """The rows of ``join_similar`` with ``text_hash``, which tells texts under a repeated id apart."""
    rows = stored(signed(documents), "signed")
    first = F.min("doc_id").alias("first_id")
    same = [F.any_value(c).alias(c) for c in ("n_shingles", "bands", "sketch")]
    classes = stored(rows.where("n_shingles > 0").groupBy("key").agg(first, *same), "classes")
    groups = stored(similar_groups(classes), "groups").join(classes.select("key", "first_id", "n_shingles"), "key")

    size = F.greatest(F.count("*") / block, F.sum("n_shingles") / GRAMS)
    members = groups.join(groups.groupBy("component").agg(F.ceil(size).alias("parts")), "component")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(members, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("component", "parts", "key", "text")
    texts = in_parts(texts).select("component", "low", "high", "part", "key", "text")
    links = stored(block_links(texts), "links")

    labels = connected_components(links.select("a", "b")).withColumnRenamed("node", "key")
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links"))
    named = classes.select("key", "first_id").join(labels, "key", "left").join(counts, "key", "left")
    named = stored(named.select("key", "first_id", F.coalesce("component", "key").alias("component"), "n_links"), "labels")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("key", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    result = rows.drop("bands", "sketch").join(named, "key", "left")
    own = F.coalesce("component_id", "doc_id").alias("component_id")
    return result.select("doc_id", "text_hash", "n_shingles", own, F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one(documents: DataFrame, **options) -> DataFrame:
    """The first document of every component, with the columns it came with.

    Documents without words have no component and all stay, as do rows with a
    null id. Rows that repeat the id of a kept document stay with it, and other
    texts under the id of a dropped one are judged on their own.
    """
    joined = join_texts(documents, **options)
    dropped = joined.where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id"), "text_hash")
    same = (documents["doc_id"] == dropped["dropped_id"]) & (F.xxhash64(documents["text"].cast("string")) == dropped["text_hash"])
    return documents.join(dropped, same, "left_anti")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The similarity component of every document of the table folder."""
    return join_similar(read(spark, root, "documents"))
