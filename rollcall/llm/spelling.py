"""Spelling variants: words that differ by one letter, found through an index of variable-length grams.

Grams are pieces of words with marks at both ends (``^word$``). The gram
dictionary holds those that are common; a gram that is rare needs no longer
form and is left out. Each place of a word has two grams, one that ends before it
and one that starts there. They grow while they are in the dictionary, so common
letters give long grams and rare ones short grams.

An edit at one place spares every gram left and right of it. Two words that
differ by one letter therefore have the same two grams around that place, equally
far from the ends. Merging the word lists of both grams is one join, and the
words that meet there are compared letter by letter. Few words meet by chance: a
gram of the pair is rare or longer than all in the dictionary, or else the two
hold the whole rest of the word, and then all words that meet are neighbours.

Null and empty texts have no words. Repeated rows count again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import read, stored

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LONGEST_GRAM = 6  # letters of the longest gram in the dictionary
GRAMS_AT_ONCE = 2**20
# A gram is common if it stands in more than RARE words, or in more than one of RARE_SHARE words where that
# is more. So the dictionary has at most RARE_SHARE * LONGEST_GRAM grams for each letter of an average word.
RARE, RARE_SHARE = 64, 4096


def text_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters, with A to Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` for words of at least ``shortest`` letters that occur ``least`` times or more."""
    long_enough = words.where(F.char_length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def common_grams(words: DataFrame) -> frozenset[str]:
    """The gram dictionary; its size is bounded, see ``RARE_SHARE``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["gram", "n"])

        for batch in batches:
            for word in batch.column("word").to_pylist():
                word = f"^{word}$"
                found.update([word[i : i + size] for size in range(1, LONGEST_GRAM + 1) for i in range(len(word) - size + 1)])
                if len(found) > GRAMS_AT_ONCE:
                    yield counted()
                    found.clear()
        yield counted()

    rare = max(RARE, words.count() // RARE_SHARE)
    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return frozenset(grams.where(F.col("n") > rare).select("gram").toArrow()["gram"].to_pylist())


def place_grams(word: str, common: frozenset[str]) -> tuple[list[str], list[str]]:
    """For each place of a word, from 0 to its length, the gram that ends before it and the one that starts there."""
    marked = f"^{word}$"
    ending, starting = [], []
    for place in range(1, len(marked)):
        start = place - 1
        while start > 0 and marked[start:place] in common:
            start -= 1
        ending.append(marked[start:place])
        end = place + 1
        while end < len(marked) and marked[place:end] in common:
            end += 1
        starting.append(marked[place:end])
    return ending, starting


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n``: each pair of words that are one letter apart, both ways round."""
    words = stored(words.select("word", "n"), "words")
    common = words.sparkSession.sparkContext.broadcast(common_grams(words))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for word, n in zip(*(column.to_pylist() for column in batch.slice(part, 1000).columns)):
                    ending, starting = place_grams(word, common.value)
                    size = len(word)
                    rows += [(f"{ending[i]} {starting[i + 1]}", i, size - 1, True, word, n) for i in range(size)]
                    rows += [(f"{ending[i]} {starting[i]}", i, size, False, word, n) for i in range(size + 1)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["grams", "place", "rest", "edited", "word", "n"])

    split_words = words.mapInArrow(split, "grams string, place long, rest long, edited boolean, word string, n long")
    # ``edited`` rows leave out the letter at ``place``; ``rest`` is the number of letters that stay.
    split_words = stored(split_words.select(F.xxhash64("grams", "place", "rest").alias("key"), F.col("place").cast("int"), "edited", "word", "n"), "grams")
    one = split_words.where("edited")
    other = split_words.select("key", F.col("place").alias("p"), F.col("edited").alias("e"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = one.join(other, "key").where((F.col("place") == F.col("p")) & one_letter_apart())
    pairs = pairs.select("word", "n", "near", "near_n", "e")
    back = pairs.where("not e").select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.drop("e").union(back)


def one_letter_apart() -> Column:
    """Whether ``word`` and ``near`` are alike up to ``place``, differ there, and are alike after it.

    Only one place of a pair fulfils this, so no pair is found twice.
    """
    after = F.col("place") + 1
    same_start = F.left("word", "place") == F.left("near", "place")
    differ = F.substring("word", after, F.lit(1)) != F.substring("near", after, F.lit(1))
    rest = F.substring("near", F.when(F.col("e"), after + 1).otherwise(after), F.char_length("near"))
    return same_start & differ & (F.substring("word", after + 1, F.char_length("word")) == rest)


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The form of each word of ``words`` (``word``, ``n``): its commonest near word, if that is ``times`` as common.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``root`` is what the forms lead to; counts at
    least double on the way there, so it is reached in a few rounds, each of which goes twice as far as the one before.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rows = words.join(near, "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    taken = -F.col("best.less") >= times * F.col("n")
    rows = rows.select("word", "n", "n_near", F.when(taken, F.col("best.form")).alias("form"), F.when(taken, -F.col("best.less")).alias("form_n"))
    rows = stored(rows, "forms")

    links = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    rows = rows.join(links.drop("moved"), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
