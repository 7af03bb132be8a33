"""A quality classifier without hand-made labels.

Several rough rules vote good or bad on each document, or abstain. How far each
rule can be trusted follows from how the rules agree: expectation-maximisation
over the counts of all vote patterns estimates their accuracies and gives every
pattern a chance of being good. These soft labels train a hashed linear scorer,
which also judges the documents that the rules leave open.

The votes of all documents are counted; the scorer is fitted on a sample of at
most ``sample_size`` documents chosen by a hash of id and text, so copies of a
text are chosen one by one. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.hashed_linear import BITS, LinearModel, calibrate, fit_ftrl, text_features
from rollcall.llm.quality_rules import measure
from rollcall.llm.tables import read, stored

BAD, GOOD, ABSTAIN = 0, 1, 2
# A rule knows one kind of bad text and misses most others, but it accuses at most this share of the good
# ones. Without the limit a common kind of bad text that only one rule sees would pass for good.
FALSE_ALARMS = 0.005


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def votes(m: Column, text: Column) -> list[Column]:
    """The votes of all rules, from a document's counts and text."""
    words, lines = F.greatest(m.n_words, F.lit(1)), F.greatest(m.n_lines, F.lit(1))
    symbols, repeated = m.n_symbols / words, m.n_repeat_words / words
    length = m.word_chars / words
    stops = (F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))) / words
    return [
        vote(m.n_words >= 50, m.n_words < 20),
        vote(symbols < 0.02, symbols > 0.3),
        vote(length.between(3.5, 9), (length < 2.5) | (length > 12)),
        vote(m.n_dup_lines == 0, (m.n_dup_lines > 2) & (m.n_dup_lines / lines > 0.3)),
        vote(repeated < 0.05, repeated > 0.3),
        vote(stops.between(0.03, 0.25), (m.n_words > 50) & (stops < 0.005)),
    ]


def pattern_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance of being good for every vote pattern.

    ``patterns`` is one row of votes per pattern. Documents no rule accuses
    start as good, which fixes which of the two hidden classes is the good one.
    """
    cast = np.eye(3)[patterns]  # pattern, rule, vote
    good = np.where((patterns == BAD).any(1), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        chances = np.einsum("cp,prv->crv", weight, cast) + 0.01 * weight.sum(1)[:, None, None] + 1e-9
        chances /= chances.sum(2, keepdims=True)
        alarms = np.minimum(chances[GOOD, :, BAD], FALSE_ALARMS)
        chances[GOOD] *= ((1 - alarms) / (1 - chances[GOOD, :, BAD]))[:, None]
        chances[GOOD, :, BAD] = alarms
        prior = weight.sum(1) + 0.5
        logs = np.einsum("prv,crv->cp", cast, np.log(chances)) + np.log(prior / prior.sum())[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return good


def label_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``weak_label``, the chance that the document is good according to the rules."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "text", measure("text").alias("m")).select("doc_id", "text", F.array(*votes(F.col("m"), text)).alias("votes"))
    pattern = F.aggregate("votes", F.lit(0), lambda code, v: code * 3 + v)
    rows = rows.select("doc_id", "text", pattern.alias("pattern"))
    found = {row.pattern: row["count"] for row in rows.groupBy("pattern").count().collect()}  # at most 3 ** 6 rows
    codes = np.array(sorted(found), np.int64)
    patterns = codes[:, None] // 3 ** np.arange(5, -1, -1) % 3
    chances = pattern_labels(patterns, np.array([found[code] for code in codes.tolist()], float)) if found else []
    table = documents.sparkSession.createDataFrame(list(zip(codes.tolist(), map(float, chances))), "pattern int, weak_label double")
    return rows.join(F.broadcast(table), "pattern").drop("pattern")


def words_of(text: str | None) -> str:
    return " ".join((text or "").split())


def training_rows(labelled: DataFrame, total: int, sample_size: int) -> DataFrame:
    """``(place, weak_label, buckets, shares)`` of at most ``sample_size`` of the ``total`` rows."""
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**30)).alias("place")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(words_of(text.as_py())) for text in batch.column("text")]
            buckets, shares = pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("weak_label"), buckets, shares], names=["place", "weak_label", "buckets", "shares"])

    rows = labelled.select(place, "text", "weak_label").where(F.col("place") < int(2**30 * min(1.0, sample_size / total)))
    rows = rows.mapInArrow(featurize, "place long, weak_label double, buckets array<int>, shares array<float>")
    return rows.orderBy("place").limit(sample_size)


def train_scorer(labelled: DataFrame, sample_size: int = 4000) -> LinearModel | None:
    """A scorer of texts from ``(doc_id, text, weak_label)``; None for an empty table."""
    total = labelled.count()
    if not total:
        return None
    table = training_rows(labelled, total, sample_size).toArrow()
    good = table["weak_label"].to_numpy()
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"])]
    targets, held = np.stack([1 - good, good], 1), np.arange(len(rows)) % 5 == 4
    model = fit_ftrl([r for r, h in zip(rows, held) if not h], targets[~held], np.ones(2**BITS))
    return calibrate(model, [r for r, h in zip(rows, held) if h], targets[held])


def score_documents(documents: DataFrame, sample_size: int = 4000) -> DataFrame:
    """``doc_id``, ``weak_label``, ``score`` and ``kept`` for every document.

    ``score`` joins both views as independent evidence: the rules see length
    and layout, the scorer the words themselves. Documents at 0.5 or more are kept.
    """
    labelled = stored(label_documents(documents), "labelled")
    shared = documents.sparkSession.sparkContext.broadcast(train_scorer(labelled, sample_size))

    @F.arrow_udf(T.DoubleType())
    def text_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = shared.value.scorer()
        for texts in batches:
            yield pa.array([float(score(words_of(text.as_py()))[GOOD]) for text in texts], pa.float64())

    def odds(chance: Column) -> Column:
        chance = F.least(F.greatest(chance, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(chance / (1 - chance))

    rows = labelled.select("doc_id", "weak_label", text_score("text").alias("text_score"))
    score = 1 / (1 + F.exp(-(odds(F.col("weak_label")) + odds(F.col("text_score"))) / 2))
    return rows.withColumn("score", score).withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document of the table folder."""
    return score_documents(read(spark, root, "documents"))
