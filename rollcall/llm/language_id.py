"""Language identification: sparse multinomial regression on TF-IDF character n-grams.

Document frequencies of the n-grams come from all labelled documents. The model
is fitted on a sample of at most ``per_language`` documents of each language,
chosen by a hash of id and text, so its size does not follow the corpus and
copies of a text are chosen one by one; a fifth of the sample sets the
temperature of the probabilities.

Words are runs of letters in lower case. A text that is null or has no letter
is ``und`` with score 0, and so is every text if no document has a label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.hashed_linear import BITS, LinearModel, calibrate, fit_ftrl, text_features
from rollcall.llm.tables import read

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def letters_of(text: str | None) -> str:
    """The words of a text, each between spaces; empty without a letter."""
    words = " ".join(LETTERS.findall((text or "").lower()))
    return f" {words} " if any(map(str.isalpha, words)) else ""  # the pattern also takes signs such as a half for letters


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """``log((1 + documents) / (1 + documents with the n-gram)) + 1`` for every hash bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2**BITS + 1, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                found[text_features(letters_of(text.as_py()))[0]] += 1
                found[-1] += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["bucket", "n"])

    totals = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(2**BITS + 1)
    for row in totals.collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def training_rows(labelled: DataFrame, sizes: dict[str, int], per_language: int) -> DataFrame:
    """``(place, lang, buckets, shares)`` of at most ``per_language`` rows of each language; ``sizes`` has the rows of each."""
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items()])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**30)) / 2**30

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(letters_of(text.as_py())) for text in batch.column("text")]
            buckets, shares = pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("lang"), buckets, shares], names=["place", "lang", "buckets", "shares"])

    rows = labelled.select(place.alias("place"), "text", "lang").where(F.col("place") < share)
    rows = rows.mapInArrow(featurize, "place double, lang string, buckets array<int>, shares array<float>")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")


def train(labelled: DataFrame, per_language: int = 1000) -> tuple[LinearModel | None, list[str]]:
    """A model and its languages from ``(doc_id, text, lang)``. Rows without text or language are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None, []
    weights = inverse_frequencies(labelled)
    table = training_rows(labelled, sizes, per_language).toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    rows = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(table["buckets"], table["shares"])]
    targets = np.eye(len(languages))[[languages.index(lang) for lang in table["lang"].to_pylist()]]
    held = np.arange(len(rows)) % 5 == 4
    model = fit_ftrl([r for r, h in zip(rows, held) if not h], targets[~held], weights)
    return calibrate(model, [r for r, h in zip(rows, held) if h], targets[held]), languages


def predictor(model: LinearModel | None, languages: list[str]):
    """A column function from text to ``(lang, score)``, for whole texts."""
    shared = SparkSession.active().sparkContext.broadcast(model)  # its size is fixed by the number of hash buckets

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = shared.value.scorer() if shared.value else None
        for texts in batches:
            names, scores = [], []
            for text in texts:
                words = letters_of(text.as_py())
                chances = score(words) if score and words else None
                best = int(chances.argmax()) if chances is not None else None
                names.append(UNKNOWN if best is None else languages[best])
                scores.append(0.0 if best is None else float(chances[best]))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return predict


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is never trained on."""
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predict = predictor(*train(documents.where(~held_out)))
    rows = documents.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
