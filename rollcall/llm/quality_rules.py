"""Quality rules whose limits follow each language and source.

Fixed cutoffs misjudge text: a code-heavy source carries more symbols than a
news site, German words are longer than English ones. Here every (language,
source) group gets its own limits, read from quantile sketches of its
documents. Sketches merge, so a source too small to judge borrows the sketch
of its language, and a small language that of the whole corpus.

Words are runs of anything but ASCII white space. A null text has no words.
Null languages and sources form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import read, stored, utf8_values

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
MEASURES = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])

# Metric -> (its value, smallest spread between quartiles that counts, low values are bad too).
# The smallest spread keeps a uniform group from rejecting ordinary documents, and
# two repeated lines or one repeated sentence (24 words) say nothing about a text.
METRICS = {
    "word_length": (lambda m: m.word_chars / m.n_words, 0.5, True),
    "symbols_per_word": (lambda m: m.n_symbols / m.n_words, 0.04, False),
    "repeated_lines": (lambda m: F.greatest(m.n_dup_lines - 2, F.lit(0)) / m.n_lines, 0.05, False),
    "repeated_words": (lambda m: F.greatest(m.n_repeat_words - 24, F.lit(0)) / m.n_words, 0.05, False),
}

# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
UNSPACED_LETTERS = 2 * MIN_WORDS

_WEIGHTS = np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight words that occur at least twice in the text."""
    count = len(words)
    if count <= WINDOW:
        return 0
    number = dict(zip(words, range(count)))
    ids = np.fromiter(map(number.__getitem__, words), np.uint64, count)
    starts = count - WINDOW + 1
    runs = np.zeros(starts, np.uint64)
    for i, weight in enumerate(_WEIGHTS):
        runs += ids[i : i + starts] * weight
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(starts, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(count + 1, np.int64)
    edges[:starts] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The six counts of one text, in the order of ``COUNTS``."""
    text = text or b""
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.arrow_udf(MEASURES)
def measure(texts: pa.Array) -> pa.Array:
    counts = np.array([count_text(text) for text in utf8_values(texts)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in counts.T], names=list(COUNTS))


def measured(documents: DataFrame) -> DataFrame:
    """Each row as ``document`` (all its columns, untouched) beside its counts and metrics."""
    rows = documents.select(F.struct("*").alias("document"), measure("text").alias("m"))
    failed = (F.col("m.n_words") < MIN_WORDS) | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))
    metrics = [F.when(F.col("m.n_words") > 0, value(F.col("m"))).alias(name) for name, (value, _, _) in METRICS.items()]
    return rows.select("document", "m", failed.alias("base_failed"), F.struct(*metrics).alias("metrics"))


def group_limits(rows: DataFrame, min_documents: int = 200, reach: float = 4.0, accuracy: int = 400) -> DataFrame:
    """Lowest and highest accepted value of each metric per (language, source).

    A limit lies ``reach`` quartile spreads beyond the quartile. Groups with
    fewer than ``min_documents`` documents use the merged sketch of their
    language, then that of all documents. ``accuracy`` is the sketch size.
    """
    names = list(METRICS)
    sketch = [F.kll_sketch_agg_double(f"metrics.{n}", F.lit(accuracy)).alias(n) for n in names]
    merge = [F.kll_merge_agg_double(n).alias(n) for n in names]
    groups = (
        rows.where(F.col("metrics.word_length").isNotNull())
        .groupBy(F.col("document.lang").alias("lang"), F.col("document.source").alias("source"))
        .agg(F.count("*").alias("n"), *sketch)
    )
    groups = stored(groups, "quality-sketches")

    def level(frame: DataFrame, name: str) -> DataFrame:
        return frame.select(*[c for c in ("key",) if c in frame.columns], F.struct("n", *names).alias(name))

    languages = level(groups.groupBy(F.col("lang").alias("key")).agg(F.sum("n").alias("n"), *merge), "language")
    corpus = level(groups.agg(F.sum("n").alias("n"), *merge), "corpus")
    own = groups.select("lang", "source", F.struct("n", *names).alias("own"))
    levels = own.join(languages, F.col("lang").eqNullSafe(F.col("key"))).join(F.broadcast(corpus), F.lit(True))
    chosen = (
        F.when(F.col("own.n") >= min_documents, F.col("own"))
        .when(F.col("language.n") >= min_documents, F.col("language"))
        .otherwise(F.col("corpus"))
    )
    limits = []
    for name, (_, spread, both) in METRICS.items():
        low, high = (F.kll_sketch_get_quantile_double(f"chosen.{name}", F.lit(q)) for q in (0.25, 0.75))
        gap = F.greatest(high - low, F.lit(spread))
        limits.append((high + reach * gap).alias(f"{name}_max"))
        if both:
            limits.append((low - reach * gap).alias(f"{name}_min"))
    return levels.select("lang", "source", chosen.alias("chosen")).select("lang", "source", *limits)


def judge(documents: DataFrame, **options) -> DataFrame:
    """One row per document: ``document``, its counts ``m``, ``base_failed``, ``broken`` and ``kept``.

    ``broken`` lists the metrics outside the limits of the document's group. A
    document is kept if it passes the base rule (at least 20 words, at most 30
    percent of them in repeated runs) and breaks no limit. Repeated rows and
    ids are judged one by one; an empty table gives an empty result.
    """
    rows = measured(documents)
    limits = group_limits(rows.where(~F.col("base_failed")), **options)
    same = F.col("document.lang").eqNullSafe(F.col("lang")) & F.col("document.source").eqNullSafe(F.col("source"))
    checks = []
    for name, (_, _, both) in METRICS.items():
        value = F.col(f"metrics.{name}")
        outside = value > F.col(f"{name}_max")
        checks.append(F.when(outside | (value < F.col(f"{name}_min")) if both else outside, F.lit(name)))
    judged = rows.join(limits, same, "left").select("document", "m", "base_failed", F.array_compact(F.array(*checks)).alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def keep_good(documents: DataFrame, **options) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Rules on words say nothing about text without spaces between them. When at
    least 40 letters and half of all characters are of such scripts, only
    repeated lines count against a text.
    """
    text = F.col("document.text")
    letters = F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))
    unspaced = (letters >= UNSPACED_LETTERS) & (2 * letters >= F.col("m.word_chars"))
    passes = F.col("kept") | (unspaced & ~F.array_contains("broken", "repeated_lines"))
    return judge(documents, **options).where(passes).select("document.*")


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the table folder."""
    rows = judge(read(spark, root, "documents"))
    counts = [F.col(f"m.{name}").alias(name) for name in COUNTS if name != "n_lines"]
    return rows.select("document.doc_id", *counts, "base_failed", "kept", "broken")
