"""Prepares the documents of a table folder for training, stage by stage.

Every stage works on all that its predecessor kept and is written before the
next one starts, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import decontamination, piece_dropout, quality_rules, secret_scan, shingle_join
from rollcall.llm.tables import read
from rollcall.session import scratch_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that break the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of copies and near copies."""
    return shingle_join.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold an item of the folder's benchmark."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and takes credentials out of their texts."""
    return secret_scan.redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns the texts into piece ids."""
    return piece_dropout.encode_documents(docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("copies", drop_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one made."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
