import os

from pyspark.sql import functions as F

from rollcall.plans import audit as A
from rollcall.plans import reports as R
from rollcall.streaming import jobs as J
from tests.oracle import spark_rows


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_stream_reports_match_batch(spark, sf001, scratch):
    _same(J.stream_type_distribution(spark, sf001, work=f"{scratch}/t"), R.type_distribution(spark, sf001))
    _same(J.stream_coverage_counts(spark, sf001, work=f"{scratch}/c"), A.coverage_counts(spark, sf001))
    _same(J.stream_photos_per_year(spark, sf001, work=f"{scratch}/p"), R.photos_per_year(spark, sf001))


def test_stream_ingest_matches_batch(spark, sf001, scratch):
    from rollcall.operators import responses as RS

    got = J.stream_ingest_responses(spark, sf001, work=f"{scratch}/i")
    good, _ = RS.split_responses(spark.read.parquet(f"{sf001}/api_responses.parquet"))
    _same(got, RS.clean_users(good))


def _split_table(spark, src, dest, name, parts):
    rows = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_part", F.abs(F.hash("id")) % parts)
    os.makedirs(dest, exist_ok=True)
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{dest}/part{p}")


def test_restart_resumes_without_double_counting(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    _split_table(spark, sf001, staged, "account_shards", 2)
    for name in ["type_labels", "city_labels", "platform_labels"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/root/{name}.parquet")
    table = f"{scratch}/root/account_shards.parquet"
    first = spark.read.parquet(f"{staged}/part0")
    first.write.mode("append").parquet(table)
    work = f"{scratch}/work"
    J.stream_type_distribution(spark, f"{scratch}/root", work=work)
    spark.read.parquet(f"{staged}/part1").write.mode("append").parquet(table)
    got = J.stream_type_distribution(spark, f"{scratch}/root", work=work)
    _same(got, R.type_distribution(spark, sf001))


def test_photo_counts_resume_without_double_counting(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    _split_table(spark, sf001, staged, "account_shards", 3)
    table = f"{scratch}/root/account_shards.parquet"
    work = f"{scratch}/work"
    for p in range(3):
        spark.read.parquet(f"{staged}/part{p}").write.mode("append").parquet(table)
        got = J.stream_photos_per_year(spark, f"{scratch}/root", work=work)
    _same(got, R.photos_per_year(spark, sf001))


def test_small_micro_batches_give_the_same_counts(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    _split_table(spark, sf001, staged, "account_shards", 4)
    table = f"{scratch}/root/account_shards.parquet"
    for p in range(4):
        spark.read.parquet(f"{staged}/part{p}").write.mode("append").parquet(table)
    got = J.stream_coverage_counts(spark, f"{scratch}/root", work=f"{scratch}/w", max_files=1)
    _same(got, A.coverage_counts(spark, sf001))


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    from rollcall.operators import responses as RS

    raw = spark.read.parquet(f"{sf001}/api_responses.parquet").withColumn("_part", F.col("request_no") % 2)
    table = f"{scratch}/root/api_responses.parquet"
    work = f"{scratch}/work"
    for p in range(2):
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(table)
        got = J.stream_ingest_responses(spark, f"{scratch}/root", work=work)
    good, _ = RS.split_responses(spark.read.parquet(f"{sf001}/api_responses.parquet"))
    _same(got, RS.clean_users(good))
    rejected = spark.read.parquet(f"{work}/rejected")
    assert rejected.count() == RS.reject_responses(spark.read.parquet(f"{sf001}/api_responses.parquet")).count()


def test_stream_reads_no_sibling_of_a_similar_name(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/account_shards.parquet")
    rows.write.parquet(f"{scratch}/tables/account_shards.parquet")
    rows.write.parquet(f"{scratch}/tables/account_shards.parquet.old")
    _same(J.stream_photos_per_year(spark, f"{scratch}/tables", work=f"{scratch}/p"), R.photos_per_year(spark, f"{scratch}/tables"))
