from pyspark.sql import functions as F

from rollcall.operators import reports as R
from rollcall.sources import labels
from rollcall.sources.sinks import consolidate

GEO = "struct<id:int,title:string>"


def test_consolidate_keeps_ids_below_cap_and_repeats(spark, scratch):
    df = spark.createDataFrame([(8,), (9,), (9,), (10,)], "id bigint")
    for c, t in [
        ("city", GEO), ("country", GEO), ("first_name", "string"), ("last_name", "string"),
        ("last_seen", "struct<time:bigint,platform:int>"), ("can_access_closed", "boolean"),
        ("is_closed", "boolean"), ("photos", "array<bigint>"), ("deactivated", "string"),
    ]:
        df = df.withColumn(c, F.lit(None).cast(t))
    path = consolidate(df, f"{scratch}/data_0_0_1", id_cap=10, files=1)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [8, 9, 9]


def test_consolidate_refuses_output_inside_the_shard_glob(spark, scratch):
    import pytest

    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        consolidate(df, f"{scratch}/data_0_0_5", input_glob=f"{scratch}/data_*_*_*")


def test_top_cities_null_city_uses_a_place(spark):
    rows = [(i, None) for i in range(100)]
    listed = [c for c, _ in labels.CITIES]
    n = 100
    for c in listed:
        n += 1
        rows += [(n + k * 1000, c) for k in range(5 + listed.index(c))]
    users = spark.createDataFrame(rows, "id bigint, cid int").select("id", F.struct(F.col("cid").alias("id"), F.lit(None).cast("string").alias("title")).alias("city"))
    users = users.withColumn("city", F.when(F.col("city.id").isNull(), F.lit(None).cast(GEO)).otherwise(F.col("city")))
    cities = labels.default_cities(spark)
    assert len(R.top_cities(users, cities).collect()) == 9
    assert len(R.top_cities(users, cities, drop_unknown=True).collect()) == 10


def test_year_buckets_are_365_days(spark):
    users = spark.createDataFrame([([1671407999, 1671408000],)], "photos array<bigint>")
    assert [(r.year, r.photos_amount) for r in R.photos_per_year(users).collect()] == [(2022, 1), (2023, 1)]


def test_recent_cutoff_is_inclusive(spark):
    rows = [(1, (1617839999, 1)), (2, (1617840000, 1)), (3, None)]
    users = spark.createDataFrame(rows, "id bigint, last_seen struct<time:bigint,platform:int>")
    assert R.recent_visitors(users).first().amount == 1


def test_namesake_binds_quotes(spark):
    users = spark.createDataFrame([(1, "Ann", "O'Neil"), (1, "Ann", "O'Neil"), (2, "Ann", "o'neil")], "id bigint, first_name string, last_name string")
    assert R.namesake_count(users, "Ann", "O'Neil").first().Amount == 1
    assert R.namesake_count(users, "Nobody", "x").first().Amount == 0


def test_privacy_split_counts_empty_deactivation_as_live(spark):
    rows = [(1, True, None), (2, False, ""), (3, None, None), (4, True, "banned")]
    users = spark.createDataFrame(rows, "id bigint, is_closed boolean, deactivated string")
    got = {r.is_closed: r.amount for r in R.privacy_split(users).collect()}
    assert got == {True: 1, False: 1, None: 1}
