import pytest
from pyspark.sql import functions as F

from rollcall.operators.audit import shard_stamp
from rollcall.plans import reports as R
from rollcall.plans import sql as S
from rollcall.plans import storage as P
from rollcall.sources.sinks import write_table
from tests.oracle import assert_same

CASES = [
    ("scan_typed", S.SCAN_TYPED),
    ("write_table", S.WRITE_TABLE),
    ("write_id_list", S.WRITE_ID_LIST),
    ("consolidate_shards", S.CONSOLIDATE_SHARDS),
    ("extend_accounts", S.EXTEND_ACCOUNTS),
    ("register_views", S.REGISTER_VIEWS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_storage_round_trips(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert_same(getattr(P, name)(spark, root), root, sql)


def test_null_and_empty_photos_survive_a_round_trip(spark, scratch):
    rows = [(1, None), (2, []), (3, [5, 5, 1])]
    df = spark.createDataFrame(rows, "id bigint, photos array<bigint>")
    back = {r.id: r.photos for r in spark.read.parquet(write_table(df, f"{scratch}/p", 1)).collect()}
    assert back == {1: None, 2: [], 3: [5, 5, 1]}


def test_views_answer_sql(spark, sf001):
    P.register_views(spark, sf001)
    n = spark.sql("SELECT count(*) AS n FROM users_extended WHERE user_type = 3").first().n
    want = spark.read.parquet(f"{sf001}/account_shards.parquet").where("deactivated = 'deleted'").count()
    assert n == want


def test_latest_rows_take_the_newest_run(spark, odd, scratch):
    got = P.latest_account_rows(spark, odd, out_root=scratch)
    shards = spark.read.parquet(f"{odd}/account_shards.parquet")
    newest = shards.groupBy("id").agg(F.max(shard_stamp(F.col("shard"))).alias("want"))
    checked = got.withColumn("stamp", shard_stamp(F.col("shard"))).join(newest, "id", "full")
    assert checked.where(F.col("stamp").isNull() | F.col("want").isNull() | (F.col("stamp") != F.col("want"))).count() == 0
    assert got.count() == got.select("id").distinct().count()
    cols = [c for c in shards.columns]
    assert got.select(*cols).exceptAll(shards.select(*cols)).count() == 0


def test_preview_is_the_first_ten_extended_rows(spark, sf001):
    rows = R.preview_accounts(spark, sf001).collect()
    assert len(rows) == 10
    keys = [(r.id, r.user_type, r.platform if r.platform is not None else 1 << 40) for r in rows]
    assert keys == sorted(keys)
    smallest = spark.read.parquet(f"{sf001}/account_shards.parquet").agg(F.min("id")).first()[0]
    assert rows[0].id == smallest


def test_snapshot_of_a_single_run(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/account_shards.parquet").withColumn("shard", F.lit("data_1_9_1700000000000"))
    rows.write.parquet(f"{scratch}/tables/account_shards.parquet")
    got = P.latest_account_rows(spark, f"{scratch}/tables", f"{scratch}/out")
    assert got.count() == rows.select("id").distinct().count()


def test_accounts_never_seen_have_their_own_age_group(spark):
    from rollcall.operators.reports import last_seen_age

    rows = spark.createDataFrame([(1, None), (2, (100, 1)), (3, None)], "id bigint, last_seen struct<time:bigint,platform:int>")
    assert [tuple(r) for r in last_seen_age(rows, 200).collect()] == [(0, 1), (None, 2)]
