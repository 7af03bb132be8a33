import pytest
from pyspark.sql import functions as F

from rollcall.operators import audit as A
from rollcall.operators import requests as Q
from rollcall.plans import audit as P
from rollcall.plans import sql as S
from tests.oracle import assert_same

CASES = [
    ("coverage_counts", S.COVERAGE_COUNTS, False),
    ("coverage_by_batch", S.COVERAGE_BY_BATCH, False),
    ("missing_id_ranges", S.MISSING_ID_RANGES, False),
    ("backfill_requests", S.BACKFILL_REQUESTS, False),
    ("id_range", S.ID_RANGE, False),
    ("shard_inventory", S.SHARD_INVENTORY, False),
    ("duplicate_account_ids", S.DUPLICATE_ACCOUNT_IDS, False),
    ("conflicting_account_types", S.CONFLICTING_ACCOUNT_TYPES, False),
    ("classify_accounts", S.CLASSIFY_ACCOUNTS, False),
    ("deactivation_status", S.DEACTIVATION_STATUS, False),
    ("photo_burst", S.PHOTO_BURST, False),
    ("inactive_flag", S.INACTIVE_FLAG, False),
    ("last_platform", S.LAST_PLATFORM, False),
    ("label_tables", S.LABEL_TABLES, False),
    ("stale_rows_by_shard", S.STALE_ROWS_BY_SHARD, False),
    ("superseded_ids_by_shard", S.SUPERSEDED_IDS_BY_SHARD, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, scale, name, sql, ordered):
    root = request.getfixturevalue(scale)
    assert_same(getattr(P, name)(spark, root), root, sql, ordered=ordered)


def test_find_missing_ids_writes_ascending_list(spark, sf001, scratch):
    got = P.find_missing_ids(spark, sf001, out_root=scratch)
    assert_same(got, sf001, S.MISSING_IDS, ordered=True)


def test_gaps_on_hand_rows(spark):
    users = spark.createDataFrame([(3,), (5,), (5,), (8,), (12,)], "id bigint")
    ranges = A.missing_id_ranges(users, 5, 10).orderBy("first_id").collect()
    assert [(r.first_id, r.last_id, r.length) for r in ranges] == [(6, 7, 2), (9, 10, 2)]
    counts = A.coverage_counts(users, 5, 10).first()
    assert (counts.missing, counts.present) == (4, 2)


def test_gaps_when_nothing_is_stored(spark):
    users = spark.createDataFrame([(100,)], "id bigint")
    ranges = A.missing_id_ranges(users, 1, 10).collect()
    assert [(r.first_id, r.last_id) for r in ranges] == [(1, 10)]


def test_gaps_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(A, "MIN_BUCKET_WIDTH", 4)
    monkeypatch.setattr(A, "MAX_BUCKETS", 1000)
    stored = [1, 2, 7, 8, 9, 10, 11, 30, 31]
    users = spark.createDataFrame([(i,) for i in stored], "id bigint")
    got = sorted(r.id for r in A.missing_ids(users, 1, 33).collect())
    assert got == [i for i in range(1, 34) if i not in stored]


def test_group_requests_and_batches(spark):
    reqs = Q.group_requests(spark, 1, 1001)
    rows = reqs.orderBy("request_no").collect()
    assert len(rows) == 42 and rows[-1].ids == list(range(985, 1002))
    assert [i for r in rows for i in r.ids] == list(range(1, 1002))
    batches = Q.plan_batches(reqs, 240).orderBy("batch_no").collect()
    assert len(batches) == 5 and (batches[-1].lo, batches[-1].hi, batches[-1].n_requests) == (961, 1001, 2)
    slots = Q.assign_slots(reqs, 4, batch_size=24 * 42).groupBy("slot").count().orderBy("slot").collect()
    assert [r["count"] for r in slots] == [10, 11, 10, 11]
    with pytest.raises(ValueError):
        Q.plan_batches(reqs, 23)


def test_group_id_list_keeps_repeats_in_order(spark):
    ids = [5, 3, 3, 3, 9, 1] + list(range(100, 160)) + [3] * 30
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = Q.group_id_list(df).orderBy("request_no").collect()
    flat = [i for r in rows for i in r.ids]
    assert flat == sorted(ids)
    assert all(len(r.ids) == 24 for r in rows[:-1])
    assert [r.request_no for r in rows] == list(range(len(rows)))


def test_request_urls(spark):
    url = Q.request_urls(Q.group_requests(spark, 1, 3)).first().url
    assert url == "https://api.example.test/method/execute.getUsersData?v=5.199&user_ids=1,2,3&fields=last_seen,city,country"


def test_positions_use_many_buckets(spark, monkeypatch):
    from rollcall.operators import positions

    monkeypatch.setattr(positions, "ROWS_PER_BUCKET", 7)
    df = spark.range(0, 100).select((F.col("id") * 3).alias("k"), (F.col("id") % 4 + 1).alias("w"))
    got = {r.k: r.pos for r in positions.with_offsets(df, "k", "w").collect()}
    running, want = 0, {}
    for i in range(100):
        want[i * 3] = running
        running += i % 4 + 1
    assert got == want


def test_one_pass_coverage_agrees_with_range_form(spark, odd):
    users = spark.read.parquet(f"{odd}/account_shards.parquet")
    hi = A.largest_id(users)
    assert A.coverage_of_stored_range(users).collect() == A.coverage_counts(users, 1, hi).collect()


def test_hot_id_and_long_runs_split_into_requests(spark, monkeypatch):
    monkeypatch.setattr(Q, "REQUEST_CHUNK", 3)
    ids = [7] * 500 + [1, 2, 3] + [9] * 30
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    rows = Q.group_id_list(df).orderBy("request_no").collect()
    assert [i for r in rows for i in r.ids] == sorted(ids)
    assert [r.request_no for r in rows] == list(range(len(rows)))
    ranges = spark.createDataFrame([(10, 200)], "first_id bigint, length bigint")
    got = Q.group_missing_ranges(ranges).orderBy("request_no").collect()
    assert [i for r in got for i in r.ids] == list(range(10, 210))


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.lists(st.integers(-5, 80), max_size=60),
    start=st.integers(1, 10),
    span=st.integers(0, 60),
    width=st.integers(1, 9),
)
def test_gaps_partition_the_range(spark, stored, start, span, width):
    finish = start + span
    old = (A.MIN_BUCKET_WIDTH, A.MAX_BUCKETS)
    A.MIN_BUCKET_WIDTH, A.MAX_BUCKETS = width, 10_000
    try:
        users = spark.createDataFrame([(i,) for i in stored] or [(10**9,)], "id bigint")
        runs = sorted((r.first_id, r.last_id, r.length) for r in A.missing_id_ranges(users, start, finish).collect())
        counts = A.coverage_counts(users, start, finish).first()
    finally:
        A.MIN_BUCKET_WIDTH, A.MAX_BUCKETS = old
    want = [i for i in range(start, finish + 1) if i not in set(stored)]
    got = [i for f, l, n in runs for i in range(f, l + 1)]
    assert got == want
    assert all(n == l - f + 1 for f, l, n in runs)
    assert all(b[0] > a[1] + 1 for a, b in zip(runs, runs[1:]))
    assert counts.missing == len(want) and counts.missing + counts.present == finish - start + 1
