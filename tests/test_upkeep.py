"""Repair up to the extended table, rechecks, results of id lists and shards that can retire."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import upkeep as U
from rollcall.plans import sql as S
from rollcall.plans import upkeep as P
from rollcall.schemas import USERS_DDL
from rollcall.sources.shards import retire, scan_in_use
from tests.oracle import assert_same

CASES = [
    (P.repair_and_extend, S.REPAIR_AND_EXTEND),
    (P.recheck_live_accounts, S.RECHECK_LIVE_ACCOUNTS),
    (P.backfill_results, S.BACKFILL_RESULTS),
    (P.retire_shards, S.RETIRE_SHARDS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_ids_of_rejected_requests_are_not_called_lost(spark):
    requests = spark.createDataFrame([(0, [1, 2, 3, 3]), (1, [4])], "request_no bigint, ids array<bigint>")
    profiles = spark.createDataFrame([(1, None), (2, "")], "id bigint, deactivated string")
    rejected = spark.createDataFrame([(1,)], "request_no bigint")
    assert sorted(map(tuple, U.lost_accounts(requests, profiles, rejected).collect())) == [(2, 4), (3, None)]


def test_backfill_results_count_each_id_once(spark):
    # Made-up lists: a repeated id, another file name, a line without an id.
    lines = [("non-existing_50/a", "1"), ("non-existing_50/b", " 1\r"), ("non-existing_50/b", "2"), ("non-existing_50/b", "3")]
    odd = [("ids_50/a", "4"), ("non-existing_50/a", "x"), ("non-existing_/a", "5"), ("non-existing_50/a/b", "6")]
    frame = spark.createDataFrame([(f, i, line) for i, (f, line) in enumerate(lines + odd)], "source_file string, line_no bigint, line string")
    shards = spark.createDataFrame([(1, "data_1_9_50"), (1, "data_1_9_60"), (2, "data_0_0_51")], "id bigint, shard string")
    listed, bad = U.listed_ids(frame)
    assert [tuple(r) for r in U.list_results(U.first_runs(listed, shards)).collect()] == [(50, 3, 1, 1, 1)]
    assert sorted(r.line for r in bad.collect()) == ["4", "5", "6", "x"]


def account_rows(spark, rows):
    frame = spark.createDataFrame([(i, photos, shard) for i, photos, shard in rows], "id bigint, photos array<bigint>, shard string")
    empty = spark.createDataFrame([], USERS_DDL + ", shard string")
    return empty.unionByName(frame, allowMissingColumns=True)


def test_retired_shards_are_left_out_while_their_copy_is_there(spark, scratch):
    rows = account_rows(spark, [
        (1, None, "data_1_5_10"), (2, [], "data_1_5_10"), (3, None, "data_1_5_20"), (3, None, "data_1_5_20"), (4, [], "data_1_5_30"),
        (1, None, "data_0_0_40"), (2, [], "data_0_0_40"), (3, None, "data_0_0_40"), (4, None, "data_0_0_40"),
    ])
    verdicts = U.copied_shards(rows)
    found = {r.shard: (r.rows, r.uncovered, r.retired) for r in verdicts.collect()}
    assert found == {"data_1_5_10": (2, 0, True), "data_1_5_20": (2, 2, False), "data_1_5_30": (1, 1, False)}
    for name in [*found, "data_0_0_40"]:
        rows.where(F.col("shard") == name).drop("shard").write.parquet(f"{scratch}/{name}")
    assert scan_in_use(spark, scratch).count() == 9
    retire(spark, scratch, verdicts, 50)
    left = scan_in_use(spark, scratch)
    assert {r.shard for r in left.collect()} == {"data_1_5_20", "data_1_5_30", "data_0_0_40"}
    retire(spark, scratch, verdicts.withColumn("retired", F.lit(False)), 60)
    assert scan_in_use(spark, scratch).count() == 9


def test_shards_come_back_when_their_copy_is_gone(spark, tmp_path):
    rows = account_rows(spark, [(1, None, "data_1_5_10"), (1, None, "data_0_0_40")])
    first = str(tmp_path / "with_copy")
    for name in ("data_1_5_10", "data_0_0_40"):
        rows.where(F.col("shard") == name).drop("shard").write.parquet(f"{first}/{name}")
    retire(spark, first, U.copied_shards(rows), 50)
    assert [r.shard for r in scan_in_use(spark, first).collect()] == ["data_0_0_40"]
    (tmp_path / "with_copy" / "data_0_0_40").rename(tmp_path / "elsewhere")
    assert [r.shard for r in scan_in_use(spark, first).collect()] == ["data_1_5_10"]
