"""Reports from stored tables, the history of the accounts and the reasons for missing ids."""

import json

import pytest
from pyspark.sql import functions as F

from rollcall.operators import history as H
from rollcall.operators import id_bitmaps as B
from rollcall.operators.missing_reasons import explain_missing, id_runs
from rollcall.plans import SNAPSHOT_AS_OF, audit, reports, storage, stored_reports
from rollcall.plans import sql as S
from rollcall.schemas import ACCOUNT_COLUMNS, USERS_DDL
from rollcall.sources import labels
from rollcall.sources.tables import account_shards
from tests.oracle import assert_same, duck, spark_rows
from tests.response_model import clean_rows, envelope

CASES = [
    (stored_reports.extended_table_reports, S.EXTENDED_TABLE_REPORTS),
    (stored_reports.reports_by_shard, S.REPORTS_BY_SHARD),
    (audit.conflicting_type_summary, S.CONFLICTING_TYPE_SUMMARY),
    (storage.account_versions, S.ACCOUNT_VERSIONS),
    (reports.type_history, S.TYPE_HISTORY),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), root, sql)


def test_extended_table_is_reused(spark, odd, scratch):
    path = f"{scratch}/extended"
    first = sorted(stored_reports.extended_table_reports(spark, odd, path).collect(), key=str)
    # With another clock every type would change, if the rows were classified again.
    again = stored_reports.extended_table_reports(spark, odd, path, as_of=0)
    assert sorted(again.collect(), key=str) == first


def test_a_new_shard_updates_the_counts_alone(spark, odd, scratch):
    rows, cities = account_shards(spark, odd), labels.cities(spark, odd)
    names = sorted(r.shard for r in rows.select("shard").distinct().collect())
    older = rows.where(F.col("shard") != names[-1])
    B.add_shards(older, scratch, cities, SNAPSHOT_AS_OF)
    before = B.counted_runs(spark, scratch)
    stored_reports.reports_by_shard(spark, odd, scratch)
    after = B.counted_runs(spark, scratch)
    assert len(before) == 1 and len(after) == 2
    added = spark.read.parquet(after[1]).select("shard").distinct().collect()
    assert [r.shard for r in added] == [names[-1]]
    assert_same(stored_reports.reports_by_shard(spark, odd, scratch), odd, S.REPORTS_BY_SHARD)
    assert len(B.counted_runs(spark, scratch)) == 2


def test_reports_of_no_rows(spark, odd, scratch):
    none, tables = account_shards(spark, odd).limit(0), (labels.types(spark), labels.cities(spark), labels.platforms(spark))
    assert B.count_reports(B.add_shards(none, scratch, tables[1], 0), *tables).count() == 0
    assert H.merge_runs(none, f"{scratch}/history").count() == 0


def test_merging_runs_one_by_one_gives_the_whole_history(spark, odd, scratch):
    rows = account_shards(spark, odd)
    for shard in sorted(r.shard for r in rows.select("shard").distinct().collect()):
        H.merge_runs(rows.where(F.col("shard") == shard), scratch, width=100_000)
    assert_same(H.read_history(spark, scratch), odd, S.ACCOUNT_VERSIONS)


def _account(id, name, shard):
    return (id, None, None, name, None, None, None, None, None, None, shard)


def test_a_merge_rewrites_only_the_blocks_it_touches(spark, scratch):
    ddl = f"{USERS_DDL}, shard string"
    H.merge_runs(spark.createDataFrame([_account(1, "Ada", "data_1_99_10"), _account(50, "Bo", "data_1_99_10")], ddl), scratch, width=10)
    got = H.merge_runs(spark.createDataFrame([_account(1, "Ann", "data_1_9_20")], ddl), scratch, width=10)
    rows = sorted((r.id, r.first_name, r.first_run, r.last_run, r.current) for r in got.collect())
    assert rows == [(1, "Ada", 10, 10, False), (1, "Ann", 20, 20, True), (50, "Bo", 10, 10, True)]
    files = [f.split("merge_")[1] for f in got.inputFiles()]
    assert len({f.split("/")[0] for f in files}) == 2


def test_id_runs(spark):
    lists = [[], [5], [3, 1, 2, 2, None, 7, 8], [-1, 0, 1], None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "n int, ids array<bigint>")
    got = [r.runs and [tuple(x) for x in r.runs] for r in df.select("n", id_runs(F.col("ids")).alias("runs")).orderBy("n").collect()]
    assert got == [[], [(5, 5)], [(1, 3), (7, 8)], [(-1, 1)], None]


def _reasons(root):
    """Why each id of the crawl range is missing, response by response."""
    con = duck(root)
    stored = {r[0] for r in con.execute("SELECT DISTINCT id FROM account_shards").fetchall()}
    rank = {}
    for status, body, ids in con.execute("SELECT status, body, user_ids FROM api_responses").fetchall():
        good = envelope(status, body)
        for i in ids:
            rank[i] = min(rank.get(i, 3), 1 if good else 2)
        for u in good["response"]["users"] if good else []:
            rank[u["id"]] = 0
    names = ["unstored", "unregistered", "failed", "unrequested"]
    return {i: names[rank.get(i, 3)] for i in range(1, max(stored) + 1) if i not in stored}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_missing_ids_are_explained(spark, request, scale, scratch):
    root = request.getfixturevalue(scale)
    got = audit.explain_missing_ids(spark, root, scratch).collect()
    want = _reasons(root)
    assert len(got) == len(want) and {r.id: r.reason for r in got} == want
    listed = [int(r.value) for r in spark.read.text(f"{scratch}/non-existing_*").collect()]
    assert sorted(listed) == sorted(i for i, reason in want.items() if reason in ("failed", "unrequested"))


def test_reasons_on_hand_rows(spark, monkeypatch, scratch):
    from rollcall.operators import missing_reasons as M

    monkeypatch.setattr(M, "BLOCK_IDS", 4)
    held = json.dumps({"response": {"users": [{"id": 12}], "photos_dates": []}})
    rows = [(1, [10, 11, 12], 200, held), (1, [10, 11, 12], 200, held), (2, [11, 14, 15, 16], 500, None), (3, [30], 200, "{")]
    responses = spark.createDataFrame(rows, "request_no bigint, user_ids array<bigint>, status int, body string")
    gaps = spark.createDataFrame([(11, 17), (30, 30)], "first_id bigint, last_id bigint")
    got = {r.id: r.reason for r in explain_missing(gaps, responses).collect()}
    assert got == {
        11: "unregistered", 12: "unstored", 13: "unrequested", 14: "failed", 15: "failed", 16: "failed", 17: "unrequested", 30: "failed",
    }


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_new_responses_reach_the_report(spark, request, scale, scratch):
    root = request.getfixturevalue(scale)
    got = stored_reports.report_new_responses(spark, root, scratch)
    added = []
    for status, body in duck(root).execute("SELECT status, body FROM api_responses").fetchall():
        good = envelope(status, body)
        added += clean_rows(good) if good else []
    rows = account_shards(spark, root).select(*ACCOUNT_COLUMNS).unionByName(spark.createDataFrame(added, USERS_DDL))
    tables = f"{scratch}/tables"
    rows.write.parquet(f"{tables}/account_shards.parquet")
    con = duck(root)
    con.execute(f"CREATE OR REPLACE VIEW account_shards AS SELECT * FROM read_parquet('{tables}/account_shards.parquet/*.parquet')")
    assert sorted(spark_rows(got)) == sorted(con.execute(S.TYPE_DISTRIBUTION).fetchall())
    assert spark.read.parquet(f"{scratch}/rejected_*").where("reason is null").count() == 0
