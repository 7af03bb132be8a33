"""One id holding a third of all rows: results stay exact."""

from collections import defaultdict

from pyspark.sql import functions as F

from rollcall.operators import audit as A
from rollcall.operators import reports as R
from rollcall.operators.extend import extend_accounts
from rollcall.operators.snapshot import latest_rows
from rollcall.sources import labels

AS_OF = 1_702_598_400
GEO = "struct<id:int,title:string>"


def _table(spark):
    # Stored rows made up for the test: id 7 is a third of them, in many versions.
    rows = []
    for i in range(3000):
        rows.append((7, i % 3 == 0 and "deleted" or None, f"data_1_10_{1000 + i % 5}", (AS_OF - (i % 400) * 86400, i % 9)))
    for i in range(6000):
        rows.append((100 + i % 2000, None if i % 7 else "banned", f"data_1_3000_{2000 + i % 3}", (AS_OF - (i % 300) * 86400, 1)))
    df = spark.createDataFrame(rows, "id bigint, deactivated string, shard string, last_seen struct<time:bigint,platform:int>")
    for c, t in [("city", GEO), ("country", GEO), ("first_name", "string"), ("last_name", "string"),
                 ("can_access_closed", "boolean"), ("is_closed", "boolean"), ("photos", "array<bigint>")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    return df.repartition(6), rows


def _type(d, seen_time):
    if d == "deleted":
        return 3
    if d is not None:
        return 4
    return 1 if seen_time < AS_OF - 180 * 86400 else 0


def test_hot_id_reports_and_audits_are_exact(spark):
    df, rows = _table(spark)
    types = labels.default_types(spark)
    per_type = defaultdict(set)
    per_id_types = defaultdict(set)
    for i, d, shard, seen in rows:
        t = _type(d, seen[0])
        per_type[t].add(i)
        per_id_types[i].add(t)
    names = dict(labels.TYPES)
    got = {r.type: r.amount for r in R.type_distribution(extend_accounts(df, AS_OF), types).collect()}
    assert got == {names[t]: len(ids) for t, ids in per_type.items()}
    conflicts = {r.id: r.types for r in A.conflicting_account_types(df, AS_OF).collect()}
    assert conflicts == {i: sorted(ts) for i, ts in per_id_types.items() if len(ts) > 1}
    dups = {r.id: (r.rows, r.shards) for r in A.duplicate_account_ids(df).collect()}
    assert dups[7] == (3000, 5)
    latest = {r.id: r.shard for r in latest_rows(df).collect()}
    assert latest[7] == "data_1_10_1004" and len(latest) == 2001
