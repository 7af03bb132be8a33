import pytest

from rollcall.plans import reports as P
from rollcall.plans import sql as S
from tests.oracle import assert_same

CASES = [
    ("type_distribution", S.TYPE_DISTRIBUTION, False),
    ("type_by_city", S.TYPE_BY_CITY, False),
    ("platform_distribution", S.PLATFORM_DISTRIBUTION, True),
    ("platform_codes", S.PLATFORM_CODES, True),
    ("top_cities", S.TOP_CITIES, True),
    ("privacy_split", S.PRIVACY_SPLIT, False),
    ("namesake_count", S.NAMESAKE_COUNT, False),
    ("top_last_names", S.TOP_LAST_NAMES, True),
    ("top_first_names", S.TOP_FIRST_NAMES, True),
    ("photos_per_year", S.PHOTOS_PER_YEAR, True),
    ("accounts_without_photos", S.ACCOUNTS_WITHOUT_PHOTOS, False),
    ("recent_visitors", S.RECENT_VISITORS, False),
    ("recent_visitors_by_type", S.RECENT_VISITORS_BY_TYPE, False),
    ("type_changes", S.TYPE_CHANGES, False),
    ("last_seen_age", S.LAST_SEEN_AGE, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, name, sql, ordered):
    root = request.getfixturevalue(scale)
    assert_same(getattr(P, name)(spark, root), root, sql, ordered=ordered)


def test_city_type_matrix_sums_to_type_by_city(spark, sf001):
    matrix = P.city_type_matrix(spark, sf001).collect()
    by_city = {(r["title"], r["type"]): r["amount"] for r in P.type_by_city(spark, sf001).collect()}
    for row in matrix:
        for t, v in row.asDict().items():
            if t != "title" and v is not None:
                assert by_city[(row["title"], t)] == v


def test_recent_by_type_two_tables_agrees_with_one_scan(spark, odd):
    from rollcall.operators import reports as R
    from rollcall.operators.extend import extend_accounts
    from rollcall.sources import labels

    users = spark.read.parquet(f"{odd}/account_shards.parquet")
    types = labels.types(spark, odd)
    two = R.recent_visitors_by_type(users, extend_accounts(users, 1_702_598_400), types)
    one = R.recent_visitors_by_type_of_rows(users, 1_702_598_400, types)
    assert sorted(two.collect()) == sorted(one.collect())


def test_lookup_broadcasts_small_label_tables(spark, sf001):
    from rollcall.sources import labels

    plan = labels.lookup(labels.types(spark, sf001))._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan.lower()
