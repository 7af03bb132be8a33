import pytest
from pyspark.sql import functions as F

from rollcall.plans import approx as AP
from rollcall.plans import reports as R
from rollcall.plans import suite


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r["amount"] for r in df.collect()}


@pytest.mark.parametrize(
    "approx_name,exact_name,keys",
    [
        ("approx_type_distribution", "type_distribution", ["type"]),
        ("approx_type_by_city", "type_by_city", ["title", "type"]),
        ("approx_platform_distribution", "platform_distribution", ["platform_name"]),
        ("approx_recent_visitors", "recent_visitors", []),
    ],
)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_estimates_within_five_percent(spark, request, scale, approx_name, exact_name, keys):
    root = request.getfixturevalue(scale)
    got = _by_key(getattr(AP, approx_name)(spark, root), keys)
    want = _by_key(getattr(R, exact_name)(spark, root), keys)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_top_last_names(spark, request, scale):
    root = request.getfixturevalue(scale)
    users = spark.read.parquet(f"{root}/account_shards.parquet").where("deactivated is null and last_name is not null")
    exact = {r.last_name: r.n for r in users.groupBy("last_name").agg(F.count_distinct("id").alias("n")).collect()}
    ranked = sorted(exact.values(), reverse=True)
    t = ranked[9]
    got = {r.last_name: r.amount for r in AP.approx_top_last_names(spark, root).collect()}
    assert len(got) == 10
    for name, a in exact.items():
        if a >= 1.05 * t:
            assert name in got
    for name, amount in got.items():
        assert exact[name] >= 0.95 * t
        assert abs(amount - exact[name]) <= 0.05 * exact[name]


def test_report_suite_runs_all_twelve(spark, sf001):
    rows = suite.account_report_suite(spark, sf001).collect()
    assert len({r.report for r in rows}) == 12
    first = [r for r in rows if r.report == "top_last_names" and r.position == 1]
    assert len(first) == 1
