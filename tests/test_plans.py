"""Plan checks: labels broadcast, no Python in the reports, filters pushed down."""
from rollcall.plans import audit as A
from rollcall.plans import reports as P


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_broadcast_labels_and_stay_in_the_jvm(spark, sf001):
    for job in [P.type_distribution, P.type_by_city, P.platform_distribution, P.recent_visitors_by_type]:
        plan = _plan(job(spark, sf001))
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan, job.__name__
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(P.recent_visitors(spark, sf001))
    assert "PushedFilters: [IsNotNull(last_seen.time), GreaterThanOrEqual(last_seen.time,1617840000)]" in plan
    assert "ReadSchema: struct<id:bigint,last_seen:struct<time:bigint>>" in plan


def test_classifier_reads_only_what_it_needs(spark, sf001):
    plan = _plan(P.type_distribution(spark, sf001))
    assert "ReadSchema: struct<id:bigint,last_seen:struct<time:bigint>,photos:array<bigint>,deactivated:string>" in plan


def test_distinct_counts_shuffle_by_group_and_id_first(spark, sf001):
    import re

    plan = _plan(P.type_by_city(spark, sf001))
    assert re.search(r"hashpartitioning\(title#\d+, type#\d+, id#\d+L", plan)


def test_gap_search_moves_no_large_table_to_one_partition(spark, sf001):
    plan = _plan(A.missing_id_ranges(spark, sf001))
    for part in plan.split("Exchange SinglePartition")[1:]:
        head = part.split("Exchange", 1)[0]
        assert "FileScan" not in head
