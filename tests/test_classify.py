from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollcall.functions import classify as C
from rollcall.operators.extend import extend_accounts

AS_OF = 1_702_598_400
CUTOFF = AS_OF - 180 * 86_400
BASE = 1_600_000_000

# (deactivated, photo offsets from BASE, last_seen offset from the inactivity cutoff, expected type)
CASES = [
    ("deleted", [0, 1, 2, 3], -1, 3),
    ("banned", None, None, 4),
    ("", None, 0, 4),
    (None, [0, 0, 0], 0, 0),
    (None, [0, 3600, 3600, 3600], 0, 2),
    (None, [0, 3601, 3601, 3601], 0, 0),
    (None, [9000, 2, 1, 0], 0, 2),
    (None, [0, 1, 2, 3, 4, 5, 6, 9000, 9001, 9002], 0, 0),
    (None, [0, 1, 2, 3, 4, 5, 6, 7, 9000, 9001], 0, 2),
    (None, [0, 1, 2, 3], -1, 2),
    (None, [], 0, 0),
    (None, [], -1, 1),
    (None, None, None, 0),
]


def _rows(cases):
    out = []
    for i, (d, photos, seen, _) in enumerate(cases):
        out.append(
            (
                i,
                d,
                None if photos is None else [BASE + p for p in photos],
                None if seen is None else (CUTOFF + seen, 4),
            )
        )
    return out


SCHEMA = "id bigint, deactivated string, photos array<bigint>, last_seen struct<time:bigint,platform:int>"


def test_classifier_cases(spark):
    df = spark.createDataFrame(_rows(CASES), SCHEMA)
    got = {r.id: r.t for r in df.select("id", C.user_type(as_of=AS_OF).alias("t")).collect()}
    assert got == {i: c[3] for i, c in enumerate(CASES)}


def test_deactivation_status_is_case_sensitive(spark):
    df = spark.createDataFrame([("deleted",), ("Deleted",), ("",), (None,), ("deleted ",)], "d string")
    got = [r.s for r in df.select(C.deactivation_status("d").alias("s")).collect()]
    assert got == [3, 4, 4, None, 4]


def test_burst_with_null_elements(spark):
    df = spark.createDataFrame([([None, 1, 2, 3, 4],), ([None, None, 1, 2, 3, 9000],), ([1, 2, 3, None],), ([],)], "photos array<bigint>")
    assert [r.b for r in df.select(C.photo_burst().alias("b")).collect()] == [True, False, True, False]


def test_extend_keeps_rows_and_platform(spark):
    rows = [(1, None, None, (CUTOFF - 5, 8)), (1, "deleted", None, (CUTOFF, None)), (2, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, deactivated string, photos array<bigint>, last_seen struct<time:bigint,platform:int>")
    for c in ["city", "country"]:
        df = df.withColumn(c, F.lit(None).cast("struct<id:int,title:string>"))
    for c in ["first_name", "last_name"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("is_closed", F.lit(None).cast("boolean"))
    got = sorted((r.id, r.user_type, r.platform) for r in extend_accounts(df, AS_OF).collect())
    assert got == [(1, 1, 8), (1, 3, None), (2, 0, None)]


def model(deactivated, photos, seen_time, as_of=AS_OF, share=Fraction(7, 10)):
    if deactivated == "deleted":
        return 3
    if deactivated is not None:
        return 4
    if photos is not None and len(photos) > 3:
        first = min(photos)
        b = sum(1 for p in photos if p <= first + 3600)
        if Fraction(b, len(photos)) > share:
            return 2
    if seen_time is not None and seen_time < as_of - 180 * 86_400:
        return 1
    return 0


accounts = st.lists(
    st.tuples(
        st.sampled_from([None, None, None, "deleted", "banned", "", "Deleted"]),
        st.one_of(st.none(), st.lists(st.integers(0, 8000), max_size=12)),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(accounts)
def test_classifier_agrees_with_model_and_ignores_order(spark, rows):
    data = []
    for i, (d, photos, seen) in enumerate(rows):
        times = None if photos is None else [BASE + p for p in photos]
        data.append((i, d, times, None if seen is None else (CUTOFF + seen, 1)))
        data.append((i + 1000, d, None if times is None else list(reversed(times)), None if seen is None else (CUTOFF + seen, 1)))
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.id: r.t for r in df.select("id", C.user_type(as_of=AS_OF).alias("t")).collect()}
    for i, (d, photos, seen) in enumerate(rows):
        times = None if photos is None else [BASE + p for p in photos]
        want = model(d, times, None if seen is None else CUTOFF + seen)
        assert got[i] == want and got[i + 1000] == want
