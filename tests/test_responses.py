import json

import pytest

from rollcall.operators import responses as RS
from tests import response_model as M
from tests.oracle import canon


def _raw(spark, root):
    return spark.read.parquet(f"{root}/api_responses.parquet")


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_decoded_flags_match_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    raw = _raw(spark, root)
    rows = raw.select("request_no", "status", "body").collect()
    want = sorted((r.request_no, M.envelope(r.status, r.body) is not None) for r in rows)
    got = sorted((r.request_no, r.decoded) for r in RS.parse_responses(raw).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_clean_users_match_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    raw = _raw(spark, root)
    want = []
    for r in raw.select("status", "body").collect():
        v = M.envelope(r.status, r.body)
        if v is not None:
            want.extend(canon(x) for x in M.clean_rows(v))
    good, rejected = RS.split_responses(raw)
    got = [canon(tuple(r)) for r in RS.clean_users(good).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert rejected.where("reason is null").count() == 0


# A made-up response body for the test, in the service's envelope format.
BODY = {
    "response": {
        "users": [
            {"id": 1, "first_name": "Ann", "last_name": "O'Neil", "city": {"id": 2, "title": "X"},
             "last_seen": {"time": 1700000000, "platform": 4}},
            {"id": 2, "first_name": "DELETED", "last_name": "", "deactivated": "deleted"},
        ],
        "photos_dates": [{"user_id": 1, "photos": [1600000000]}],
    },
    "execute_errors": [{"method": "photos.get", "error_code": 1, "error_msg": "unavailable"}],
}


def _variant(change):
    body = json.loads(json.dumps(BODY))
    change(body)
    return json.dumps(body)


def _decode(spark, bodies, strict=False):
    rows = [(i, 200, b) for i, b in enumerate(bodies)]
    raw = spark.createDataFrame(rows, "request_no bigint, status int, body string")
    good, _ = RS.split_responses(raw, strict)
    return {r.request_no for r in good.select("request_no").collect()}, RS.clean_users(good, keep_request=True)


def test_base_body_rows(spark):
    ok, users = _decode(spark, [json.dumps(BODY)])
    rows = {r.id: r for r in users.collect()}
    assert ok == {0}
    assert tuple(rows[1].city) == (2, None) and rows[1].photos == [1600000000] and rows[1].last_name == "O'Neil"
    assert rows[2].first_name is None and rows[2].last_name is None and rows[2].photos is None


def test_dirty_bodies(spark):
    def add_unknown(b):
        b["response"]["users"][0]["nickname"] = "z"
        b["extra"] = 1

    def second_entry(b):
        b["response"]["photos_dates"].append({"user_id": 1, "photos": [5, 6]})

    def orphan(b):
        b["response"]["photos_dates"].append({"user_id": 99, "photos": [5]})

    def no_errors(b):
        del b["execute_errors"]

    def no_id(b):
        del b["response"]["users"][0]["id"]

    def seen_no_time(b):
        del b["response"]["users"][0]["last_seen"]["time"]

    def null_photos(b):
        b["response"]["photos_dates"][0]["photos"] = None

    def string_id(b):
        b["response"]["users"][0]["id"] = "x"

    def bool_name(b):
        b["response"]["users"][0]["first_name"] = True

    def empty_users(b):
        b["response"]["users"] = []

    def no_response(b):
        del b["response"]

    # Deliberately broken bodies, made up for the test.
    bodies = [
        _variant(add_unknown),
        _variant(second_entry),
        _variant(orphan),
        _variant(no_errors),
        _variant(no_id),
        _variant(seen_no_time),
        _variant(null_photos),
        _variant(string_id),
        _variant(bool_name),
        _variant(empty_users),
        _variant(no_response),
        json.dumps(BODY)[:-5],
        "",
        "<html><body>Bad Gateway</body></html>",
    ]
    ok, users = _decode(spark, bodies)
    assert ok == {0, 1, 2, 3, 9}
    photos = {(r.request_no, r.id): r.photos for r in users.collect()}
    assert photos[(1, 1)] == [5, 6]
    assert photos[(2, 1)] == [1600000000] and (2, 99) not in photos
    strict_ok, _ = _decode(spark, [_variant(no_errors)], strict=True)
    assert strict_ok == set()


def test_names_are_kept_unless_exact_placeholders(spark):
    def names(b):
        b["response"]["users"][0]["first_name"] = "deleted"
        b["response"]["users"][0]["last_name"] = " "
        b["response"]["users"][1]["first_name"] = "DELETED "

    _, users = _decode(spark, [_variant(names)])
    rows = {r.id: r for r in users.collect()}
    assert rows[1].first_name == "deleted" and rows[1].last_name == " " and rows[2].first_name == "DELETED "


def test_reject_summary_counts(spark, sf001):
    raw = _raw(spark, sf001)
    rows = raw.select("request_no", "status", "body").collect()
    envs = [(r.request_no, M.envelope(r.status, r.body)) for r in rows]
    got = RS.reject_summary(raw).first()
    assert got.responses == len(rows)
    assert got.rejected == sum(1 for _, e in envs if e is None)
    assert got.rejected_requests == len({n for n, e in envs if e is None})
    assert got.users_out == sum(len(e["response"]["users"]) for _, e in envs if e is not None)


def test_fetch_outcome_summary_matches_sql(spark, sf001):
    from rollcall.plans import responses as P
    from rollcall.plans import sql as S
    from tests.oracle import assert_same

    assert_same(P.fetch_outcome_summary(spark, sf001), sf001, S.FETCH_OUTCOME_SUMMARY)


def test_ingest_response_bodies_writes_shard(spark, sf001, scratch):
    import glob

    from rollcall.plans import responses as P

    shard = P.ingest_response_bodies(spark, sf001, out_root=scratch)
    raw = _raw(spark, sf001)
    good, _ = RS.split_responses(raw)
    assert shard.count() == RS.clean_users(good).count()
    assert len(glob.glob(f"{scratch}/rejected_*/*.parquet")) >= 1


def test_lenient_cases_agree_with_model(spark):
    def number_name(b):
        b["response"]["users"][0]["first_name"] = 5

    def null_photo(b):
        b["response"]["photos_dates"][0]["photos"] = [1, None]

    def null_user(b):
        b["response"]["users"].append(None)

    def number_title(b):
        b["response"]["users"][0]["city"]["title"] = 7

    def numeric_method(b):
        b["execute_errors"][0]["method"] = 3

    def null_error(b):
        b["execute_errors"].append(None)

    def big_id(b):
        b["response"]["users"][0]["id"] = 2**63

    def user_photos_with_null(b):
        b["response"]["users"][0]["photos"] = [1, None]

    # Deliberately broken bodies, made up for the test.
    bodies = [
        _variant(number_name),
        _variant(null_photo),
        _variant(null_user),
        _variant(number_title),
        _variant(numeric_method),
        _variant(null_error),
        _variant(big_id),
        _variant(user_photos_with_null),
        json.dumps(BODY) + " trailing",
        json.dumps(BODY).replace('"', "'"),
        json.dumps(BODY).replace("1600000000", "NaN"),
        "null",
        "[1]",
    ]
    ok, _ = _decode(spark, bodies)
    want = {i for i, b in enumerate(bodies) if M.envelope(200, b) is not None}
    assert ok == want == set()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_flatten_and_attach_match_model(spark, request, scale):
    root = request.getfixturevalue(scale)
    raw = _raw(spark, root)
    flat_want, photos_want = [], []
    for r in raw.select("request_no", "status", "body").collect():
        v = M.envelope(r.status, r.body)
        if v is None:
            continue
        entries = {}
        for e in v["response"]["photos_dates"]:
            entries[e["user_id"]] = e["photos"]
        for u in v["response"]["users"]:
            def geo(g):
                return None if g is None else (g.get("id"), g.get("title"))

            seen = u.get("last_seen")
            flat_want.append(canon((
                r.request_no, u["id"], geo(u.get("city")), geo(u.get("country")), u.get("first_name"), u.get("last_name"),
                None if seen is None else (seen["time"], seen.get("platform")), u.get("can_access_closed"),
                u.get("is_closed"), u.get("deactivated"),
            )))
            photos_want.append(canon((r.request_no, u["id"], entries.get(u["id"]))))
    good, _ = RS.split_responses(raw)
    flat_got = [canon(tuple(x)) for x in RS.flatten_users(good).collect()]
    photos_got = [canon(tuple(x)) for x in RS.attach_photos(good).collect()]
    assert sorted(flat_got, key=repr) == sorted(flat_want, key=repr)
    assert sorted(photos_got, key=repr) == sorted(photos_want, key=repr)


def test_text_after_the_json_value_rejects_the_body(spark):
    good = json.dumps(BODY)
    tails = ["", " \n", '{"x":1}', "}", " x}", ',{"x":1}', '] {"x":1}', ',"x":{}']
    raw = spark.createDataFrame([(i, 200, good + tail) for i, tail in enumerate(tails)], "request_no bigint, status int, body string")
    got = {r.request_no for r in RS.parse_responses(raw).where("decoded").collect()}
    assert got == {0, 1}


def test_error_entries_may_lack_fields_unless_strict(spark):
    body = json.dumps(BODY | {"execute_errors": [{"method": "photos.get", "error_code": 1}]})
    raw = spark.createDataFrame([(1, 200, body)], "request_no bigint, status int, body string")
    assert RS.parse_responses(raw).first().decoded
    assert not RS.parse_responses(raw, strict=True).first().decoded


def test_repeated_keys_are_accepted(spark):
    # Made-up bodies that name a key twice; the last value counts.
    body = json.dumps(BODY)
    twice = body.replace('"id": 1,', '"id": 7, "id": 1, "x": 1, "x": "a",').replace('{"response"', '{"extra": 1, "extra": 2, "response"')
    wrong = body.replace('"first_name": "Ann"', '"first_name": "Ann", "first_name": 5')
    ok, users = _decode(spark, [twice, wrong])
    assert ok == {0} and {r.id for r in users.collect()} == {1, 2}


def test_each_body_is_decoded_once(spark, sf001):
    good, rejected = RS.split_responses(_raw(spark, sf001))
    for result in (RS.flatten_users(good), RS.attach_photos(good), RS.clean_names(good), rejected, RS.parse_responses(_raw(spark, sf001))):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
