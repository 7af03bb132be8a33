"""Decoding the service's responses into account rows.

A response body is a JSON envelope::

    {"response": {"users": [USER, ...],
                  "photos_dates": [{"user_id": ID, "photos": [TIME, ...]}, ...]},
     "execute_errors": [{"method": ..., "error_code": ..., "error_msg": ...}, ...]}

A response is *good* when its HTTP status is 200 and the body is valid JSON
of exactly that shape: every user has an integer id, every present
``last_seen`` an integer time, every ``photos_dates`` entry an integer
``user_id`` and a non-NULL integer array, and every other present field its
declared type (unknown keys are ignored, absent or JSON-null optional fields
are NULL). Anything else is rejected *whole*, with a reason, and never stops
the job.

Each body is read twice, both times natively in the JVM: ``from_json``
decodes it to the envelope type and flags syntax and type errors in a
corrupt-record column, and ``try_parse_json`` parses it to a VARIANT, used
for the strictness ``from_json`` lacks (it accepts any JSON value in a string
field, and trailing text). Both values are bound once per row and every check
reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.cleaning import clean_name, strip_title
from rollcall.schemas import ACCOUNT_COLUMNS, ENVELOPE


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _missing(x: Column) -> Column:
    """Absent key (SQL NULL) or JSON null."""
    return x.isNull() | F.is_variant_null(x)


def _is_object(x: Column) -> Column:
    # A shallow cast; schema_of_variant would walk the whole object.
    return F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def _is_string(x: Column) -> Column:
    return F.coalesce(_kind(x) == F.lit("STRING"), F.lit(False))


def _optional(x: Column, ok) -> Column:
    return _missing(x) | ok(x)


def _elements(x: Column) -> Column:
    return F.try_variant_get(x, "$", "array<variant>")


def _all(x: Column, check) -> Column:
    return F.coalesce(F.forall(_elements(x), check), F.lit(False))


# Decoding the body against the envelope type. Syntax errors and values of
# the wrong JSON type (a string id, an object city, a fraction, an int out of
# range) mark the row in ``_corrupt_record``; single quotes and NaN are not
# JSON.
CHECKED_ENVELOPE = ENVELOPE[:-1] + ",_corrupt_record:string>"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Fields declared as strings: the typed decoder turns any JSON value into text
# there, so their JSON type is checked on the parsed VARIANT instead.
USER_STRING_PATHS = ["$.first_name", "$.last_name", "$.deactivated", "$.city.title", "$.country.title"]
ERROR_STRING_PATHS = ["$.method", "$.error_msg"]


def _strings_ok(x: Column, paths: list[str]) -> Column:
    checks = [_optional(_get(x, p), _is_string) for p in paths]
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def _has_null(values: Column) -> Column:
    return F.coalesce(F.exists(values, lambda x: x.isNull()), F.lit(False))


def rejection_reason(status: Column, body: Column, e: Column, v: Column, strict: bool = False) -> Column:
    """NULL for a good response, else a short text naming the first failure.

    ``e`` is the body decoded to the envelope type (with ``_corrupt_record``)
    and ``v`` the body parsed to a VARIANT; both are computed once per row by
    ``decode``.
    """
    users = e["response"]["users"]
    photos = e["response"]["photos_dates"]
    errors = e["execute_errors"]
    reason = (
        F.when(status.isNull() | (status != F.lit(200)), F.format_string("status %s", F.coalesce(status.cast("string"), F.lit("NULL"))))
        .when(body.isNull(), F.lit("no body"))
        .when(v.isNull(), F.lit("not valid JSON"))
        .when(e.isNull() | ~_is_object(v), F.lit("not a JSON object"))
        .when(e["_corrupt_record"].isNotNull(), F.lit("field of the wrong type"))
        .when(e["response"].isNull(), F.lit("no response object"))
        .when(users.isNull(), F.lit("users is not an array"))
        .when(photos.isNull(), F.lit("photos_dates is not an array"))
        .when(_has_null(users), F.lit("user is not an object"))
        .when(F.exists(users, lambda u: u["id"].isNull()), F.lit("user without integer id"))
        .when(F.exists(users, lambda u: u["last_seen"].isNotNull() & u["last_seen"]["time"].isNull()), F.lit("last_seen without integer time"))
        .when(F.exists(users, lambda u: _has_null(u["photos"])), F.lit("user field of the wrong type"))
        .when(~_all(_get(v, "$.response.users"), lambda u: _strings_ok(u, USER_STRING_PATHS)), F.lit("user field of the wrong type"))
        .when(
            F.exists(photos, lambda p: p.isNull() | p["user_id"].isNull() | p["photos"].isNull() | _has_null(p["photos"])),
            F.lit("bad photos_dates entry"),
        )
    )
    if strict:
        reason = reason.when(errors.isNull(), F.lit("no execute_errors"))

    def bad_entry(x: Column) -> Column:
        incomplete = x["method"].isNull() | x["error_code"].isNull() | x["error_msg"].isNull()
        return x.isNull() | incomplete if strict else x.isNull()

    bad_error = F.exists(errors, bad_entry)
    bad_error_text = errors.isNotNull() & ~_all(_get(v, "$.execute_errors"), lambda x: _strings_ok(x, ERROR_STRING_PATHS))
    return reason.when(F.coalesce(bad_error, F.lit(False)) | bad_error_text, F.lit("bad execute_errors"))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    The value is bound to a lambda variable (``transform`` over a one-element
    array). Catalyst inlines a projected column into every place that reads
    it, so a parse referenced by twenty checks would run twenty times; a
    lambda variable is never inlined.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


END_MARK = '"~ end of body ~"'


def whole_json(body: Column) -> Column:
    """The body as a VARIANT, NULL unless it is exactly one JSON value.

    The parser stops after the first value and ignores the rest. As the first
    item of a list that closes with a mark, a body with anything after its
    value breaks the list or moves the mark.
    """
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f",{END_MARK}]")))

    def first(items: Column) -> Column:
        closed = F.try_variant_get(items, "$[1]", "string") == F.lit(END_MARK.strip('"'))
        return F.when(closed, F.try_variant_get(items, "$[0]", "variant"))

    return bind(items, first)


def decode(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw response with ``reason`` (NULL when good) and the typed ``envelope``.

    The body is decoded once to the envelope type and parsed once to a
    VARIANT (for the JSON types of string fields and for strict syntax); the
    checks read those two values. ``envelope`` is meaningful for good rows only.

    The result comes out of a generator, which Catalyst never merges with the
    steps after it, so a body is decoded once however many columns and filters
    read it. A body may repeat a key; the last value counts, for which the
    session's ``spark.sql.variant.allowDuplicateKeys`` is turned on.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def checked(both: Column) -> Column:
        e, v = both["e"], both["v"]
        return F.struct(
            rejection_reason(F.col("status"), F.col("body"), e, v, strict).alias("reason"),
            F.struct(e["response"].alias("response"), e["execute_errors"].alias("execute_errors")).alias("envelope"),
        )

    both = F.struct(
        F.from_json(F.col("body"), CHECKED_ENVELOPE, JSON_OPTIONS).alias("e"), whole_json(F.col("body")).alias("v")
    )
    return raw.select(*raw.columns, F.inline(F.array(bind(both, checked))))


def parse_responses(raw: DataFrame, strict: bool = False) -> DataFrame:
    """One row per raw response: decoded flag and the envelope's array lengths."""
    d = decode(raw, strict)
    good = F.col("reason").isNull()
    return d.select(
        "request_no",
        good.alias("decoded"),
        F.when(good, F.size("envelope.response.users")).cast("int").alias("n_users"),
        F.when(good, F.size("envelope.response.photos_dates")).cast("int").alias("n_photos_dates"),
        F.when(good & F.col("envelope.execute_errors").isNotNull(), F.size("envelope.execute_errors")).cast("int").alias("n_execute_errors"),
    )


def split_responses(raw: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(good, rejected)``: good rows with their envelope, rejected rows with body and reason."""
    return split_decoded(decode(raw, strict))


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``split_responses`` of rows from ``decode``.

    A job that writes both parts stores the decoded rows first, so that the
    second write reads them instead of decoding again.
    """
    good = decoded.where(F.col("reason").isNull()).drop("reason")
    rejected = decoded.where(F.col("reason").isNotNull()).select("request_no", "status", "body", "reason")
    return good, rejected


def reject_responses(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Every rejected response with its status, body and reason."""
    return split_responses(raw, strict)[1]


def _users(good: DataFrame) -> Column:
    return F.col("envelope.response.users")


def flatten_users(good: DataFrame) -> DataFrame:
    """One row per user of each good response, raw field values (no photos)."""
    fields = [c for c in ACCOUNT_COLUMNS if c != "photos"]
    return good.select("request_no", F.explode(_users(good)).alias("u")).select(
        "request_no", *[F.col(f"u.{c}").alias(c) for c in fields]
    )


def _photos_for(entries: Column, user_id: Column) -> Column:
    """The photos of the last entry for ``user_id``; NULL when there is none."""
    return F.try_element_at(F.filter(entries, lambda e: e["user_id"] == user_id), F.lit(-1)).getField("photos")


def attach_photos(good: DataFrame) -> DataFrame:
    """Each user's photo dates from the same body's ``photos_dates``."""
    entries = F.col("envelope.response.photos_dates")
    with_photos = F.transform(
        _users(good), lambda u: F.struct(u["id"].alias("id"), _photos_for(entries, u["id"]).alias("photos"))
    )
    return good.select("request_no", F.inline(with_photos))


def clean_users(good: DataFrame, keep_request: bool = False) -> DataFrame:
    """Account rows from good responses, cleaned for storage.

    Titles are dropped from city and country, ``''`` and ``DELETED`` names
    become NULL, and ``photos`` comes from the body's own ``photos_dates``
    (a ``photos`` key on the user object is ignored).
    """
    entries = F.col("envelope.response.photos_dates")

    def row(u: Column) -> Column:
        return F.struct(
            u["id"].alias("id"),
            strip_title(u["city"]).alias("city"),
            strip_title(u["country"]).alias("country"),
            clean_name(u["first_name"]).alias("first_name"),
            clean_name(u["last_name"]).alias("last_name"),
            u["last_seen"].alias("last_seen"),
            u["can_access_closed"].alias("can_access_closed"),
            u["is_closed"].alias("is_closed"),
            _photos_for(entries, u["id"]).alias("photos"),
            u["deactivated"].alias("deactivated"),
        )

    keep = ["request_no"] if keep_request else []
    return good.select(*keep, F.inline(F.transform(_users(good), row)))


def strip_geo_titles(good: DataFrame) -> DataFrame:
    return clean_users(good, keep_request=True).select("request_no", "id", "city", "country")


def clean_names(good: DataFrame) -> DataFrame:
    return clean_users(good, keep_request=True).select("request_no", "id", "first_name", "last_name")


def reject_summary(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Responses, rejected responses, rejected requests and users carried by good ones."""
    d = decode(raw, strict)
    bad = F.col("reason").isNotNull()
    return d.agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count(F.when(bad, 1)).cast("bigint").alias("rejected"),
        F.count_distinct(F.when(bad, F.col("request_no"))).cast("bigint").alias("rejected_requests"),
        F.coalesce(F.sum(F.when(~bad, F.size("envelope.response.users"))), F.lit(0)).cast("bigint").alias("users_out"),
    )


def fetch_outcome_summary(raw: DataFrame) -> DataFrame:
    """Responses, requests and fetch time span per ``(status, attempts)``."""
    return raw.groupBy("status", "attempts").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_distinct("request_no").cast("bigint").alias("requests"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
