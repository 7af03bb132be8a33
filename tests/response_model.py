"""A plain-Python statement of which response bodies are good, for comparison."""

import json

LONG = (-(2**63), 2**63 - 1)
INT = (-(2**31), 2**31 - 1)


def _num(x, bounds):
    return isinstance(x, int) and not isinstance(x, bool) and bounds[0] <= x <= bounds[1]


def _opt(d, key, ok):
    return d.get(key) is None or ok(d[key])


def _geo(g):
    return isinstance(g, dict) and _opt(g, "id", lambda x: _num(x, INT)) and _opt(g, "title", lambda x: isinstance(x, str))


def _seen(s):
    return isinstance(s, dict) and _num(s.get("time"), LONG) and _opt(s, "platform", lambda x: _num(x, INT))


def _ints(a):
    return isinstance(a, list) and all(_num(x, LONG) for x in a)


def _is_str(x):
    return isinstance(x, str)


def _is_bool(x):
    return isinstance(x, bool)


def _user(u):
    if not isinstance(u, dict) or not _num(u.get("id"), LONG):
        return False
    return all(
        [
            _opt(u, "city", _geo),
            _opt(u, "country", _geo),
            _opt(u, "first_name", _is_str),
            _opt(u, "last_name", _is_str),
            _opt(u, "last_seen", _seen),
            _opt(u, "can_access_closed", _is_bool),
            _opt(u, "is_closed", _is_bool),
            _opt(u, "photos", _ints),
            _opt(u, "deactivated", _is_str),
        ]
    )


def _error(e, strict):
    fields = {"method": _is_str, "error_code": lambda x: _num(x, INT), "error_msg": _is_str}
    return isinstance(e, dict) and all(_opt(e, name, ok) and not (strict and e.get(name) is None) for name, ok in fields.items())


def _no_constants(name):
    raise ValueError(f"{name} is not JSON")


def envelope(status, body, strict=False):
    """The decoded body of a good response, else None."""
    if status != 200 or body is None:
        return None
    try:
        v = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(v, dict) or not isinstance(v.get("response"), dict):
        return None
    users, photos = v["response"].get("users"), v["response"].get("photos_dates")
    if not isinstance(users, list) or not isinstance(photos, list):
        return None
    if not all(_user(u) for u in users):
        return None
    if not all(isinstance(e, dict) and _num(e.get("user_id"), LONG) and _ints(e.get("photos")) for e in photos):
        return None
    errors = v.get("execute_errors")
    if errors is None and strict:
        return None
    if errors is not None and not (isinstance(errors, list) and all(_error(e, strict) for e in errors)):
        return None
    return v


def clean_rows(v):
    """Cleaned account rows of a good envelope, as comparable tuples."""
    photos = {}
    for e in v["response"]["photos_dates"]:
        photos[e["user_id"]] = tuple(e["photos"])
    out = []
    for u in v["response"]["users"]:
        def geo(g):
            return None if g is None else (g.get("id"), None)

        def name(n):
            return None if n in ("", "DELETED") else n

        seen = u.get("last_seen")
        out.append(
            (
                u["id"],
                geo(u.get("city")),
                geo(u.get("country")),
                name(u.get("first_name")),
                name(u.get("last_name")),
                None if seen is None else (seen["time"], seen.get("platform")),
                u.get("can_access_closed"),
                u.get("is_closed"),
                photos.get(u["id"]),
                u.get("deactivated"),
            )
        )
    return out
