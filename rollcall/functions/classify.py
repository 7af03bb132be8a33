"""Account classification rules.

An account row is, first match wins:

* deleted (3) when ``deactivated`` is exactly ``deleted``;
* banned (4) for any other non-NULL ``deactivated``, the empty string included;
* a bot (2) when its profile photos came in one burst: more than three photos,
  and more than 70% of them at or before the earliest one plus an hour;
* non-active (1) when last seen more than 180 days before ``as_of``;
* otherwise active (0), including accounts never seen.
"""

from __future__ import annotations

import functools
import time
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE, NON_ACTIVE, BOT, DELETED, BANNED = 0, 1, 2, 3, 4
# Every code ``user_type`` can produce.
TYPE_CODES = [ACTIVE, NON_ACTIVE, BOT, DELETED, BANNED]

DAY = 86_400
INACTIVE_DAYS = 180
BURST_MIN_PHOTOS = 4
BURST_WINDOW = 3_600
BURST_SHARE = "0.7"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def now_seconds() -> int:
    """One reading of the clock, used as ``as_of`` for a whole run."""
    return int(time.time())


def deactivation_status(deactivated: str | Column = "deactivated") -> Column:
    """3 for ``deleted``, 4 for any other non-NULL text, NULL for live accounts."""
    d = _col(deactivated)
    return F.when(d == F.lit("deleted"), F.lit(DELETED)).when(d.isNotNull(), F.lit(BANNED)).cast("int")


def photo_count(photos: str | Column = "photos") -> Column:
    p = _col(photos)
    return F.when(p.isNotNull(), F.size(p)).cast("int")


def photo_burst(
    photos: str | Column = "photos",
    min_photos: int = BURST_MIN_PHOTOS,
    window: int = BURST_WINDOW,
    share: str | float | Fraction = BURST_SHARE,
) -> Column:
    """True when at least ``min_photos`` photos exist and strictly more than
    ``share`` of them fall at or before the earliest photo + ``window`` seconds.

    The window is anchored at the earliest photo and repeated times all count.
    With ``b`` photos in the window out of ``n``, ``b > share * n`` holds
    exactly when ``b >= k`` for ``k = floor(share * n) + 1``, i.e. when the
    k-th smallest time is inside the window. That needs one native sort and
    no per-element lambda (a lambda would re-evaluate the earliest time for
    every element), and the share stays an exact fraction, so 0.7 of 10
    photos is not a burst. NULL elements sort first and are skipped.
    """
    p = _col(photos)
    frac = Fraction(str(share)) if not isinstance(share, Fraction) else share
    n = F.size(p)
    ordered = F.sort_array(p)
    nulls = F.when(F.try_element_at(ordered, F.lit(1)).isNull() & (n > 0), n - F.size(F.array_compact(p))).otherwise(F.lit(0))
    scaled = n.cast("bigint") * F.lit(frac.numerator)
    k = ((scaled - F.pmod(scaled, F.lit(frac.denominator))) / F.lit(frac.denominator)).cast("bigint")
    kth = F.try_element_at(ordered, (k + F.lit(1) + nulls).cast("int"))
    rule = (n >= F.lit(min_photos)) & (kth <= F.array_min(p) + F.lit(window))
    return F.coalesce(F.when(p.isNotNull(), rule), F.lit(False))


def inactive_cutoff(as_of: int, days: int = INACTIVE_DAYS) -> int:
    return int(as_of) - int(days) * DAY


def inactive_flag(last_seen: str | Column = "last_seen", as_of: int | None = None, days: int = INACTIVE_DAYS) -> Column:
    """True when last seen strictly before ``as_of - days``; never seen is not inactive."""
    as_of = now_seconds() if as_of is None else as_of
    t = _col(last_seen).getField("time")
    return F.coalesce(t < F.lit(inactive_cutoff(as_of, days)), F.lit(False))


def last_platform(last_seen: str | Column = "last_seen") -> Column:
    """The last-used platform code, for every account type; NULL if unknown."""
    return _col(last_seen).getField("platform").cast("int")


def type_mask(code: Column) -> Column:
    """``1 << code``: a type code as one bit, for ``bit_or`` aggregates."""
    return F.call_function("shiftleft", F.lit(1), code)


def mask_codes(mask: Column) -> Column:
    """The type codes whose bits are set in ``mask``, ascending."""
    codes = F.array(*[F.lit(c) for c in TYPE_CODES])
    return F.filter(codes, lambda c: F.call_function("shiftright", mask, c).bitwiseAND(F.lit(1)) == 1)


def user_type(
    deactivated: str | Column = "deactivated",
    photos: str | Column = "photos",
    last_seen: str | Column = "last_seen",
    as_of: int | None = None,
    days: int = INACTIVE_DAYS,
    min_photos: int = BURST_MIN_PHOTOS,
    window: int = BURST_WINDOW,
    share: str | float | Fraction = BURST_SHARE,
) -> Column:
    """The account type code; never NULL and independent of photo order."""
    as_of = now_seconds() if as_of is None else as_of
    if all(isinstance(c, str) for c in (deactivated, photos, last_seen)):
        from pyspark import SparkContext

        jvm = id(SparkContext._gateway)
        params = (int(as_of), int(days), int(min_photos), int(window), str(Fraction(str(share))))
        return _named_user_type(jvm, deactivated, photos, last_seen, *params)
    return _user_type(deactivated, photos, last_seen, as_of, days, min_photos, window, share)


@functools.lru_cache(maxsize=64)
def _named_user_type(jvm, deactivated, photos, last_seen, as_of, days, min_photos, window, share) -> Column:
    # Built once per JVM and parameter set: the expression tree takes hundreds
    # of calls into the JVM to assemble, and jobs classify with the same as_of.
    return _user_type(deactivated, photos, last_seen, as_of, days, min_photos, window, Fraction(share))


def _user_type(
    deactivated: str | Column = "deactivated",
    photos: str | Column = "photos",
    last_seen: str | Column = "last_seen",
    as_of: int | None = None,
    days: int = INACTIVE_DAYS,
    min_photos: int = BURST_MIN_PHOTOS,
    window: int = BURST_WINDOW,
    share: str | float | Fraction = BURST_SHARE,
) -> Column:
    d = _col(deactivated)
    return (
        F.when(d == F.lit("deleted"), F.lit(DELETED))
        .when(d.isNotNull(), F.lit(BANNED))
        .when(photo_burst(photos, min_photos, window, share), F.lit(BOT))
        .when(inactive_flag(last_seen, as_of, days), F.lit(NON_ACTIVE))
        .otherwise(F.lit(ACTIVE))
        .cast("int")
    )
