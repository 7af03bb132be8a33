"""Schemas of the account tables and of the service's response envelope.

Ids and times are 64-bit throughout: the service's ids and epoch seconds fit
32 bits today, but sums such as ``earliest photo + 3600`` must never wrap.
"""

from __future__ import annotations

from pyspark.sql import types as T

GEO = "struct<id:int,title:string>"
LAST_SEEN = "struct<time:bigint,platform:int>"

# The ten stored account columns, in stored order.
ACCOUNT_COLUMNS = [
    "id",
    "city",
    "country",
    "first_name",
    "last_name",
    "last_seen",
    "can_access_closed",
    "is_closed",
    "photos",
    "deactivated",
]

USERS_DDL = (
    f"id bigint, city {GEO}, country {GEO}, first_name string, last_name string, "
    f"last_seen {LAST_SEEN}, can_access_closed boolean, is_closed boolean, "
    "photos array<bigint>, deactivated string"
)

EXTENDED_COLUMNS = ["id", "city", "country", "first_name", "last_name", "platform", "is_closed", "user_type"]

EXTENDED_DDL = (
    f"id bigint, city {GEO}, country {GEO}, first_name string, last_name string, "
    "platform int, is_closed boolean, user_type int"
)

# A user object inside a response; ``photos`` is accepted but replaced by the
# body's own photos_dates entry.
RESPONSE_USER = (
    f"struct<id:bigint,city:{GEO},country:{GEO},first_name:string,last_name:string,"
    f"last_seen:{LAST_SEEN},can_access_closed:boolean,is_closed:boolean,"
    "photos:array<bigint>,deactivated:string>"
)
PHOTOS_DATES = "array<struct<user_id:bigint,photos:array<bigint>>>"
EXECUTE_ERRORS = "array<struct<method:string,error_code:int,error_msg:string>>"
ENVELOPE = (
    f"struct<response:struct<users:array<{RESPONSE_USER}>,photos_dates:{PHOTOS_DATES}>,"
    f"execute_errors:{EXECUTE_ERRORS}>"
)


def users_schema() -> T.StructType:
    return T.StructType.fromDDL(USERS_DDL)


def extended_schema() -> T.StructType:
    return T.StructType.fromDDL(EXTENDED_DDL)
