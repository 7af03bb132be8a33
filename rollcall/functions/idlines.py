"""Parsing of id-list lines: one decimal integer per line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a line before parsing: space, tab, CR, LF.
TRIMMED = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# An optional sign and 1 to 18 ASCII digits (always fits a bigint). The patterns end in \z because
# $ also matches before a closing line separator such as U+2028.
ID_PATTERN = r"^[+-]?[0-9]{1,18}\z"


def trimmed_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, TRIMMED, "")


def is_valid_id_line(line: str | Column = "line") -> Column:
    return F.coalesce(trimmed_line(line).rlike(ID_PATTERN), F.lit(False))


def parse_id_line(line: str | Column = "line") -> Column:
    """The line's id, or NULL when the line does not hold exactly one integer."""
    t = trimmed_line(line)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]+)\z", 1).cast("bigint")
    signed = F.when(t.startswith("-"), -digits).otherwise(digits)
    return F.when(is_valid_id_line(line), signed)


def invalid_reason(line: str | Column = "line") -> Column:
    """A short text naming why a line is not a valid id line."""
    t = trimmed_line(line)
    return (
        F.when(t.isNull(), F.lit("null line"))
        .when(t == F.lit(""), F.lit("blank line"))
        .when(t.contains("\ufeff"), F.lit("byte-order mark"))
        .when(t.rlike(r"^[+-]?[0-9]{19,}\z"), F.lit("too many digits"))
        .otherwise(F.lit("not one integer"))
    )
