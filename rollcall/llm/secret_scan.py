"""Finds credentials in text, reading assignments rather than patterns alone.

Three patterns cover well-known shapes: keyword assignments, cloud access ids
and long hexadecimal runs. On top of them, all that assigns something is read
as source or configuration code: names are paired with literals, constants are
followed from name to name, and a literal counts as a secret when the name it
ends up in is sensitive and the literal itself looks like a credential.

Spans are code points with an exclusive end, over the whole text. A null text
counts as empty.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import read

KINDS = ("assign", "access", "hex", "literal")
PATTERN_KINDS = KINDS[:3]
SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
PLACEHOLDER = "[secret]"

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

NAME = r"(?<![\w.-])[\d.-]*+([A-Za-z_][\w.-]*+)"
BARE = r"""([^\s"'(){}\[\],;:#]++)"""
# name, closing quotes or brackets, perhaps a type as in `token string = ...`, operator
TARGET = re.compile(
    NAME + r"""["'\]]*+(?:\[\w*\])?(?:[ \t]++(?:as[ \t]++)?(?:string|text|n?(?:var)?char2?(?:\(\w+\))?))?"""
    r"""\s*+(?:\?\??|\+|\|\|)?(?::=|=>|:(?![:=]|//)|=(?![:=]))""",
    re.ASCII | re.IGNORECASE,
)
# quoted string, also on a later line; the last group is there if the string is itself a name
QUOTED = re.compile(r"""([\s\\(]*+)[bfru@$]{0,2}(?:""|'')?(["'])((?:(?!\2)[^\\\n]|\\.)*+)\2([ \t]*+[:=](?!=))?""", re.ASCII | re.IGNORECASE)
# type or further name between the first name and the last operator; the second group is there for types only
LINK = re.compile(
    r"""[ \t]*+((?:[&*]++(?:'\w++[ \t]++)?(?:mut[ \t]++)?)?)([A-Za-z_][\w.:-]*+)((?:[\[<][^="'\n]{0,200}[\]>])?\??(?:[ \t]*+\|[ \t]*+\w++)*+)"""
    r"""(?:[ \t]++=(?![=>~])|=(?=[ \t]*+["']))""",
    re.ASCII,
)
UNQUOTED = re.compile(r"[ \t]*+(?:\\\r?\n[ \t]*+)?" + BARE, re.ASCII)
# a word alone on the indented line below `name:`
BELOW = re.compile(r"[ \t]*+(?:[|>][+-]?)?[ \t]*+\r?\n[ \t]++" + BARE + r"(?=[ \t\r]*+(?:\n|\Z))", re.ASCII)
# `name=value` at the end of an unquoted value or of a part of it
INNER = re.compile(NAME + r"=([^=&]++=*+)(?=&|\Z)", re.ASCII)
TYPES = {"str", "string", "bytes", "char", "text", "any", "object", "auto"}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

# How surely a part of a name marks its value as a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8,
    "secret": 1.0, "credential": 1.0, "credentials": 1.0, "token": 0.9, "apikey": 0.9,
}
# These parts also stand in ordinary settings, so their values must look random too.
AMBIGUOUS = {"private": 0.7, "auth": 0.7, "signature": 0.6, "key": 0.6}
# Before "key", these name a field or an entry.
KEY_USES = {"sort", "primary", "foreign", "partition", "cache", "row", "group", "unique", "index", "order", "public", "hot", "shortcut"}
# Words, run together or joined by signs, perhaps with a number behind them.
WORDY = re.compile(r"(?:(?:[A-Z]?+[a-z]{2,}+|[A-Z]{2,}+)[\W_]*+)++\d{0,4}")
HARMLESS = {"example", "changeme", "placeholder", "none", "null", "true", "false", "undefined", "your"}


def name_weight(name: str, literal: str) -> float:
    """How surely ``name`` marks ``literal`` as a credential."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    weights = [SENSITIVE.get(part, 0.0) for part in parts]
    if looks_random(literal):
        pairs = zip(["", *parts], parts)
        weights += [AMBIGUOUS.get(part, 0.0) for before, part in pairs if not (part == "key" and before in KEY_USES)]
    return max(weights, default=0.0)


def looks_random(literal: str) -> bool:
    """Letters and digits mixed, or letters that do not read as words."""
    return any(c.isalpha() for c in literal) and not WORDY.fullmatch(literal)


def literal_weight(literal: str) -> float:
    """0 for short, spaced or placeholder text, rising to 1 with 40 bits of entropy."""
    if len(literal) < 6 or any(c.isspace() for c in literal) or HARMLESS & set(re.split(r"\W|_", literal.lower())):
        return 0.0
    counts = Counter(literal).values()
    bits = -sum(n * math.log2(n / len(literal)) for n in counts)
    return min(1.0, bits / 40)


def assignments(text: str) -> Iterator[tuple[list[str], tuple[int, int], bool]]:
    """``(names, span, quoted)`` for every value and the names it is assigned to, in order."""
    at = 0
    while target := TARGET.search(text, at):
        names, at = [target[1]], target.end()
        while True:
            value = QUOTED.match(text, at)
            if value and not (value[4] and "\n" in value[1]):
                yield names, value.span(3), True
                at = value.end(3) + 1
                break
            if link := LINK.match(text, at):
                if text[link.end(3)] == "=" and text[link.end()].isspace():  # perhaps the padding of a value
                    yield names[:], (link.start(2), link.end()), False
                if not link[1] and not link[3] and link[2].lower() not in TYPES:
                    names.append(link[2])
                at = link.end()
                continue
            value = (text[at - 1] == ":" and BELOW.match(text, at)) or UNQUOTED.match(text, at)
            if value:
                yield names, value.span(1), False
                for inner in INNER.finditer(text, *value.span(1)):
                    yield [inner[1]], inner.span(2), False
                at = value.end()
            break


def assigned_literals(text: str, least: float = 0.35) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    A literal counts for every name before it, as in ``a = b = "..."``, with or
    without types, and may stand on a later line. A bare value that names an
    earlier constant stands for that constant's literal; any other bare value
    is a literal itself, as in configuration files.
    """
    constants: dict[str, tuple[int, int]] = {}
    found = set()
    for names, span, quoted in assignments(text):
        if not quoted:
            span = constants.get(text[span[0] : span[1]], span)
        constants.update(dict.fromkeys(names, span))
        literal = text[span[0] : span[1]]
        weight = literal_weight(literal)
        if weight >= least and weight * max(name_weight(name, literal) for name in names) >= least:
            found.add(span)
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` by start, then kind. A literal inside a pattern's span is not repeated."""
    text = text or ""
    spans = [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS_ID.finditer(text) if len(m[0]) >= 20]
    if "=" in text or ":" in text:
        lowered = text.lower()
        if any(word in lowered for word in KEYWORDS):
            spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
        known = list(spans)
        for start, end in assigned_literals(text):
            if not any(a <= start and end <= b for _, a, b in known):
                spans.append(("literal", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by a placeholder; overlapping spans count as one."""
    if text is None:
        return None
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    found = [find_secrets(text.as_py()) for text in texts]
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact(text.as_py()) for text in texts], pa.string())


def scan(documents: DataFrame) -> DataFrame:
    """Each row as ``document`` (all its columns, untouched) beside the ``spans`` found in its text."""
    return documents.select(F.struct("*").alias("document"), secret_spans("text").alias("spans"))


def redact_documents(documents: DataFrame) -> DataFrame:
    """The same rows and columns with secrets taken out of ``text``; ``n_chars``, if there, follows."""
    clean = documents.withColumn("text", redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    rows = scan(read(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    patterns = F.filter("spans", lambda s: s.kind.isin(*PATTERN_KINDS))
    counts = [F.size(F.filter("spans.kind", F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return rows.select(
        "document.doc_id", *counts, F.sha2(joined(patterns), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
