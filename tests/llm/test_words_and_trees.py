"""Spelling variants, chunk reuse and the hash manifest against plain versions."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import chunk_reuse as C
from rollcall.llm import hash_manifest as M
from rollcall.llm import spelling as S


def _apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(words):
    near = {a: [b for b in words if _apart(a, b)] for a in words}
    best = {a: min(found, key=lambda b: (-words[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in best.items() if words[b] >= 2 * words[a]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}


@pytest.mark.parametrize("rare", [64, 1])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, rare):
    monkeypatch.setattr(S, "RARE", rare)
    pick = random.Random(rare)
    words = {"".join(pick.choice("abé") for _ in range(pick.randrange(5, 9))): pick.choice([3, 6, 7, 12, 30]) for _ in range(300)}
    words |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "unlike": 5}
    got = S.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _variants(words)


def test_words_are_counted_in_whole_texts(spark):
    rows = [(1, "Straße straße, STRAßE x1straße", "a"), (1, "Naïve naïve NAÏVE naïve", "b"), (2, None, "c"), (None, "", "d")]
    counts = S.word_counts(S.text_words(spark.createDataFrame(rows, "doc_id long, text string, word string")))
    assert {tuple(r) for r in counts.collect()} == {("straße", 4), ("naïve", 3)}
    assert S.spelling_variants(counts.where("n < 0")).collect() == []


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chunked_texts_have_the_tokenizers_ids(tokenizer_file):
    encoder = C.ChunkEncoder(tokenizer_file)
    pick = random.Random(12)
    letters = "aabcdeé́ßİ'sS.,!-…12½² \n\t \x1c中文가👍🏽"
    passage = "".join(pick.choice(letters) for _ in range(4000))
    texts = ["", " ", "a<|endoftext|>b", "x" * 3000, "中" * 3000, passage.replace(" ", "").replace("\n", "")]
    texts += [passage[pick.randrange(50) :] + passage[: pick.randrange(4000)] for _ in range(20)]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(500)]
    for text in texts:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text.encode())
        assert ids == b"".join(i.to_bytes(4, "little") for i in expected)
        assert encoder.decode(ids) == encoder.tokenizer.decode(expected, skip_special_tokens=False)


def test_a_shared_passage_is_cut_alike(monkeypatch):
    pick = random.Random(3)
    passage = pick.randbytes(20_000)
    here, there = (set(C.cut_places(start + passage)) for start in (b"", b"other words " * 7))
    assert len(here) > 20
    assert {place for place in here if place > 31} == {place - 84 for place in there if place > 84 + 31}
    whole = C.cut_places(passage)
    monkeypatch.setattr(C, "BYTES_AT_ONCE", 1000)
    assert C.cut_places(passage) == whole


def test_remembered_words_outlast_a_clean_up_if_used():
    known = C.Recent(2 * C.ENTRY_BYTES)
    for key in (b"a", b"b"):
        known.keep(key, key)
    known.tidy()
    assert b"a" in known and known[b"a"] == b"a"
    known.keep(b"c", b"c")
    known.tidy()
    assert b"a" in known and b"c" in known and b"b" not in known


def test_encoding_nulls_and_an_empty_table(spark, tokenizer_file):
    rows = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "Hello  hello", "y")], "doc_id long, text string, ids string")
    encode = C.encode_texts(tokenizer_file)
    got = [r.found for r in rows.select(encode("text").alias("found")).collect()]
    assert got[:2] == [b"", b""] and got[2][:4] == got[2][4:] and len(got[2]) == 8
    assert rows.where("doc_id > 5").select(encode("text")).collect() == []


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root of ``leaves`` and for each of them what stands before and after its node, level by level."""
    steps, below = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 3)
        for start in runs:
            run = leaves[start : start + 3]
            for place in range(len(run)):
                for leaf in below[start + place]:
                    steps[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
        below = [sum(below[start : start + 3], []) for start in runs]
        leaves = [_hash(*leaves[start : start + 3]) for start in runs]
    return leaves[0], steps


@pytest.mark.parametrize("levels", [7, 1, 2])
def test_manifest_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "a": 28, "é": 9, "Z": 2}
    rows = [(i if i % 7 else None, source, None, i, f"text {i % 5}", "t") for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string, tree string")
    found = M.manifest(table.select("doc_id", "source", M.row_hash().alias("leaf"), F.col("n_chars").alias("extra"))).collect()

    def leaf(row):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], row[4])))

    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[source] = [leaf(r) for r in own], *_tree([leaf(r) for r in own])
    root, upper = _tree([trees[source][1] for source in order])
    expected = {
        (source, own, trees[source][1], root, tuple(steps + above))
        for source, above in zip(order, upper)
        for own, steps in zip(trees[source][0], trees[source][2])
    }
    assert {(r.source, r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.steps)) for r in found} == expected
    assert len(found) == len(rows) == len({(r.source, r.extra) for r in found})


def test_a_witness_tells_a_changed_row(spark):
    table = spark.createDataFrame([(i, "s", "en", 1, f"text {i}") for i in range(10)], "doc_id long, source string, lang string, n_chars int, text string")
    rows = M.manifest(table.select("doc_id", "source", M.row_hash().alias("leaf")))
    # Changed on purpose: one leaf.
    seen = F.when(F.col("doc_id") == 4, F.sha2(F.lit("other").cast("binary"), 256)).otherwise(F.col("leaf"))
    checked = rows.select("doc_id", (M.folded(seen, F.col("steps")) == F.col("root")).alias("ok")).collect()
    assert {r.doc_id for r in checked if not r.ok} == {4}
    assert M.manifest(table.where("doc_id > 10").select("doc_id", "source", M.row_hash().alias("leaf"))).collect() == []
