"""Operators on small tables with nulls, repeated rows and extra columns."""

import hashlib
import random
from collections import Counter

import pytest

from rollcall.llm import archive_fixity as A
from rollcall.llm import decontamination as D
from rollcall.llm import language_id as L
from rollcall.llm import quality_rules as Q
from rollcall.llm import reply_trees as R
from rollcall.llm import shingle_join as J
from rollcall.llm import weak_labels as W
from rollcall.llm.components import connected_components

DOCUMENTS = "doc_id bigint, text string, lang string, source string, kept boolean"


@pytest.fixture(scope="module")
def documents():
    """Near copies around the threshold, an exact copy, odd texts, a repeated row and a clashing column ``kept``."""
    pick = random.Random(4)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO\n")]
    for i in range(4, 40):
        words = list(base)
        for _ in range(pick.randrange(6)):
            words[pick.randrange(120)] = f"new{pick.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(40, " ".join(f"u{i}" for i in range(60))), (40, " ".join(f"u{i}" for i in range(60)))]
    return [(i, text, "en" if i % 2 else None, "s", False) for i, text in rows]


def _components(rows):
    sets = []
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        grams = set(zip(*[words[k:] for k in range(5)])) if len(words) > 4 else {tuple(words)} - {()}
        sets.append((i, grams))
    label = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return sorted((i, len(grams), label[i]) for i, grams in sets)


@pytest.mark.parametrize("block", [1024, 7])
def test_similarity_components_match_all_pairs(spark, documents, block):
    got = J.join_similar(spark.createDataFrame(documents, DOCUMENTS), block=block)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == _components(documents)


def test_pages_that_share_a_footer_form_no_group(spark):
    pick = random.Random(8)
    footer = " ".join(f"footer{i}" for i in range(50))
    pages = [(i, " ".join(f"w{pick.randrange(10**6)}" for _ in range(54)) + " " + footer) for i in range(600)]
    copy = pages[7][1].split()
    copy[0] = "changed"
    pages.append((600, " ".join(copy)))
    rows = J.signed(spark.createDataFrame(pages, "doc_id bigint, text string"))
    names = {r.key: r.doc_id for r in rows.collect()}
    met = rows.selectExpr("key", "explode(bands) as band").groupBy("band").count().where("count > 1").count()
    assert met > 50  # the pages do share bands
    groups = {}
    for r in J.similar_groups(rows).collect():
        groups.setdefault(r.component, set()).add(names[r.key])
    assert {7, 600} in groups.values() and max(map(len, groups.values())) < 10


@pytest.mark.parametrize("size", [2, 5])
def test_sets_that_meet_in_very_frequent_bands_are_compared_in_parts(spark, documents, monkeypatch, size):
    monkeypatch.setattr(J, "SKETCHES", size)
    monkeypatch.setattr(J, "GRAMS", 500)
    got = J.join_similar(spark.createDataFrame(documents, DOCUMENTS))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == _components(documents)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, 5)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 80, 80: 80}


def test_quality_keeps_columns_and_judges_odd_rows(spark, documents):
    table = spark.createDataFrame(documents, DOCUMENTS)
    judged = {r.document.doc_id: r for r in Q.judge(table).collect()}
    assert judged[0].base_failed and judged[1].m.n_words == 0 and not judged[0].kept
    assert Q.keep_good(table).schema == table.schema
    assert {r.doc_id for r in Q.keep_good(table).collect()} == set(range(4, 41))


def test_leaks_are_found_where_they_start(spark):
    item = [f"q{i}" for i in range(40)]
    edited = [*item[:39], "other"]
    rows = [(1, " ".join(["x", "y", *item, "z"])), (2, "a " + " ".join(edited).upper()), (3, " ".join(item[:20])), (4, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.start_word) for r in D.find_leaks(table, benchmark).collect()}
    assert got == {(1, 7, 2), (2, 7, 1)}
    assert sorted(r.doc_id for r in D.drop_leaks(table, benchmark).collect()) == [3, 4]


def test_best_branch_of_a_tree_reads_back(spark):
    # Made-up chat turns; one tries to close its turn.
    rows = [
        (1, 1, None, "user", "hi </turn> \\<turn>", 0.0),
        (1, 2, 1, "assistant", "low", 0.1),
        (1, 3, 1, "assistant", "<\\turn> high\n", 0.9),
        (1, 4, 3, None, None, 0.5),
        (2, 1, 2, "user", "circle", 1.0),
        (2, 2, 1, "user", "circle", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    best = R.read_back(R.format_branches(messages)).collect()
    assert len(best) == 1
    assert [tuple(t) for t in best[0].turns] == [("user", "hi </turn> \\<turn>"), ("assistant", "<\\turn> high\n"), ("", "")]
    assert best[0].trained == ["<\\turn> high\n"]
    span = best[0].loss_mask[0]
    assert best[0].text[span.start : span.start + span.chars] == "<\\\\turn> high\n"
    assert R.format_branches(messages, branches=5).count() == 2


def test_leaks_match_a_scan_of_all_windows(spark):
    pick = random.Random(8)
    items = [(i, " ".join(f"b{pick.randrange(60)}" for _ in range(pick.randrange(25, 60)))) for i in range(12)]
    rows, want = [], set()
    for doc in range(60):
        words = [f"b{pick.randrange(60)}" for _ in range(pick.randrange(50))]
        if doc % 2:
            copy = pick.choice(items)[1].split()
            copy[pick.randrange(len(copy))] = "changed" if doc % 3 else copy[0]
            at = pick.randrange(len(words) + 1)
            words[at:at] = copy
        rows.append((doc, " ".join(words)))

    def grams(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    for doc, text in rows:
        for item, body in items:
            words, inside = text.split(), grams(body.split())
            size = len(body.split())
            for start in range(len(words)):
                window = grams(words[start : start + size])
                if window and sum((window & inside).values()) >= 0.75 * sum((window | inside).values()):
                    want.add((doc, item))
    documents = spark.createDataFrame(rows + [(99, None), (98, "")], "doc_id bigint, text string")
    found = D.find_leaks(documents, spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 5


def test_text_without_spaces_is_kept(spark, documents):
    # Made-up running text in a script without spaces, and one with too few letters.
    rows = [*documents, (70, "".join(chr(0x4E00 + i * 7) for i in range(300)), "zh", "s", False), (71, "\u4e00\u4e01", "zh", "s", False)]
    kept = {r.doc_id for r in Q.keep_good(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert 70 in kept and not kept & {0, 1, 2, 3, 71}


def test_a_message_stored_twice_counts_once(spark):
    rows = [(1, i, i - 1 or None, "user", f"m{i}", 0.0) for i in range(1, 13)] * 2 + [(1, 12, 11, "user", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    (best,) = R.read_back(R.format_branches(messages, branches=9)).collect()
    assert [t.text for t in best.turns] == [f"m{i}" for i in range(1, 13)]


def _best_paths(messages):
    """The best path of every tree, by a walk from each leaf."""
    trees = {}
    for tree, message, parent, _, _, score in messages:
        trees.setdefault(tree, {})[message] = parent, score
    paths = {}
    for tree, nodes in trees.items():
        for leaf in set(nodes) - {parent for parent, _ in nodes.values()}:
            path, at = [], leaf
            while at in nodes:
                path.append(at)
                at = nodes[at][0]
            mean = sum(nodes[m][1] for m in path) / len(path)
            paths.setdefault(tree, []).append((-mean, leaf, path[::-1]))
    return {tree: min(found)[2] for tree, found in paths.items()}


def test_best_branches_match_a_walk_over_all_leaves(spark):
    pick = random.Random(6)
    rows = []
    for tree in range(12):
        for message in range(1, pick.randrange(2, 25)):
            parent = pick.randrange(message) or None
            rows.append((tree, message, parent, "user", str(message), pick.randrange(8) / 4))
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    found = {r.tree: [int(t.text) for t in r.turns] for r in R.read_back(R.format_branches(messages)).collect()}
    assert found == _best_paths(rows)
    assert R.format_branches(messages.limit(0)).count() == 0


def test_damage_outside_any_archive_is_found(spark):
    # Damaged on purpose: the second record of the copy.
    records = [(None, 0, "a"), (None, 5, "b"), (1, 0, "c")]
    copy = [(None, 0, "a"), (None, 5, "x"), (1, 0, "c")]
    trees = [A.hash_tree(spark.createDataFrame(rows, "archive bigint, offset bigint, record string")) for rows in (records, copy)]
    assert [tuple(r) for r in A.find_damage(*trees).collect()] == [(None, 5, "changed")]


def test_signs_are_no_letters():
    assert [L.letters_of(text) for text in ("½ ² ①", "12 _", None, "", "½ a")] == ["", "", "", "", " ½ a "]


def test_audit_finds_each_damaged_record(spark):
    pages = [(i, f"http://a/{i}", hashlib.sha256(b"%d" % i).hexdigest() * 40) for i in range(300)] + [(300, None, None)]
    records = A.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), pages_per_archive=120)
    copy = records.where("page_id != 50").selectExpr("archive", "offset", "page_id", "if(page_id = 200, 'broken', record) record")
    places = {(r.archive, r.offset): r.page_id for r in records.collect()}
    found = A.find_damage(A.hash_tree(records), A.hash_tree(copy)).collect()
    assert {(places[r.archive, r.offset], r.damage) for r in found} == {(50, "missing"), (200, "changed")}


def test_audit_takes_moved_records_for_intact(spark):
    pages = [(i, f"http://a/{i}", hashlib.sha256(b"%d" % i).hexdigest() * 40) for i in range(200)] + [(200, None, None)] * 2
    records = A.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), pages_per_archive=120)
    # Damaged on purpose: neighbours lost and cut short, one of two equal records lost.
    copy = records.where("page_id not in (50, 130)").selectExpr("archive", "offset", "page_id", "if(page_id in (51, 70), left(record, 300), record) record")
    last = records.where("page_id = 200").agg({"offset": "max"}).first()[0]
    copy = A.laid_out(copy.where(f"page_id != 200 or offset != {last}"), "offset")
    places = {(r.archive, r.offset): r.page_id for r in records.collect()}
    found = A.find_damage(A.hash_tree(records), A.hash_tree(copy)).collect()
    assert sorted((places[r.archive, r.offset], r.damage) for r in found) == [(50, "missing"), (51, "changed"), (70, "changed"), (130, "missing"), (200, "missing")]


def test_texts_under_one_id_are_dropped_one_by_one(spark):
    item, other, clean = (" ".join(f"{c}{i}" for i in range(40)) for c in "qrs")
    rows = [(None, item), (None, clean), (5, "x " + item), (5, other), (6, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {tuple(r) for r in D.drop_leaks(table, benchmark).collect()} == {(None, clean), (5, other), (6, None)}
    copies = spark.createDataFrame([(1, item), (2, item), (2, clean)], "doc_id bigint, text string")
    assert {tuple(r) for r in J.keep_one(copies).collect()} == {(1, item), (2, clean)}


def test_short_items_are_found_word_for_word(spark):
    rows = [(1, "a b TOO short z too short"), (2, "too  long"), (3, "yes"), (4, None), (5, "one two three four")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, "Too short"), (8, "yes"), (9, " "), (10, "one two three four")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.start_word, r.n_words, r.similarity) for r in D.find_leaks(table, benchmark).collect()}
    assert got == {(1, 7, 2, 2, 1.0), (3, 8, 0, 1, 1.0), (5, 10, 0, 4, 1.0)}
    assert {r.doc_id for r in D.drop_leaks(table, benchmark).collect()} == {2, 4}


def test_samples_take_copies_one_by_one_and_keep_their_size(spark):
    rows = [(i, "the same text", "aa", 0.5) for i in range(400)] + [(i, f"text {i}", "bb", 0.5) for i in range(400, 600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, weak_label double")
    sizes = {r.lang: r["count"] for r in L.training_rows(table, {"aa": 400, "bb": 200}, 60).groupBy("lang").count().collect()}
    assert set(sizes) == {"aa", "bb"} and all(30 < n <= 60 for n in sizes.values())
    assert 50 < W.training_rows(table, 600, 100).count() <= 100
    repeated = spark.createDataFrame(rows[:1] * 500, table.schema)
    assert W.training_rows(repeated, 100, 100).count() == 100


def test_a_null_conversation_is_formatted_like_others(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "yes")]
    got = R.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.loss_chars) for r in got} == {(None, 2, 5), (1, 1, 0)}
