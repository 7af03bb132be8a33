"""Operators on single texts, against the libraries or a plain reading of their rules."""

import os

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from rollcall.llm import piece_dropout as P
from rollcall.llm import quality_rules as Q
from rollcall.llm import secret_scan as S
from rollcall.llm import token_codec as C
from rollcall.llm.hashed_linear import gram_buckets, text_features

ODD_TEXTS = ["", " ", "a", "  two  spaces \n\n x ", "é ß 日本 😀", "▁ literal", "tab\tand\x1cseparator\x85", "<|endoftext|> <0x0A>", "x" * 3000]


def _pieces(texts, **options):
    words = P.vocabulary(P.default_model())
    ids, counts = P.encode_texts(texts, words, **options)
    return words, np.split(ids, np.cumsum(counts)[:-1])


def test_pieces_without_dropout_are_those_of_the_model():
    model = sentencepiece.SentencePieceProcessor(model_file=P.default_model())
    texts = [t for t in ODD_TEXTS if "▁" not in t]
    _, got = _pieces(texts, dropout=0.0)
    assert [ids.tolist() for ids in got] == model.encode(texts)


def test_dropout_varies_repeats_and_decodes():
    texts = [*ODD_TEXTS, "international understanding " * 20]
    words, first = _pieces(texts, seed=1, dropout=0.3)
    _, again = _pieces(texts, seed=1, dropout=0.3)
    _, other = _pieces(texts, seed=2, dropout=0.3)
    assert all((a == b).all() for a, b in zip(first, again))
    assert first[-1].tolist() != other[-1].tolist()
    assert [P.decode_ids(ids, words) for ids in first] == texts


def test_full_dropout_leaves_characters():
    words, (ids,) = _pieces(["national park"], dropout=1.0)
    assert P.decode_ids(ids, words) == "national park"
    assert len(ids) >= len("national park")


def test_remembered_stretches_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, tokenizer = C.TextEncoder(path), Tokenizer.from_file(path)
    for text in [*ODD_TEXTS, "it's  'll do"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hashed_stretches_cover_every_n_gram_once():
    text = "ab " * 50_000
    buckets = np.concatenate(list(gram_buckets(text)))
    assert len(buckets) == 3 * len(text) - 3
    assert len(np.unique(buckets)) == 9
    assert not list(gram_buckets("")) and len(text_features("")[0]) == 0


def test_code_is_limited_and_decodes_from_checkpoints():
    random = np.random.default_rng(3)
    counts = np.sort(random.integers(1, 10**9, 700) ** 2 // 10**6 + 1)
    lengths = C.code_lengths(counts, 11)
    assert lengths.max() <= 11 and abs((2.0**-lengths).sum() - 1) < 1e-12
    code = C.Code(np.arange(700) * 3, lengths)
    sizes = np.array([1, 256, 257, 5000])
    ids = random.integers(0, 700, sizes.sum()) * 3
    payloads, checkpoints = code.encode(ids, sizes)
    assert [len(c) for c in checkpoints] == [1, 1, 2, 20]
    assert (code.decode(payloads, checkpoints, sizes) == ids).all()
    assert C.code_lengths(np.array([5])).tolist() == [1]


def test_repeated_words_cover_every_window_found_twice():
    words = [b"%d" % (i % 11) for i in range(30)] + [b"end"] + [b"x%d" % i for i in range(9)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert Q.repeated_words(words) == len(covered)
    assert Q.count_text("é# a\n\na\na".encode()) == (4, 5, 1, 3, 1, 0)
    assert Q.count_text(None) == (0,) * 6


def test_secrets_follow_constants_to_sensitive_names():
    # Made-up credentials for the test.
    text = 'KEY_A = "hG7fk29dLqpz"\nalias = KEY_A\ndb_password: alias\nnote: hello\ntoken=ab:token = "abcdef"'
    spans = [(kind, text[a:b]) for kind, a, b in S.find_secrets(text)]
    assert spans == [("literal", "hG7fk29dLqpz"), ("assign", 'token = "abcdef')]
    assert S.redact('é password = "abcdefgh" ok') == 'é [secret]" ok'
    assert S.find_secrets(None) == [] and S.redact(None) is None


def test_secrets_are_found_in_all_forms_of_assignment():
    # Made-up credentials for the test.
    secret = "hG7fk29dLqpz"
    forms = [
        'api_pwd: str = "%s"', 'let pwd: &str = "%s";', "let pwd: &'static str = \"%s\";", 'pwd: Optional[str] = "%s"',
        'const pwd: string | null = "%s"', 'var pwd string = "%s"', 'char pwd[] = "%s";', 'db_pwd = PW = "%s"', 'x = db_pwd = %s',
        "note: db_pwd = '%s'", "aws_pwd=/%s", "pwd =\n    '%s'", 'pwd = (\n    b"%s"\n)', 'pwd\n  = "%s"', "pwd:\n  %s\n", "pwd=\\\n  %s",
        "x=pwd=%s", 'pwd = """%s"""', 'items:\n  "pwd": "%s"', 'PW = K = "%s"\npwd = K', "pwd=%s= 'other text'", "pwd: %s=\n'k': 1",
    ]
    for form in forms:
        text = form % secret
        assert secret in "".join(text[a:b] for _, a, b in S.find_secrets(text)), form
        assert secret not in S.redact(text), form
    assert secret not in S.redact('password: string = "%s"' % secret)
    for text in ['colour: str = "%s"\ndef f(pwd: str): pass' % secret, "pwd://%s" % secret, 'pwd == "%s"' % secret, 'x = "pwd: %s"' % secret]:
        assert S.find_secrets(text) == [], text


def test_ordinary_settings_are_no_secrets():
    settings = [
        'sort_key = "customer_name"', "primary_key='customer_id_number'", 'key: "Mediterranean"', "auth: required", "auth_mode = OAuthClient",
        "public_key: 4fK29sLqpz77Xv", "partition_key=created_2024", 'key = "content-type"', "keyboard: qwertz12345a", "signature: Yours sincerely",
        "private: repository", "group_key = 'region9f3a'", "key: 2024-05-12", "cacheKey: userProfile2",
    ]
    for text in settings:
        assert S.find_secrets(text) == [], text
        assert S.redact(text) == text
    # Made-up credentials for the test.
    for form in ["key = '%s'", "auth: %s", "private_key=%s", "signingKey: '%s'", "request_signature = %s"]:
        text = form % "hG7fk29dLqpz"
        assert "hG7fk29dLqpz" not in S.redact(text), text


def test_stored_ids_read_back(spark, scratch):
    texts = ["one two", "", None, "one two", "three, don't\n\n  " * 900, "é中 \x1c½"]
    rows = [(7, texts[0]), (3, texts[1]), (5, texts[2]), (9, texts[3]), (1, texts[4]), (None, texts[5])]
    encode = C.text_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", encode("text").alias("ids"))
    wanted = sorted(encoded.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    found = C.read_ids(spark, C.write_ids(encoded, f"{scratch}/ids")).orderBy("start").collect()
    assert [(r.doc_id, bytes(r.ids)) for r in found] == [(r.doc_id, bytes(r.ids)) for r in wanted]
    counts = [len(r.ids) // 4 for r in wanted]
    assert [r.n_ids for r in found] == counts and [r.start for r in found] == [sum(counts[:i]) for i in range(len(counts))]


def test_no_ids_to_store(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, ids binary")
    assert C.read_ids(spark, C.write_ids(none, f"{scratch}/ids")).count() == 0
