"""BPE ids of whole texts, put together from chunks that documents share.

A rolling hash over the last 32 bytes decides where a text is cut, so a
passage is cut alike wherever it stands and most of its chunks come up again in
other documents. Each worker process encodes such a chunk once and keeps its
ids, in bounded memory. A cut may fall inside a word, where the ids of the two
chunks differ from those of the whole text. Such a join is mended by encoding
it anew outwards from the cut until white space is reached on both sides: the
tokenizer never looks across white space, so from there on the chunks agree
with the whole text. A text without white space is one long join.

The tokenizer must treat ASCII white space as a border between words and give
it no ids, part ASCII letters from the marks around them (apostrophes aside),
and have a special token to stand between words that are encoded together.
A null text counts as empty and has no ids; repeated rows are encoded alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import read, stored, utf8_values

CHUNK_BITS = 9  # a cut every 512 bytes on average
BYTES_AT_ONCE = 2**20  # bytes hashed together
# Memory that a worker process spends on words and on chunks it knows; up to twice as much between two clean-ups.
WORD_MEMORY, CHUNK_MEMORY = 2**26, 2**24
ENTRY_BYTES = 200  # what a remembered key takes beside its own bytes
BYTE_VALUES = np.random.default_rng(32).integers(0, 2**32, 256, np.uint32)
BORDERS = re.compile(rb"(\S*)\s(?:(.*)\s)?(\S*)", re.DOTALL)
# Words without the ASCII marks around them, but for apostrophes, which may belong to them.
MARK = rb"[!-&(-/:-@\[-`{-~]"
WORD = re.compile(rb"[A-Za-z]+(?=%b|\s|\Z)|%b+(?=[A-Za-z\s]|\Z)|\S+" % (MARK, MARK))


def cut_places(data: bytes) -> list[int]:
    """Places where the hash of the 32 bytes before them starts with ``CHUNK_BITS`` zero bits."""
    found = []
    for start in range(0, len(data), BYTES_AT_ONCE):
        before = min(start, 31)
        hashes = BYTE_VALUES[np.frombuffer(data, np.uint8, min(BYTES_AT_ONCE, len(data) - start) + before, start - before)]
        for step in (1, 2, 4, 8, 16):  # each round doubles the bytes that a hash covers
            hashes[step:] += hashes[:-step] << np.uint32(step)
        places = np.flatnonzero(hashes >> np.uint32(32 - CHUNK_BITS) == 0) + 1
        found += (places[places > before] + start - before).tolist()
    return found


class Recent(dict):
    """A dictionary in bounded memory: what was not asked for since the last clean-up goes first."""

    def __init__(self, limit: int):
        self.limit, self.size, self.older = limit, 0, {}

    def __missing__(self, key: bytes):
        value = self.older.pop(key)
        self.keep(key, value)
        return value

    def __contains__(self, key: object) -> bool:
        return dict.__contains__(self, key) or key in self.older

    def keep(self, key: bytes, value, extra: int = 0) -> None:
        self[key] = value
        self.size += len(key) + extra + ENTRY_BYTES

    def tidy(self) -> None:
        """Call between two texts, when no key is awaited."""
        if self.size > self.limit:
            self.older, self.size = dict(self), 0
            self.clear()


class ChunkEncoder:
    """Encodes and decodes whole texts with the tokenizer of ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.border, self.border_text = next((i, token.content) for i, token in special.items())
        self.special = [token.content.encode() for token in special.values()]
        capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        self.ignores_case = self.ids(" ".join(capitals)).tolist() == self.ids(" ".join(capitals.lower())).tolist()
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.words = Recent(WORD_MEMORY)
        self.chunks = Recent(CHUNK_MEMORY)

    def ids(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        """Encodes words together, with a special token between them."""
        ids = self.ids(self.border_text.join([word.decode() for word in words]))
        ends = np.append(np.flatnonzero(ids == self.border), len(ids)) * 4
        starts, data = [0, *(ends[:-1] + 4).tolist()], ids.tobytes()
        for word, start, end in zip(words, starts, ends.tolist()):
            self.words.keep(word, data[start:end])

    def word(self, word: bytes) -> bytes:
        """The ids of text without white space."""
        if word and word not in self.words:
            self.words.keep(word, self.ids(word.decode()).tobytes())
        return self.words[word] if word else b""

    def encode(self, data: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian 32-bit integers."""
        text, data = data, data.lower() if self.ignores_case else data
        if any(token in data for token in self.special):
            return self.ids(text.decode()).tobytes()
        places = cut_places(data)
        chunks = [data[start:end] for start, end in zip([0, *places], [*places, len(data)])]
        fresh = {chunk: parted(chunk) for chunk in chunks if chunk not in self.chunks}
        unknown = {word for _, inner, _ in fresh.values() for word in inner or () if word not in self.words}
        if unknown:
            self.learn(list(unknown))
        for chunk, (head, inner, tail) in fresh.items():
            ids = None if inner is None else b"".join(map(self.words.__getitem__, inner))
            self.chunks.keep(chunk, (head, ids, tail), len(ids or b""))
        parts, join = [], []
        for chunk in chunks:
            head, ids, tail = self.chunks[chunk]
            join.append(head)
            if ids is not None:  # white space on both sides of the join
                parts += [self.word(b"".join(join)), ids]
                join = [tail]
        parts.append(self.word(b"".join(join)))
        self.words.tidy()
        self.chunks.tidy()
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """The text of ids; without a decoder of its own a tokenizer puts spaces between its tokens."""
        found = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join(map(self.names.__getitem__, found))
        return self.tokenizer.decode(found, skip_special_tokens=False)


def parted(chunk: bytes) -> tuple[bytes, list[bytes] | None, bytes]:
    """What stands before the first white space, the words after it, and what stands behind the last white space.

    A chunk without white space has no words of its own, only a beginning.
    """
    borders = BORDERS.fullmatch(chunk)
    if not borders:
        return chunk, None, b""
    return borders[1], WORD.findall(borders[2] or b""), borders[3]


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of this process; later tasks start with what it knows."""
    return ChunkEncoder(tokenizer_file)


def encode_texts(tokenizer_file: str):
    """A column function from texts to their ids, as little-endian 32-bit integers."""

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(tokenizer_file)
        for texts in batches:
            yield pa.array([encoder.encode(text or b"") for text in utf8_values(texts)], pa.binary())

    return encode


def decode_ids(tokenizer_file: str):
    """A column function from ids, as made by ``encode_texts``, to text."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(tokenizer_file)
        for ids in batches:
            yield pa.array([None if value.as_py() is None else encoder.decode(value.as_py()) for value in ids], pa.string())

    return decode


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document of the table folder, decodes the ids and describes both."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = stored(read(spark, root, "documents").select("doc_id", encode_texts(file)("text").alias("ids")), "ids")
    decoded = encoded.select("doc_id", "ids", decode_ids(file)("ids").alias("text"))
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
