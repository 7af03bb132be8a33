"""SentencePiece BPE encoding with seeded merge-dropout, and its lossless decoding.

A BPE encoder keeps an agenda of possible merges and always takes the best one.
With dropout, a merge that comes up is skipped with a given chance, so the same
word is cut in different ways. The choice is a keyed hash, not a random draw:
the same seed gives the same pieces on every run, retry and cluster.

Characters outside the vocabulary become byte pieces, and so does a literal
U+2581, the model's own space mark. Every text therefore decodes to itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import read

SPACE = "▁"
NONE = np.int32(2**31 - 1)  # rank of a pair that does not merge
SLICE = 40_000  # words merged at a time
GROUP = 2_000_000  # characters of documents held as arrays at a time
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PairTable:
    """Maps pairs of adjacent piece ids to the merged piece, for whole arrays at once.

    Most pairs have a slot of the large table to themselves; the rest share
    none in the small one, whose multiplier is searched for.
    """

    LARGE, SMALL = 20, 18

    def __init__(self, pairs: dict[int, int]):
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        pieces = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys, ODD, self.LARGE)
        first = np.zeros(len(keys), bool)
        first[np.unique(slots, return_index=True)[1]] = True
        self.large = self._table(slots[first], keys[first], pieces[first], self.LARGE)
        keys, pieces = keys[~first], pieces[~first]
        self.odd = ODD
        while len(np.unique(slots := self._slots(keys, self.odd, self.SMALL))) < len(keys):
            self.odd += np.uint64(2)
            self.odd = mix(np.array([self.odd]))[0] | np.uint64(1)
        self.small = self._table(slots, keys, pieces, self.SMALL)

    @staticmethod
    def _slots(keys: np.ndarray, odd: np.uint64, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * odd) >> np.uint64(64 - bits)).astype(np.int64)

    @staticmethod
    def _table(slots, keys, pieces, bits: int) -> tuple[np.ndarray, np.ndarray]:
        found, merged = np.full(2**bits, -1, np.int64), np.full(2**bits, -1, np.int32)
        found[slots], merged[slots] = keys, pieces
        return found, merged

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged piece of each pair, -1 where there is none. Negative symbols never merge."""
        keys = (left.astype(np.int64) << 20) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slots(keys, ODD, self.LARGE)
        pieces = self.large[1][slots]
        other = np.flatnonzero(self.large[0][slots] != keys)
        rest = keys[other]
        slots = self._slots(rest, self.odd, self.SMALL)
        pieces[other] = np.where(self.small[0][slots] == rest, self.small[1][slots], np.int32(-1))
        return pieces


class Vocabulary:
    """Pieces, merge order and bytes of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = {i for i in range(len(names)) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        ids = {name: i for i, name in enumerate(names) if i not in special}
        if any("\n" in name or SPACE in name.lstrip(SPACE) for name in ids):
            raise ValueError(f"{model_file} has pieces that cross words; it cannot be encoded word by word")
        scores = np.array([-model.get_score(i) for i in range(len(names))])
        self.rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        cuts = ((name, i, k) for name, i in ids.items() for k in range(1, len(name)))
        self.pairs = PairTable({(ids[n[:k]] << 20) | ids[n[k:]]: i for n, i, k in cuts if n[:k] in ids and n[k:] in ids})
        # Characters without a piece keep their code point as a negative symbol; so does a literal space mark.
        self.symbols = -1 - np.arange(0x110000, dtype=np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.symbols[ord(" " if name == SPACE else name)] = i
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        single = dict(zip(self.byte_ids.tolist(), (bytes([b]) for b in range(256))))
        self.bytes = [single.get(i, b"" if i in special else n.replace(SPACE, " ").encode()) for i, n in enumerate(names)]


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def merge_words(symbols: np.ndarray, keys: np.ndarray, starts: np.ndarray, words: Vocabulary, dropout: float) -> np.ndarray:
    """Runs the merge agendas of many words side by side; returns which symbols remain.

    ``symbols`` is changed in place. Each round takes the best merge of every
    word, the leftmost of equals. A merge is kept off the agenda when the hash
    of its place (``keys``) and piece falls below ``dropout``, which is the
    same as skipping it when its turn comes. Words are taken in slices that
    fit the processor's cache; the few long ones left over finish together.
    """
    limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
    remains = np.ones(len(symbols), bool)

    def offer(state, left: np.ndarray) -> None:
        at, current, _, merged, rank, _ = state
        piece = words.pairs.find(current[left], current[left + 1])
        if limit:
            piece[mix(keys[at[left]] + piece.astype(np.uint64) * ODD) < limit] = -1
        merged[left] = piece
        rank[left] = np.where(piece < 0, NONE, words.rank[piece])

    def play(state, until: int):
        while len(state[-1]) > until:
            at, current, last, merged, rank, lengths = state
            best = np.minimum.reduceat((rank.astype(np.int64) << 32) | np.arange(len(rank)), np.cumsum(lengths) - lengths)
            live = (best >> 32) < NONE
            left = best[live] & 0xFFFFFFFF
            current[left] = merged[left]
            last[left] = last[left + 1]
            symbols[at[left]] = merged[left]
            remains[at[left + 1]] = False
            keep = np.repeat(live, lengths)
            keep[left + 1] = False
            kept = np.flatnonzero(keep)
            state = (*(column[kept] for column in state[:-1]), lengths[live] - 1)
            last, rank = state[2], state[4]
            left = np.searchsorted(kept, left)
            rank[left] = NONE
            before = left[left > 0] - 1
            offer(state, np.concatenate([left[~last[left]], before[~last[before]]]))
        return state

    bounds = np.append(starts, len(symbols))
    rest = []
    for first in range(0, len(starts), SLICE):
        cut = bounds[first : first + SLICE + 1]
        at = np.arange(cut[0], cut[-1])
        last = np.zeros(len(at), bool)
        last[cut[1:] - cut[0] - 1] = True
        state = (at, symbols[at], last, np.full(len(at), -1, np.int32), np.full(len(at), NONE), np.diff(cut))
        offer(state, np.flatnonzero(~last))
        rest.append(play(state, SLICE // 50))
    play(tuple(map(np.concatenate, zip(*rest))), 0)
    return remains


def encode_texts(texts: list[str], words: Vocabulary, seed: int = 0, dropout: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and the number of ids of each. An empty text has none.

    The keys of a text depend on the seed and its own characters, so copies of
    a text are cut alike and equal words within a text are not.
    """
    codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    sizes = np.array([len(t) + 1 if t else 0 for t in texts])
    ends = np.cumsum(sizes)
    begins = (ends - sizes)[sizes > 0]
    offset = np.arange(len(codes), dtype=np.uint64) - np.repeat(begins, sizes[sizes > 0]).astype(np.uint64)
    own = np.add.reduceat(mix(codes + (offset << np.uint64(21))), begins)
    keys = mix(np.repeat(own, sizes[sizes > 0]) + np.uint64(seed * int(ODD) % 2**64)) + offset * ODD
    space, line = codes == 32, codes == 10
    starts = line.copy()
    starts[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
    starts[begins] = True
    starts = np.flatnonzero(starts)
    symbols = words.symbols[codes]
    remains = merge_words(symbols, keys, starts, words, dropout)
    bare = remains & (symbols < 0)
    widths = remains.astype(np.int64)
    widths[bare] += (codes[bare] > 0x7F).astype(np.int64) + (codes[bare] > 0x7FF) + (codes[bare] > 0xFFFF)
    ids = np.repeat(symbols, widths)
    first = np.cumsum(widths) - widths
    for code in np.unique(codes[bare]).tolist():
        places = first[bare & (codes == code)]
        for i, byte in enumerate(chr(code).encode()):
            ids[places + i] = words.byte_ids[byte]
    totals = np.append(0, np.cumsum(widths))
    return ids, totals[ends] - totals[ends - sizes]


def decode_ids(ids: np.ndarray, words: Vocabulary) -> str:
    """The text of a list of piece ids, without the space that encoding puts in front."""
    return b"".join(map(words.bytes.__getitem__, ids.tolist()))[1:].decode()


def encode_pieces(model_file: str, seed: int = 0, dropout: float = 0.1):
    """A column function from text to piece ids. Null text gives null; ``dropout=0`` gives the model's usual pieces."""

    def grouped(texts: pa.Array) -> Iterator[list[str]]:
        group, size = [], 0
        for text in texts:
            group.append(text.as_py() or "")
            size += len(group[-1])
            if size >= GROUP:
                yield group
                group, size = [], 0
        yield group

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(model_file)
        for texts in batches:
            parts = [encode_texts(group, words, seed, dropout) for group in grouped(texts)]
            offsets = np.append(0, np.cumsum(np.concatenate([counts for _, counts in parts]))).astype(np.int32)
            ids = pa.array(np.concatenate([ids for ids, _ in parts]))
            yield pa.ListArray.from_arrays(pa.array(offsets), ids, mask=texts.is_null())

    return encode


def decode_pieces(model_file: str):
    """A column function from piece ids back to text. Null gives null."""

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(model_file)
        for lists in batches:
            yield pa.array([decode_ids(ids.values.to_numpy(), words) if ids.is_valid else None for ids in lists], pa.string())

    return decode


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_file: str | None = None, **options) -> DataFrame:
    """One row per document: ``doc_id``, its ``pieces`` and ``n_pieces``. Repeated rows stay."""
    encode = encode_pieces(model_file or default_model(), **options)
    return documents.select("doc_id", encode("text").alias("pieces")).withColumn("n_pieces", F.size("pieces").cast("long"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as varied pieces, with a digest of the text they decode to and whether it is the original."""
    model = default_model()
    rows = read(spark, root, "documents").select("doc_id", "text", encode_pieces(model)("text").alias("pieces"))
    rows = rows.withColumn("decoded", decode_pieces(model)("pieces"))
    return rows.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        "pieces",
        F.sha2("decoded", 256).alias("text_sha256"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )
