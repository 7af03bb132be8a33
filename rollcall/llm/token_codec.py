"""Token ids of a corpus as Huffman-coded blocks that decode on their own.

The ids of all documents are counted once. A length-limited canonical Huffman
code follows from the counts, so a file needs only the code length of each id.
Every document is a block: its bits start on a byte, and the bit offset of
every 256th id is kept as a checkpoint. Decoding looks several bits up in one
table and runs from all checkpoints of a batch at once.

A stored corpus is a folder of Parquet tables:

* ``lengths``: ``id``, ``bits``, the code length of each id in use;
* ``blocks``: ``part``, ``doc_id``, ``before`` (ids earlier in the part),
  ``n_ids``, ``checkpoints`` and ``payload``, in ascending ``doc_id`` order.

A null text counts as empty. Null document ids come first, and rows that repeat
an id stay, ordered by their payload.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import read, stored
from rollcall.session import scratch_path

END_ID = 0
STEP = 256  # ids between two checkpoints
IDS_AT_ONCE = 2**19  # ids packed or unpacked together, but for longer documents
KNOWN_CHARACTERS = 2**23
# Byte-level tokens never cross the borders of these pieces. A plain piece is one word of letters or one run of
# symbols, with the space before it. Others run to the next white space and may hold several words.
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ"
SYMBOLS = r"!-&(-/:-@\[-`{-~"  # of ASCII; the apostrophe may belong to a word
SPACE = "\u0120"  # how the vocabulary spells a space
PLAIN = re.compile(f" ?(?:[{LETTERS}]+|[{SYMBOLS}]+)")
# Unlike Python, the tokenizer takes the separators 1C to 1F for symbols.
PIECE = re.compile(
    rf" ?[{LETTERS}]+(?=[{SYMBOLS}\s]|\Z)| ?[{SYMBOLS}]+(?=[{LETTERS}0-9\s]|\Z)"
    r"| ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+"
)


class KnownPieces(dict):
    """Ids of pieces, encoded when they are first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.size = 0
        # The vocabulary spells bytes as visible characters: printable ones of Latin-1 as they are, the others from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)).difference(visible))
        self.spelling = {byte: 0x100 + i for i, byte in enumerate(hidden)}

    def ids(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece):  # one word, so the model's merges are all there is to do
            spelled = piece.replace(" ", SPACE) if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)
            found = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(spelled)])
        else:
            found = self.ids(piece)
        self[piece] = found
        self.size += len(piece)
        return found


class TextEncoder:
    """Ids of whole texts as 32-bit integers; the ids of words are remembered, in bounded memory."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = KnownPieces(self.tokenizer)

    def encode(self, text: str) -> bytes:
        if self.known.size > KNOWN_CHARACTERS:
            self.known = KnownPieces(self.tokenizer)
        if any(token in text for token in self.special):
            return self.known.ids(text)
        return b"".join(map(self.known.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process; later tasks start with the words it knows."""
    return TextEncoder(tokenizer_file)


def text_ids(tokenizer_file: str, end_id: int = END_ID):
    """A column function from text to its ids and ``end_id``, as little-endian 32-bit integers."""

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, end = text_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for texts in batches:
            yield pa.array([encoder.encode(text.as_py() or "") + end for text in texts], pa.binary())

    return encode


def code_lengths(counts: np.ndarray, longest: int = 18) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive ``counts``, by package-merge.

    Packages pair up the cheapest items of the level below; the first ``2n - 2``
    items of the last level make the code, and an id is as long as it is often in them.
    """
    count = len(counts)
    if count == 1:
        return np.ones(1, np.int64)
    longest = max(longest, int(count - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(count, bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        is_leaf.append(rank < count)
    lengths, taken = np.zeros(count, np.int64), 2 * count - 2
    for leaf in reversed(is_leaf):
        ids = int(leaf[:taken].sum())
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    result = np.empty(count, np.int64)
    result[order] = lengths
    return result


class Code:
    """The canonical code of ``ids`` with the given ``lengths``: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(lengths[-1])
        spans = 1 << (self.width - lengths)
        self.codes = np.zeros(ids.max() + 1, np.int64)
        self.lengths = np.zeros(ids.max() + 1, np.int64)
        self.codes[ids] = (np.cumsum(spans) - spans) >> (self.width - lengths)
        self.lengths[ids] = lengths
        filled = np.zeros(2**self.width - spans.sum(), np.int64)
        self.ids_at = np.append(np.repeat(ids, spans), filled).astype(np.uint32)
        self.lengths_at = np.append(np.repeat(lengths, spans), filled + 1).astype(np.int64)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Payload and checkpoints of each document; ``ids`` holds their ids in a row, ``counts`` how many each has."""
        lengths = self.lengths[ids]
        ends = np.cumsum(counts)
        firsts = ends - counts
        bits = np.append(0, np.cumsum(lengths))
        sizes = (bits[ends] - bits[firsts] + 7) // 8
        bases = np.cumsum(sizes) - sizes
        inside = bits[:-1] - np.repeat(bits[firsts], counts)  # bit offset in the document
        at = inside + np.repeat(bases * 8, counts)
        words = np.zeros(int(sizes.sum()) // 4 + 2, np.uint64)  # 32 bits each
        place, shift = at >> 5, 64 - (at & 31) - lengths
        value = self.codes[ids].astype(np.uint64) << shift.astype(np.uint64)
        starts = np.flatnonzero(np.append(True, np.diff(place) > 0))
        sums = np.bitwise_or.reduceat(value, starts)
        words[place[starts]] |= sums >> np.uint64(32)
        words[place[starts] + 1] |= sums & np.uint64(0xFFFFFFFF)
        data = words.astype(">u4").tobytes()
        payloads = [data[base : base + size] for base, size in zip(bases.tolist(), sizes.tolist())]
        return payloads, [inside[first:end:STEP] for first, end in zip(firsts.tolist(), ends.tolist())]

    def decode(self, payloads: list[bytes], checkpoints: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """The ids of all documents in a row, read from all checkpoints side by side."""
        sizes = np.array([len(p) for p in payloads])
        data = np.frombuffer(b"".join(payloads) + b"\0" * 8, np.uint8).astype(np.uint32)
        ahead = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        lanes = [len(c) for c in checkpoints]
        at = np.concatenate(checkpoints).astype(np.int64) + np.repeat((np.cumsum(sizes) - sizes) * 8, lanes)
        ids = np.empty((STEP, len(at)), np.uint32)
        last = len(ahead) * 8 - 1
        for i in range(STEP):
            code = (ahead[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            ids[i] = self.ids_at[code]
            at = np.minimum(at + self.lengths_at[code], last)
        ends = np.cumsum(lanes)
        used = np.full(len(at), STEP)
        used[ends - 1] = counts - (np.array(lanes) - 1) * STEP
        return ids.T[np.arange(STEP) < used[:, None]]


def stretches(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that each stretch holds about ``IDS_AT_ONCE`` ids."""
    for batch in batches:
        groups = np.cumsum(sizes(batch)) // IDS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def write_ids(encoded: DataFrame, path: str) -> str:
    """Stores ``(doc_id, ids)`` as described above; ``ids`` are non-empty 32-bit integers from ``text_ids``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"))
            if len(new) > len(found):
                new, found = found, new
            found[: len(new)] += new
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()  # one row per id of the vocabulary
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    lengths = code_lengths(n) if len(n) else n.astype(np.int64)
    table = encoded.sparkSession.createDataFrame(pa.table({"id": ids.astype(np.int64), "bits": lengths.astype(np.int64)}))
    table.coalesce(1).write.parquet(f"{path}/lengths")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths) if len(ids) else None
        for batch in stretches(batches, lambda batch: pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False) // 4):
            values = [v.as_py() for v in batch.column("ids")]
            counts = np.array([len(v) // 4 for v in values])
            payloads, checkpoints = code.encode(np.frombuffer(b"".join(values), "<u4"), counts) if values else ([], [])
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(checkpoints, pa.list_(pa.int64())), pa.array(payloads, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_ids", "checkpoints", "payload"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            counts = batch.column("n_ids").to_numpy()
            before = total + np.cumsum(counts) - counts
            total += int(counts.sum())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(before, pa.int64())], names=[*batch.schema.names, "before"])

    schema = "doc_id long, n_ids long, checkpoints array<long>, payload binary"
    # Stored, because dealing rows by range reads them twice.
    rows = stored(encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(pack, schema), "packed")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "payload").mapInArrow(number, schema + ", before long")
    rows.select(F.spark_partition_id().alias("part"), "doc_id", "before", "n_ids", "checkpoints", "payload").write.parquet(f"{path}/blocks")
    return path


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_ids, ids)`` from a stored corpus; ``start`` counts the ids of all documents before."""
    blocks = spark.read.parquet(f"{path}/blocks")
    table = spark.read.parquet(f"{path}/lengths").toArrow()
    ids, lengths = table["id"].to_numpy(), table["bits"].to_numpy()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths) if len(ids) else None
        for batch in stretches(batches, lambda batch: batch.column("n_ids").to_numpy()):
            counts = batch.column("n_ids").to_numpy()
            values = []
            if len(counts):
                checkpoints = [c.values.to_numpy() for c in batch.column("checkpoints")]
                found = code.decode([p.as_py() for p in batch.column("payload")], checkpoints, counts)
                values = [part.astype("<u4").tobytes() for part in np.split(found, np.cumsum(counts)[:-1])]
            columns = [*(batch.column(c) for c in ("part", "doc_id", "before", "n_ids")), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "before", "n_ids", "ids"])

    # One row per part of the file, in order: their sums run in a single small task.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("offset"))
    rows = blocks.mapInArrow(unpack, "part int, doc_id long, before long, n_ids long, ids binary")
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_ids", "ids")


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and stores every document, then reads the stored ids back and describes them."""
    encode = text_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = stored(read(spark, root, "documents").select("doc_id", encode("text").alias("ids")), "ids")
    rows = read_ids(spark, write_ids(encoded, scratch_path(spark, "tokens")))
    return rows.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
