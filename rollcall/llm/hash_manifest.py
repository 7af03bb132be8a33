"""A manifest of a dataset: one hash tree over all rows, with a witness for each row.

Every row is a leaf. The leaves of a source, in ascending ``doc_id`` order, form
a tree in which up to three neighbours become one node; the roots of all
sources, in byte order of their names, form the tree above them. A witness
holds the neighbours on the way from a leaf to the root, so one row can be
checked against the root without the others.

Trees grow by appending. A node that is appended joins the open run of its
level; when a run is full, each leaf below its nodes gets the node's neighbours
as the next step of its witness, and the new node is appended one level higher.
Tasks do this for aligned blocks of leaves side by side. The root of a block is
then an append to the tree of its source, whose steps extend the witnesses of the
whole block, and so on until one root is left.

Null values have their own mark, and a null source is a source. Rows that share
an id are ordered by their hash, so a manifest does not depend on how rows
are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.tables import stored

FAN_OUT = 3
BLOCK_LEVELS = 7  # a block holds 3^7 leaves
BLOCK = FAN_OUT**BLOCK_LEVELS
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
STEPS = T.ArrayType(T.StructType().add("before", "string").add("after", "string"))


def row_hash(columns: list[str] = COLUMNS) -> Column:
    """The hash of a row: each value as ``size:value`` in UTF-8, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in columns]
    parts = [F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


class GrowingTree:
    """The hash tree of one block; ``steps`` holds a witness for each leaf appended so far."""

    def __init__(self, levels: int):
        self.levels, self.root = levels, None
        self.open: list[list[tuple[str, int, int]]] = [[] for _ in range(levels)]
        self.steps: list[list[dict[str, str]]] = []

    def append(self, leaf: str) -> None:
        self.steps.append([])
        self._add(0, leaf, len(self.steps) - 1, len(self.steps))

    def _add(self, level: int, node: str, first: int, end: int) -> None:
        if level == self.levels:
            self.root = node
            return
        self.open[level].append((node, first, end))
        if len(self.open[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            step = {"before": "".join(nodes[:place]), "after": "".join(nodes[place + 1 :])}
            for leaf in range(first, end):
                self.steps[leaf].append(step)
        self._add(level + 1, hashlib.sha256("".join(nodes).encode()).hexdigest(), run[0][1], run[-1][2])

    def close(self) -> str:
        """Completes the runs that are still open and returns the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.root


def with_fields(rows: DataFrame, **fields: T.DataType) -> T.StructType:
    """The schema of ``rows`` with further fields."""
    return T.StructType([*rows.schema.fields, *(T.StructField(name, kind) for name, kind in fields.items())])


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, their position from 0 in their ``tree``, and ``size``, the tree's number of nodes."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, place = None, -1
        for batch in batches:
            places = []
            for other in batch.column("tree").to_pylist():
                tree, place = other, place + 1 if other == tree and place >= 0 else 0
                places.append(place)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=[*batch.schema.names, "place"])

    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = ranged.mapInArrow(number, with_fields(nodes, place=T.LongType())).withColumn("part", F.spark_partition_id())
    numbered = stored(numbered, "placed")
    # One row for each tree and partition that it reaches.
    runs = numbered.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    runs = runs.select(F.col("tree").alias("t"), F.col("part").alias("p"), before.alias("before"), F.sum("n").over(whole).alias("size"))
    joined = numbered.join(runs, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
    return joined.withColumn("place", F.col("place") + F.col("before")).drop("t", "p", "part", "before")


def height(size: Column) -> Column:
    """Levels of a tree with ``size`` leaves."""
    levels = F.lit(0)
    for level in range(1, 40):
        levels = levels + (size > F.lit(FAN_OUT ** (level - 1))).cast("int")
    return levels


def grown_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``levels``, ``hash``) with ``steps`` and ``top``, the witness in their block and its root."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block, tree = [], None, None

        def finished() -> pa.RecordBatch:
            top = tree.close()
            columns = [pa.concat_arrays([part.column(i) for part in rows]) for i in range(rows[0].num_columns)]
            steps = pa.array(tree.steps, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
            return pa.RecordBatch.from_arrays([*columns, steps, pa.array([top] * len(steps))], names=[*rows[0].schema.names, "steps", "top"])

        for batch in batches:
            keys = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist()))
            hashes, levels = batch.column("hash").to_pylist(), batch.column("levels").to_pylist()
            start = 0
            for i, key in enumerate(keys):
                if key != block or tree is None:
                    if i > start:
                        rows.append(batch.slice(start, i - start))
                    if tree is not None:
                        yield finished()
                    rows, block, tree, start = [], key, GrowingTree(min(levels[i], BLOCK_LEVELS)), i
                tree.append(hashes[i])
            if len(keys) > start:
                rows.append(batch.slice(start))
        if tree is not None:
            yield finished()

    blocked = nodes.withColumn("block", F.expr(f"place div {BLOCK}"))
    schema = with_fields(blocked, steps=STEPS, top=T.StringType())
    return blocked.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(grow, schema)


def witnessed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` (``tree``, ``hash`` and any others) with ``steps``, their witness, and ``root``, the root of their tree."""
    nodes = placed(nodes, order).withColumn("levels", height(F.col("size"))).drop("size")
    layers = [stored(grown_blocks(nodes), "blocks")]
    levels = nodes.agg(F.max("levels")).first()[0] or 0
    while levels > BLOCK_LEVELS:
        levels -= BLOCK_LEVELS
        tops = layers[-1].where(F.col("place") % BLOCK == 0)
        left = F.greatest(F.col("levels") - BLOCK_LEVELS, F.lit(0)).alias("levels")
        layers.append(stored(grown_blocks(tops.select("tree", F.col("block").alias("place"), left, F.col("top").alias("hash"))), "blocks"))
    above = layers.pop().withColumnRenamed("top", "root")
    while layers:
        upper = above.select(F.col("tree").alias("t"), F.col("place").alias("b"), F.col("steps").alias("further"), "root")
        below = layers.pop().join(upper, F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b")))
        above = below.withColumn("steps", F.concat("steps", "further")).drop("t", "b", "further", "top")
    return above.drop("place", "levels", "block")


def manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (``doc_id``, ``source``, ``leaf`` from ``row_hash``, and any others).

    Adds ``subroot``, the root of the row's source, ``root``, the same for all rows, and ``steps``, the
    witness from the leaf to the root: for each level what stands before and after the node in its run.
    """
    leaves = stored(leaves.withColumnsRenamed({"source": "tree", "leaf": "hash"}), "leaves")
    rows = witnessed(leaves, ["doc_id", "hash"])
    rows = stored(rows.withColumnsRenamed({"tree": "source", "hash": "leaf", "root": "subroot"}), "sources")
    sources = rows.select("source", F.col("subroot").alias("hash")).distinct()
    upper = witnessed(sources.select(F.lit(0).alias("tree"), "source", "hash"), ["source"])
    upper = upper.select(F.col("source").alias("s"), F.col("steps").alias("further"), "root")
    joined = rows.join(upper, F.col("source").eqNullSafe(F.col("s")))
    return joined.withColumn("steps", F.concat("steps", "further")).drop("s", "further")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its witness; another leaf leads to another root."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def witness_hash(steps: Column) -> Column:
    """One hash over all neighbours of a witness, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)
