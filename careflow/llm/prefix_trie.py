"""The trie of conversation openings: which conversations begin alike, and what a shared prefix saves.

A node is a distinct sequence of first turns.  Each conversation's prefixes get
digests that add up turn by turn.  Most prefixes belong to one conversation
only, so a count-min sketch of all digests screens them: an estimate of one is
proof, and everything below such a prefix is written out on the spot.  Only
prefixes that may be shared, and the first one of each tail, are shuffled and
grouped exactly.  The sketch is bounded (``MOST_CELLS``); a fuller one lets more
prefixes through to the grouping and changes no result.

Sums over subtrees need no walk over levels: a node is represented by its
smallest conversation, which then represents one unbroken run of nodes, so a
subtree's sum is the sum of its conversations' runs.

Odd input: turns are ordered by ``turn``, null first, then by role and text; a
null role or text is empty; repeated rows are turns of their own; texts of any
length count whole; an empty table has no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.text import mix
from careflow.session import materialize

# Each digest has one cell in each row of the sketch; cells count to two.
ROWS = 2
MOST_CELLS = 1 << 26
_CHUNK = 1 << 12
# Ids are joined to text in runs of this many, so no task holds a whole node's list.
_RUN_BITS = 12

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth: digests of the prefix and of its parent, length of the last text, whether it ends here."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("depth", F.row_number().over(ordered).cast("long"))
    key = ["depth", "role", "text"]
    turn = numbered.select("conv_id", "depth", F.char_length("text").cast("long").alias("chars"), F.xxhash64(*key).alias("h1"), F.xxhash64(F.lit("second"), *key).alias("h2"))
    root = conversations.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "h1", "h2")]).distinct()
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    digest = root.unionByName(turn).withColumns({h: F.bit_xor(h).over(by_depth) for h in ("h1", "h2")})
    return digest.withColumns({
        "p1": F.lag("h1").over(by_depth), "p2": F.lag("h2").over(by_depth), "ends": F.lead("depth").over(by_depth).isNull(),
    })


def _cells(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    h1, h2 = (batch.column(c).to_numpy().astype(np.uint64) for c in ("h1", "h2"))
    return [(mix(h1 + np.uint64(k) * h2) % np.uint64(width)).astype(np.int64) + k * width for k in range(ROWS)]


def _chunk_rows(numbers: Sequence[int], chunks: Sequence[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([c.tobytes() for c in chunks], pa.binary())], names=["chunk", "cells"])


def _count_with(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(ROWS * width, np.uint8)
        for b in batches:
            for at in _cells(b, width):
                seen, n = np.unique(at, return_counts=True)
                cells[seen] = np.minimum(cells[seen] + np.minimum(n, 2), 2)
        chunks = cells.reshape(-1, _CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        for some in np.array_split(used, len(used) // 1000 + 1):
            yield _chunk_rows(some, chunks[some])

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the chunks of all tasks, which arrive in order."""
    last, total = None, np.zeros(_CHUNK, np.uint8)
    for b in batches:
        for k, cells in zip(b.column("chunk").to_pylist(), b.column("cells")):
            if last is not None and k != last:
                yield _chunk_rows([last], [total])
                total = np.zeros(_CHUNK, np.uint8)
            last, total = k, np.minimum(total + np.frombuffer(cells.as_buffer(), np.uint8), 2)
    if last is not None:
        yield _chunk_rows([last], [total])


def _screen_with(sketch, width: int) -> Callable:
    """Marks prefixes proven to be of one conversation (``alone``) and those below such a prefix (``tail``)."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, conv, done = np.frombuffer(sketch.value, np.uint8), None, False
        for b in batches:
            if not b.num_rows:
                continue
            alone = np.min([cells[at] for at in _cells(b, width)], axis=0) == 1
            convs = b.column("conv_id").to_numpy()
            rows = np.arange(len(convs))
            first = np.maximum.accumulate(np.where(np.diff(convs, prepend=convs[0] - 1) != 0, rows, 0))
            proof = np.concatenate([[-1], np.maximum.accumulate(np.where(alone, rows, -1))[:-1]])
            tail = (proof >= first) | ((convs == conv) & done)
            conv, done = convs[-1], bool(tail[-1] or alone[-1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(alone), pa.array(tail)], names=[*b.schema.names, "alone", "tail"])

    return screen


def _screened(prefixes: DataFrame) -> DataFrame:
    spark, n = prefixes.sparkSession, prefixes.count()
    width = min(max(_CHUNK, 1 << (4 * n).bit_length()), MOST_CELLS // ROWS)
    parts = prefixes.select("h1", "h2").mapInArrow(_count_with(width), "chunk long, cells binary")
    merged = parts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merge, "chunk long, cells binary")
    sketch = np.zeros((ROWS * width // _CHUNK, _CHUNK), np.uint8)
    for chunk, cells in merged.collect():  # at most MOST_CELLS bytes
        sketch[chunk] = np.frombuffer(cells, np.uint8)
    shared = spark.sparkContext.broadcast(sketch.tobytes())
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in prefixes.schema) + ", alone boolean, tail boolean"
    by_conversation = prefixes.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return by_conversation.mapInArrow(_screen_with(shared, width), schema)


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's runs of ids, which arrive in order."""
    node, sha = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([sha.hexdigest()])], names=["h1", "h2", "ends_sha256"])

    for b in batches:
        for h1, h2, ids in zip(*(b.column(c).to_pylist() for c in ("h1", "h2", "ids"))):
            if (h1, h2) == node:
                sha.update(b",")
            else:
                if node:
                    yield row()
                node, sha = (h1, h2), hashlib.sha256()
            sha.update(ids.encode())
    if node:
        yield row()


def _ends(shared: DataFrame) -> DataFrame:
    """Checksum of the ids of the conversations that end at each node."""
    runs = shared.where("ends").groupBy("h1", "h2", F.shiftright("conv_id", _RUN_BITS).alias("run")).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("h1", "h2", "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return runs.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "run").mapInArrow(_hash_runs, "h1 long, h2 long, ends_sha256 string")


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _grouped(shared: DataFrame) -> DataFrame:
    """The nodes of the prefixes that were shuffled."""
    digest = ["h1", "h2"]
    nodes = materialize(shared.groupBy(*digest).agg(
        F.min(F.struct("conv_id", "ends")).alias("least"), F.min("depth").alias("depth"), F.min("p1").alias("p1"), F.min("p2").alias("p2"),
        F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"), F.every(F.col("ends") | F.col("alone")).alias("closed"),
    ).select(*digest, "least.*", "depth", "p1", "p2", "n_convs", "closed", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "nodes")
    runs = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("run_saved"), F.count_if("closed").alias("leaf"))
    below = shared.select(*digest, "conv_id", "depth").join(runs, "conv_id").groupBy(*digest).agg(
        F.sum("run_saved").alias("run_saved"), F.sum("leaf").alias("n_leaves"), F.count_if(F.col("top") == F.col("depth") + 1).alias("branches"),
    )
    run = Window.partitionBy("conv_id").orderBy("depth")
    placed = nodes.withColumns({"above": F.sum("saved").over(run) - F.col("saved"), "top": F.row_number().over(run) == 1})
    # A node at the top of its run has a parent that another conversation represents.
    parents = nodes.select(F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("above_conv"))
    tops = placed.where(F.col("top") & (F.col("depth") > 0)).select(*digest, "p1", "p2").join(parents, ["p1", "p2"]).select(*digest, "above_conv")
    full = placed.join(below, digest).join(tops, digest, "left").join(_ends(shared), digest, "left")
    return full.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above_conv", "conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + (~F.col("ends")).cast("long")).alias("n_children"), "n_leaves",
        (F.col("run_saved") - F.col("above")).alias("saved_tokens"), F.coalesce("ends_sha256", _sha(F.lit(""))).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), the textless root included.

    ``conversations`` (conv_id) may add conversations without turns.  A node is
    named by its smallest conversation and its depth.  Besides its parent it has
    the number of conversations, children and leaves below it, the characters
    that its subtree saves when each shared text is kept once, and a checksum of
    the ids of the conversations that end at it.
    """
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    prefixes = materialize(_prefixes(turns, known), "prefixes")
    screened = materialize(_screened(prefixes), "screened-prefixes")
    own, one = F.col("conv_id"), F.lit(1).cast("long")
    tails = screened.where("tail").select(
        "conv_id", "depth", own.alias("parent_conv_id"), one.alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), _sha(F.when(F.col("ends"), own.cast("string")).otherwise("")).alias("ends_sha256"),
    )
    return _grouped(screened.where("not tail")).unionByName(tails).select(*NODE)
