"""Near-copies among documents: banded MinHash, odd sketches, exact confirmation.

A text's set is its distinct runs of five words, with A-Z in lower case; fewer
words count as one run, and a text without words has an empty set and no link.
Two texts are linked if at least 75 % of the runs they hold together are
shared.  Groups are the connected components of the links.

1. Texts with equal sets are one group at once; only one of them goes on.
2. ``BANDS`` bands of ``ROWS`` MinHash samples give bucket keys.  Two linked
   sets miss each other in every band with a chance below 1 in 100,000.
3. All samples are folded into a bitmap by parity.  The XOR of two bitmaps
   tells how many samples differ, and pairs that clearly cannot be linked are
   dropped; the bound lies four and a half deviations beyond a link.
4. Pairs that remain are confirmed on their full sets.

Buckets are not expanded into all pairs.  Each member is first compared with
the smallest one; afterwards only members that are still in different groups
are compared with each other, so no link between groups is missed.  Large
families of texts just below the threshold would leave many such pairs, so
these members get a second, finer bitmap of ``FINE_SAMPLES`` samples.

Odd input: null texts are empty; an empty table gives an empty result; other
columns are ignored.  ``doc_id`` must identify a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.operators.components import components
from careflow.llm.text import Texts, mix, slices, windows
from careflow.session import bounded_broadcast, cut_lineage, materialize

SHINGLE = 5
MIN_PERCENT = 75
BANDS, ROWS = 45, 5
SKETCH_WORDS, MAX_DIFFERING_BITS = 8, 140
FINE_SAMPLES, FINE_WORDS, MAX_FINE_BITS = 2048, 64, 952

_SAMPLES = BANDS * ROWS
_FACTORS = (mix(np.arange(1, FINE_SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_BLOCK = 256
_IDS_TO_BROADCAST = 1_000_000


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    t = Texts(column, lower=True)
    words = t.words()
    hashes = t.hashes(words)
    at, runs = windows(words.doc, hashes, SHINGLE)
    n = np.arange(len(t) + 1)
    run_from, word_from = np.searchsorted(words.doc[at], n), np.searchsorted(words.doc, n)
    out = []
    for i in range(len(t)):
        if run_from[i + 1] > run_from[i]:
            out.append(np.unique(runs[run_from[i] : run_from[i + 1]]))
        else:
            few = hashes[word_from[i] : word_from[i + 1]]
            out.append(windows(np.zeros(len(few)), few, len(few))[1] + np.uint64(len(few)) if len(few) else few)
    return out


def minhashes(sets: list[np.ndarray], samples: int = _SAMPLES) -> np.ndarray:
    """One row of minima for each set; all ones for an empty set."""
    out, factors = np.full((len(sets), samples), 0xFFFFFFFF, dtype=np.uint32), _FACTORS[:samples, None]
    for row, s in zip(out, sets):
        values = (s >> np.uint64(32)).astype(np.uint32)
        for k in range(0, len(values), _BLOCK):
            np.minimum(row, (factors * values[None, k : k + _BLOCK]).min(axis=1), out=row)
    return out


def odd_sketches(samples: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity bitmaps of the samples, ``words`` 64-bit integers a row."""
    n, bits = len(samples), words * 64
    place = mix(samples.astype(np.uint64) | (np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    odd = np.bincount((place + np.arange(n, dtype=np.uint64)[:, None] * np.uint64(bits)).ravel().astype(np.int64), minlength=n * bits) & 1
    return np.packbits(odd.astype(np.uint8).reshape(n, bits), axis=1).view(np.int64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One bucket key for each band of a row."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS)).copy()
    for k in range(ROWS):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + samples[:, k::ROWS]
    return mix(keys).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows * width + 1, width, dtype=np.int32)), pa.array(values.ravel()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        sets = shingle_sets(b.column("text"))
        samples = minhashes(sets)
        sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64).view(np.int64)
        size = np.array([len(s) for s in sets], dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [b.column("doc_id"), pa.array(size), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()), _lists(band_keys(samples)), _lists(odd_sketches(samples))],
            names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        sets = shingle_sets(b.column("text"))
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))], names=["id", "shingles"])


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for k in range(0, b.num_rows, 500):
            part = b.slice(k, 500)
            sets = [np.asarray(s.values).view(np.uint64) for s in part.column("shingles")]
            yield pa.RecordBatch.from_arrays([part.column("id"), _lists(odd_sketches(minhashes(sets, FINE_SAMPLES), FINE_WORDS))], names=["id", "fine"])


def _alike(a: str, b: str) -> Column:
    """The bitmaps differ in no more bits than those of linked sets do."""
    return F.expr(" + ".join(f"bit_count({a}[{k}] ^ {b}[{k}])" for k in range(SKETCH_WORDS))) <= MAX_DIFFERING_BITS


def _alike_at_last(a: str, b: str) -> Column:
    """The finer bitmaps differ in no more bits than those of linked sets do."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k) <= MAX_FINE_BITS


def _with_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(id, shingles) of the documents with these ids."""
    ids = bounded_broadcast(cut_lineage(ids.select(F.col("id").alias("doc_id")).distinct()), _IDS_TO_BROADCAST)
    return materialize(docs.join(ids, "doc_id", "left_semi").mapInArrow(_full_sets, "id long, shingles array<long>"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are linked."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), shared.alias("shared")).where(f"100 * shared >= {MIN_PERCENT} * (n_a + n_b - shared)").select("a", "b")


def _links(sigs: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that join all sets of a component; ``sigs`` has one row for each distinct set."""
    rows = sigs.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))
    buckets = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
    members = materialize(rows.join(buckets, "key").select("key", "id", "least"), "buckets")
    sketches = sigs.select(F.col("doc_id").alias("id"), "sketch")
    first = members.where("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    first = first.join(sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sa")), "a").join(sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sb")), "b")
    first = cut_lineage(first.where(_alike("sa", "sb")).select("a", "b"))
    links = cut_lineage(_confirmed(first, _with_sets(first.select(F.explode(F.array("a", "b")).alias("id")), docs)))

    groups = components(links).withColumnRenamed("node", "id")
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("key")
    placed = cut_lineage(placed.join(mixed, "key").select("key", "id", "component"))
    sets = _with_sets(placed, docs)
    fine = sets.mapInArrow(_fine_sketches, "id long, fine array<long>")
    rows = materialize(placed.join(sigs.withColumnRenamed("doc_id", "id"), "id").join(fine, "id"), "open-buckets")
    x, y = rows.alias("x"), rows.alias("y")
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component"))
    # Two members meet in every bucket they share; the pair is taken from the first of them.
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.key")
    second = x.join(y, apart & _alike("x.sketch", "y.sketch") & once & _alike_at_last("x.fine", "y.fine"))
    second = second.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).join(first, ["a", "b"], "left_anti")
    return links.unionByName(_confirmed(cut_lineage(second), sets))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id of the group, and that row is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sigs = materialize(docs.mapInArrow(_signatures, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch array<long>"), "signatures")
    same = ["n_shingles", "sum_a", "sum_b"]
    sets = cut_lineage(sigs.where("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id")))
    distinct = materialize(sigs.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "bands", "sketch"), "distinct-sets")
    groups = components(_links(distinct, docs))
    named = sets.join(groups, sets["first_id"] == groups["node"], "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    out = sigs.select("doc_id", *same).join(named, same, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
