"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length one and turned so that the directions of most
variance come first.  They are sorted along those directions, cut into tiles
of bounded size, and every pair of tiles that can hold a match is compared:

- Tiles whose ranges in the leading directions lie too far apart are skipped.
- Within two tiles the product over the leading directions is added up first.
  What the others can still add is at most the product of the two remaining
  lengths; pairs that cannot reach the threshold stop there.
- The rest get their full product in double precision; values within rounding
  of the threshold are taken again from the vectors as stored.

A tile pair returns how many links each vector has there and a few links that
join all it has connected, never the pairs themselves, so large groups of
copies stay small.  Vectors that are null, zero or hold a null, NaN or
infinite component link with nothing and are returned as groups of their own.
Vectors of different lengths never link.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from careflow.operators.components import components
from careflow.session import cut_lineage, materialize

MIN_COSINE = 0.9
TILE_ROWS = 2048
LEADING = 16
# Directions whose ranges are kept for each tile.
RANGED = 4
_ROUNDING = 1e-9
_SINGLE_ROUNDING = 1e-4

_BLOCKS = 16


def unit_rows(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` scaled to length one, in double precision."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _matrix(b: pa.RecordBatch) -> np.ndarray:
    flat = b.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(b.num_rows, -1)


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Columns are the directions of the unit vectors, most variance first; one ``width`` x ``width`` sum reaches the driver."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            if b.num_rows:
                x = unit_rows(_matrix(b))
                total += x.T @ x
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "v"])

    sums = vectors.mapInArrow(moments, "at long, v double").groupBy("at").agg(F.sum("v").alias("v")).toPandas()
    second = np.zeros(width * width)
    second[sums["at"]] = sums["v"]
    return np.linalg.eigh(second.reshape(width, width))[1][:, ::-1]


def _placer(turn: np.ndarray) -> Callable:
    """Adds ``place``: the leading parts of a vector, halved again and again in turns, so that near vectors sort together."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                lead = np.clip((unit_rows(_matrix(b)) @ turn[:, :RANGED] + 1) / 2, 0, 1 - 1e-12)
                cell = np.zeros(b.num_rows, dtype=np.int64)
                for bit in range(1, 9):
                    for k in range(lead.shape[1]):
                        cell = cell * 2 + ((lead[:, k] * (1 << bit)).astype(np.int64) & 1)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell)], names=[*b.schema.names, "place"])

    return place


def _tiler(turn: np.ndarray) -> Callable:
    """Cuts each sorted partition into tiles of at most ``TILE_ROWS`` vectors, kept as stored."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            waiting.clear()
            while rows.num_rows >= TILE_ROWS or last and rows.num_rows:
                b, rows = rows.slice(0, TILE_ROWS).combine_chunks().to_batches()[0], rows.slice(TILE_ROWS)
                x, ids = _matrix(b), b.column("vec_id").to_numpy()
                lead = unit_rows(x) @ turn[:, :RANGED]
                fields = [[int(ids.min())], [ids.tobytes()], [x.tobytes()], [lead.min(axis=0)], [lead.max(axis=0)]]
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in fields], names=["tile", "ids", "vectors", "low", "high"])
            if rows.num_rows:
                waiting.extend(rows.to_batches())

        for b in batches:
            if b.num_rows:
                waiting.append(b)
                yield from cut(last=False)
        if waiting:
            yield from cut(last=True)

    return tiles


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pairs of tiles whose leading ranges leave room for a match, found block by block."""
    block, blocks = F.pmod(F.xxhash64("tile"), F.lit(_BLOCKS)), F.sequence(F.lit(0), F.lit(_BLOCKS - 1)).cast("array<long>")
    x = tiles.select(F.col("tile").alias("x"), F.col("low").alias("lx"), F.col("high").alias("hx"), block.alias("bx"), F.explode(blocks).alias("by"))
    y = tiles.select(F.col("tile").alias("y"), F.col("low").alias("ly"), F.col("high").alias("hy"), F.explode(blocks).alias("bx"), block.alias("by"))
    # Unit vectors with cosine c lie sqrt(2 - 2c) apart, and no farther along some directions than along all.
    gap = F.aggregate(F.zip_with(F.zip_with("lx", "hy", lambda a, b: a - b), F.zip_with("ly", "hx", lambda a, b: a - b), lambda a, b: F.greatest(a, b)), F.lit(0.0), lambda s, g: s + F.pow(F.greatest(g, F.lit(0.0)), 2))
    return x.join(y, ["bx", "by"]).where((F.col("x") <= F.col("y")) & (gap <= 2 - 2 * MIN_COSINE + _ROUNDING)).select("x", "y")


def linked_pairs(x: np.ndarray, y: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x`` and of ``y`` that may have links, and which of these rows are linked."""
    u, v, lead = unit_rows(x) @ turn, unit_rows(y) @ turn, min(LEADING, x.shape[1])

    def bounded(w: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, 1 - np.square(w[:, :lead]).sum(axis=1)))
        return np.column_stack([w[:, :lead], rest]).astype(np.float32)

    possible = bounded(u) @ bounded(v).T >= MIN_COSINE - _SINGLE_ROUNDING
    i, j = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    cosine = u[i] @ v[j].T
    links = cosine >= MIN_COSINE
    for a, b in np.argwhere(np.abs(cosine - MIN_COSINE) < _ROUNDING):
        p, q = x[i[a]].astype(np.float64), y[j[b]].astype(np.float64)
        links[a, b] = p @ q / (np.sqrt(p @ p) * np.sqrt(q @ q)) >= MIN_COSINE
    return i, j, links


def least_connected(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each id of either side the smallest id it is connected to through ``links``, itself included."""
    least_a, least_b, none = left, right, np.iinfo(np.int64).max
    while links.size:
        new_a = np.minimum(least_a, np.where(links, least_b, none).min(axis=1))
        new_b = np.minimum(least_b, np.where(links, new_a[:, None], none).min(axis=0))
        if (new_a == least_a).all() and (new_b == least_b).all():
            break
        least_a, least_b = new_a, new_b
    return least_a, least_b


def _comparer(turn: np.ndarray, kind: str) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(b.num_rows):
                a_ids, b_ids = (np.frombuffer(b.column(c)[k].as_buffer(), np.int64) for c in ("ids_x", "ids_y"))
                x, y = (np.frombuffer(b.column(c)[k].as_buffer(), kind).reshape(n, -1) for c, n in (("vectors_x", len(a_ids)), ("vectors_y", len(b_ids))))
                i, j, links = linked_pairs(x, y, turn)
                a_ids, b_ids, same = a_ids[i], b_ids[j], b.column("x")[k] == b.column("y")[k]
                if same:
                    links[a_ids[:, None] == b_ids[None, :]] = False
                counts, nearest = [links.sum(axis=1), links.sum(axis=0)], least_connected(links, a_ids, b_ids)
                for ids, n, near in list(zip((a_ids, b_ids), counts, nearest))[: 1 if same else 2]:
                    yield pa.RecordBatch.from_arrays([pa.array(v[n > 0].astype(np.int64)) for v in (ids, n, near)], names=["vec_id", "n_links", "near"])

    return compare


def _links(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """(vec_id, n_links, near) for vectors of one length: links by tile pair, and a smaller id each is connected to."""
    kind = "float32" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "float64"
    vectors = vectors if kind == "float32" else vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    turn = principal_directions(vectors, width)
    placed = vectors.mapInArrow(_placer(turn), f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, place long")
    ordered = placed.repartitionByRange(-(-rows // (4 * TILE_ROWS)), "place", "vec_id").sortWithinPartitions("place", "vec_id").drop("place")
    tiles = materialize(ordered.mapInArrow(_tiler(turn), "tile long, ids binary, vectors binary, low array<double>, high array<double>"), "tiles")
    pairs = cut_lineage(_tile_pairs(tiles.select("tile", "low", "high")))
    for side in ("x", "y"):
        pairs = pairs.join(tiles.select(F.col("tile").alias(side), F.col("ids").alias(f"ids_{side}"), F.col("vectors").alias(f"vectors_{side}")), side)
    return pairs.mapInArrow(_comparer(turn, kind), "vec_id long, n_links long, near long")


def near_vector_groups(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    ``n_links`` counts the other vectors with cosine ``MIN_COSINE`` or more,
    ``component_id`` is the smallest vec_id reachable by links, and that row is kept.
    """
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = every.where(
        "embedding is not null and exists(embedding, v -> v <> 0)"
        " and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('Infinity'))"
    )
    found = every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("near")).limit(0)
    for width, rows in usable.groupBy(F.size("embedding")).count().collect():
        found = found.unionByName(_links(usable.where(F.size("embedding") == width), width, rows))
    found = materialize(found, "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    out = every.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
