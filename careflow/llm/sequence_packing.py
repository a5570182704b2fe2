"""Documents packed into training sequences of a fixed length, with hardly any gap.

Sequences are filled by minimum bin slack: for the longest piece left, a
bitset of reachable sums finds the pieces that fill the rest of its sequence
best; they are taken out together, as often as there are enough of them.  Only
lengths matter for this, so the plan is made from one count per length, a table
that never grows beyond the sequence length.  Every piece then finds its place
from its rank among the pieces of its length.

The result says which span of which document goes where; token ids stay where
they are.  Ranks come from a range sort and the row counts of its partitions,
so a length that most pieces share is dealt over many tasks.

Odd input: a null text is empty and has just the end id; repeated rows are
packed one by one; texts of any length are encoded whole; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.chunked_tokens import word_encoder
from careflow.llm.text import slices
from careflow.session import bounded_broadcast, materialize

END_ID = 2
SEQUENCE_TOKENS = 1024
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut_with(tokenizer_json: str, mark: str, capacity: int) -> Callable:
    """Encodes texts and describes their pieces; a longer text's first piece takes what full ones leave."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, mark)
        end = np.array([END_ID], encoder.kind).tobytes()
        for b in slices(batches, "text"):
            packed = [ids + end for ids in encoder.encode([t or "" for t in b.column("text").to_pylist()])]
            size = np.array([len(p) for p in packed], np.int64) // encoder.kind.itemsize
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = size[doc] - (pieces[doc] - 1 - nth) * capacity
            start = np.where(nth == 0, 0, stop - capacity)
            ids = np.frombuffer(b"".join(packed), encoder.kind).astype("<u4")
            shift = (np.cumsum(size) - size)[doc]
            sums = [zlib.crc32(ids[i:j]) for i, j in zip((shift + start).tolist(), (shift + stop).tolist())]
            columns = [b.column("doc_id").take(pa.array(doc)), pa.array(nth.astype(np.int32)), pa.array(start), pa.array(stop - start), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length come closest to ``room`` together; long pieces are preferred.

    Bit k of ``reach`` says whether some choice of pieces sums to k.  Counts
    are added in powers of two, so a length takes few steps.
    """
    reach, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in (np.flatnonzero(counts[1 : room + 1])[::-1] + 1).tolist():
        left, part = min(int(counts[length]), room // length), 1
        while left and not reach >> room:
            part = min(part, left)
            steps.append((length, part, reach))
            reach |= reach << (part * length) & mask
            left, part = left - part, part * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + part
            total -= part * length
    return chosen


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length; ``len(counts) - 1`` is the sequence length.

    One row per run of places: length, first rank it takes, first sequence,
    pieces of this length in each sequence, and offset of the first of them.
    """
    capacity, left, taken = len(counts) - 1, counts.astype(np.int64), np.zeros(len(counts), np.int64)
    rows, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen = fullest(left, capacity - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(int(left[length]) // n for length, n in chosen.items())
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                rows.append((length, taken[length], sequence, n, offset))
                taken[length] += n * times
                left[length] -= n * times
                offset += n * length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _place_with(plan: np.ndarray, counts: np.ndarray) -> Callable:
    shorter = np.cumsum(counts) - counts
    # Rows of the plan in the order of the pieces: all shorter ones, then the rank within the length.
    first = shorter[plan[:, 0]] + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            order = b.column("order").to_numpy()
            at = np.searchsorted(first, order, side="right") - 1
            length, _, sequence, n, offset = plan[at].T
            nth = order - first[at]
            places = [pa.array(sequence + nth // n), pa.array(offset + nth % n * length)]
            kept = [b.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(kept + places, names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_json: str, mark: str = "Ġ", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places every document of ``docs`` (doc_id, text) in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` and ``length`` (its span
    of the document's ids, the end id included), ``ids_crc32`` (checksum of these
    ids as little-endian 32-bit integers), ``sequence_id`` and ``offset``.  Only
    documents longer than a sequence have several pieces.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(source.mapInArrow(_cut_with(tokenizer_json, mark, capacity), PIECE), "pieces")
    ordered = pieces.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length")
    # The upper bits of this id number the partition, the lower 33 its rows.
    ordered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-pieces")
    part = F.shiftright("row", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    ranked = ordered.withColumn("part", part).join(bounded_broadcast(before), "part")
    ranked = ranked.withColumn("order", F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1))

    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[length] = n
    return ranked.mapInArrow(_place_with(plan_sequences(counts), counts), f"{PIECE}, sequence_id long, offset long")
