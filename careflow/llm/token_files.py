"""Token ids in ORC files, in order of document id.

ORC packs integers with run-length encoding, keeps the range of ids of every
10,000 rows and, for ``doc_id``, a Bloom filter, so a reader skips the stripes
and rows it doesn't need, and several tasks can read one file by its stripes.

Texts are put in order before they are encoded, because a text takes less room
in a shuffle than its ids.  The position of each document in the whole stream
comes from the totals of the files, one small row each, and a running sum
within each file.

Odd input: a null text is empty and has just the end id; an empty table gives
an empty result; other columns are ignored.  ``doc_id`` must identify a row.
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

END_ID = 0
_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "10000", "compression": "zstd"}


def _encode_with(tokenizer_json: str, mark: str) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json, mark)
        end = np.array([END_ID], encoder.kind).tobytes()
        for b in slices(batches, "text"):
            packed = [ids + end for ids in encoder.encode([t or "" for t in b.column("text").to_pylist()])]
            ends = np.cumsum([0, *map(len, packed)]) // encoder.kind.itemsize
            ids = pa.array(np.frombuffer(b"".join(packed), encoder.kind).astype(np.int32))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)], names=["doc_id", "token_ids"])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, mark: str = "Ġ") -> None:
    """Writes (doc_id, token_ids) of ``docs`` (doc_id, text) as ORC below ``path``, each file a range of doc_ids in order.

    ``mark`` is how the vocabulary writes the space in front of a word.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode_with(tokenizer_json, mark), "doc_id long, token_ids array<int>").write.options(**_OPTIONS).orc(path)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids = b.column("token_ids")
        flat = ids.flatten().to_numpy().astype("<u4")
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
        sums = [zlib.crc32(flat[i:j]) for i, j in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([b.column("file"), b.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], names=["file", "doc_id", "n_tokens", "ids_crc32"])


def describe_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in token files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit integers.
    """
    named = files.select(F.input_file_name().alias("file"), "doc_id", "token_ids")
    rows = materialize(named.mapInArrow(_digests, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-digests")
    totals = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n"))
    before = totals.select("file", (F.sum("n").over(Window.orderBy("first_id")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id"))
    placed = rows.withColumn("within", within - F.col("n_tokens")).join(bounded_broadcast(before), "file")
    return placed.select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
