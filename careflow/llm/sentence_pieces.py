"""SentencePiece models run by the tokenizers library.

The model file is read as a protocol buffer; its normaliser, word-start marker,
piece scores and byte fallback are rebuilt as a tokenizers pipeline that gives
the ids of the sentencepiece library.  Unigram models keep their scores; BPE
models get their merges back from the order of their pieces.

Every distinct word is encoded once per task and compared with the ids of the
sentencepiece library, and every text is decoded again.

Odd input: a null or empty text has no ids; texts with runs of spaces or with
the marker character itself are encoded in one piece; other columns are ignored.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from careflow.llm.chunked_tokens import ChunkEncoder
from careflow.llm.text import slices

MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _BYTE = 1, 2, 3, 4, 6
_UNIGRAM, _BPE = 1, 2


class PieceModel(NamedTuple):
    """What a model file says about its pieces and its normaliser."""

    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) pairs of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 0x7F) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        if key & 7 == 0:
            value, at = varint(at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(key & 7) or varint(at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


def read_model(data: bytes) -> PieceModel:
    """Parses a SentencePiece model file; fields left out have the format's default values."""
    pieces, trainer, normalizer = [], {}, {}
    for field, value in _fields(data):
        if field == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, _NORMAL)))
        elif field == 2:
            trainer = dict(_fields(value))
        elif field == 3:
            normalizer = dict(_fields(value))
    return PieceModel(pieces, trainer.get(3, _UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""), bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizers pipeline with the ids of the sentencepiece library."""
    unknown = next(i for i, p in enumerate(model.pieces) if p[2] == _UNKNOWN)
    if model.kind == _UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == _BPE:
        rank = {p: i for i, (p, _, _) in enumerate(model.pieces)}
        joined = sorted((p for p in model.pieces if p[2] in (_NORMAL, _USER)), key=lambda p: -p[1])
        merges = [(p[:k], p[k:]) for p, _, _ in joined for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
        core = models.BPE(rank, merges, unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")] if model.trim_spaces else []
    steps += [normalizers.Prepend(MARK)] if model.dummy_prefix else []
    out = Tokenizer(core)
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return out


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece model and compares each new word with the sentencepiece library."""

    def __init__(self, data: bytes):
        model = read_model(data)
        whole, by_word = build_tokenizer(model), build_tokenizer(model)
        crossing = any(re.search(f"[^{MARK}]{MARK}", p) for p, _, _ in model.pieces)
        by_word.pre_tokenizer = pre_tokenizers.Split(MARK, "merged_with_next")
        splits = not crossing and model.dummy_prefix and not model.charsmap
        self.encoder = ChunkEncoder(whole, MARK, True, re.compile(f"  |^ | $|^$|{MARK}" if splits else ""), by_word, self._differs)
        self.reference = SentencePieceProcessor(model_proto=data)
        self.prefix = b" " if model.dummy_prefix else b""
        self.bytes = [bytes([int(p[3:5], 16)]) if kind == _BYTE else b"" if kind == _CONTROL else p.replace(MARK, " ").encode() for p, _, kind in model.pieces]

    def _differs(self, text: str, ids: np.ndarray) -> bool:
        return self.reference.encode(text, num_threads=1) != ids.tolist()

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).removeprefix(self.prefix).decode("utf-8", "replace")


def _coder(data: bytes) -> Callable:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(data)
        kind = codec.encoder.kind
        for b in slices(batches, "text"):
            texts = [t or "" for t in b.column("text").to_pylist()]
            packed = codec.encoder.encode(texts)
            ids = [np.frombuffer(x, kind) for x in packed]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), kind).astype(np.int32)))
            back = [codec.decode(x) == t for x, t in zip(ids, texts)]
            same = [not codec.encoder.doubted(t) for t in texts]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), lists, pa.array(back), pa.array(same)], names=["doc_id", "n_tokens", "token_ids", "decodes_back", "same_as_library"])

    return code


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, token_ids, decodes_back, same_as_library) for every row of ``docs`` (doc_id, text).

    ``model`` is the content of a SentencePiece model file.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_coder(model), "doc_id long, n_tokens long, token_ids array<int>, decodes_back boolean, same_as_library boolean")
