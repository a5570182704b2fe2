"""Corpus jobs over a folder of tables, each a function of (spark, folder).

Models are learnt on part of the labelled rows, told by a checksum of the
document id, so the rest can measure them (``held_out``).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.language_profiles import identify_languages, learn_profiles
from careflow.llm.middle_gaps import move_middles, restore
from careflow.llm.mixture import mix_documents
from careflow.llm.near_copies import near_copy_groups
from careflow.llm.near_vectors import near_vector_groups
from careflow.llm.page_templates import extract_main_text
from careflow.llm.quality_outliers import quality_verdicts
from careflow.llm.sentence_pieces import encode_pieces
from careflow.llm.sequence_packing import pack_documents
from careflow.llm.token_files import describe_token_files, write_token_files
from careflow.llm.toxicity import score_toxicity
from careflow.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str, tokenizers: str | None) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"]) / name


def _held_out(one_in: int, rest: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % one_in == rest


def with_topics(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``topic``, the label of their embedding; null without one."""
    topics = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("doc_id"), F.col("label").alias("topic"))
    return docs.drop("topic").join(topics, "doc_id", "left")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and symbol counts of every document and whether it is kept."""
    found = quality_verdicts(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with cosine 0.9 or more."""
    return near_vector_groups(_table(spark, folder, "embeddings"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out."""
    labels = _table(spark, folder, "labels").where(~_held_out(5, 0))
    scored = score_toxicity(_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the labels is held out."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, learn_profiles(docs.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def token_stream(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the token ids of all documents as ORC and describes each document's place and ids from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer_file("byte_bpe_50k.json", tokenizers).read_text())
    return describe_token_files(spark.read.schema("doc_id long, token_ids array<int>").orc(path))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 75 % of their five-word runs."""
    return near_copy_groups(_table(spark, folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Draws documents so that rare languages, sources and topics gain weight."""
    return mix_documents(with_topics(spark, _table(spark, folder, "documents"), folder))


def pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, with checks of the round trip and against the reference library."""
    return encode_pieces(_table(spark, folder, "documents"), _tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizers).read_text())


def gap_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with checksums of the output and of the text restored from it."""
    moved = move_middles(_table(spark, folder, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
