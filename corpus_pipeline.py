"""From raw documents to token ids: quality, toxicity, near-copies, mixture, encoding.

Each stage takes (spark, docs, folder) and works on all documents the stage
before it kept.  Stages return the columns of ``docs``; the last returns ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from careflow.llm.mixture import mix_documents
from careflow.llm.near_copies import near_copy_groups
from careflow.llm.quality_outliers import quality_verdicts
from careflow.llm.queries import with_topics
from careflow.llm.sentence_pieces import encode_pieces
from careflow.llm.toxicity import score_toxicity
from careflow.session import bound_text_batches, bounded_broadcast, materialize

# Ids, eight bytes each, are sent to every executor up to this number; beyond it they are joined by a shuffle.
IDS_TO_BROADCAST = 1_000_000


def _in_small_batches(stage: Callable) -> Callable:
    """The stage with texts handed to Python a few at a time; the setting stays, as a result may be computed later."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        bound_text_batches(spark)
        return stage(spark, docs, folder)

    return bounded


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    ids = materialize(chosen.select("doc_id"), "chosen-ids")
    return docs.join(bounded_broadcast(ids, IDS_TO_BROADCAST), "doc_id", "left_semi").select(*docs.columns)


@_in_small_batches
def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality limits and are no outliers."""
    return _only(docs, quality_verdicts(docs).where("kept"))


@_in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic, learnt from the folder's labels."""
    return _only(docs, score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")).where("predicted = 0"))


@_in_small_batches
def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return _only(docs, near_copy_groups(docs).where("kept"))


@_in_small_batches
def draw_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which rare languages, sources and topics have gained weight."""
    return _only(docs, mix_documents(with_topics(spark, docs, folder)).where("drawn"))


@_in_small_batches
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document; the model lies in the folder ``TOKENIZER_DIR`` names."""
    return encode_pieces(docs, (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes())


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near-copies", drop_copies),
    ("mixture", draw_mixture),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
