"""The stages from raw documents to token ids."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _sizes(batches):
    for b in batches:
        yield pa.RecordBatch.from_arrays([pa.array([b.num_rows]), pa.array([b.nbytes])], names=["n", "size"])


@pytest.fixture
def own_batches(spark):
    before = spark.conf.get(BATCH_BYTES)
    yield
    spark.conf.set(BATCH_BYTES, before)


def test_stages_hand_long_texts_to_python_in_small_batches(spark, own_batches):
    docs = spark.range(0, 2_000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made up "), 1_250).alias("text"))
    corpus_pipeline.encode(spark, docs, "")
    found = docs.mapInArrow(_sizes, "n long, size long").collect()
    assert sum(r.n for r in found) == 2_000
    assert max(r.size for r in found) < 3 << 20
