"""Build small registries from rows written in a test."""

from __future__ import annotations

from pyspark.sql import SparkSession

from careflow.sources.registry import Registry
from careflow.sources.schemas import SCHEMAS


def make_registry(spark: SparkSession, **tables: list[tuple]) -> Registry:
    """A registry whose tables hold the given rows (in declared column order); others are empty."""
    frames = {name: spark.createDataFrame(tables.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Registry.from_tables(spark, frames)
