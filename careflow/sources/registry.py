"""The registry: typed source DataFrames of one snapshot.

A ``Registry`` holds lazily loaded source tables, each cast once to its
declared type.  It can be read from a folder of Parquet tables or from a
relational database over JDBC; the analytics code only sees DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careflow.session import bounded_broadcast
from careflow.sources.schemas import DIMENSIONS, SCHEMAS

REGISTRY_TABLES = tuple(SCHEMAS)


def cast_to_schema(df: DataFrame, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Cast declared columns to their types; extra columns pass through unchanged.

    A missing declared column is an error, unless ``strict`` is off; then it
    is added as a typed NULL column.
    """
    present = {c.lower(): c for c in df.columns}
    declared = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            if strict:
                raise ValueError(f"required column {f.name!r} is missing; found {df.columns}")
            declared.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            declared.append(F.col(src).alias(f.name))
        else:
            declared.append(F.col(src).try_cast(f.dataType).alias(f.name))
    names = {f.name.lower() for f in schema.fields}
    extra = [F.col(c) for c in df.columns if c.lower() not in names]
    return df.select(*declared, *extra)


class Registry:
    """Source tables of one registry snapshot, loaded on first use."""

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}
        self._small: dict[str, bool] = {}
        self._lab_visits: tuple[frozenset[int], DataFrame] | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> Registry:
        """Tables stored as ``{path}/{name}.parquet``."""
        base = path.rstrip("/")

        def load(name: str) -> DataFrame:
            return cast_to_schema(spark.read.parquet(f"{base}/{name}.parquet"), SCHEMAS[name])

        return cls(spark, load)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> Registry:
        """Tables given directly, for example built in a test or read elsewhere."""
        return cls(spark, lambda name: cast_to_schema(tables[name], SCHEMAS[name]))

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        partitioning: dict[str, tuple[str, int, int, int]] | None = None,
        table_names: dict[str, str] | None = None,
    ) -> Registry:
        """Tables read over JDBC.

        ``partitioning`` maps a table to ``(column, lower, upper, partitions)``
        so that large tables are read in parallel ranges; filters applied later
        are pushed into the database query by Spark.
        """
        parts = partitioning or {}
        names = table_names or {}

        def load(name: str) -> DataFrame:
            reader = spark.read.options(**properties)
            table = names.get(name, name)
            if name in parts:
                column, lower, upper, n = parts[name]
                df = reader.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=n)
            else:
                df = reader.jdbc(url, table)
            return cast_to_schema(df, SCHEMAS[name])

        return cls(spark, load)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def code_list(self, name: str, *cols) -> DataFrame:
        """A fixed code list (provider, regimen, test names), projected and hinted for broadcast.

        The hint is given only after a bounded row count shows the list is
        small; the count runs once per registry and list.
        """
        if name not in DIMENSIONS:
            raise ValueError(f"{name} is not a fixed code list")
        if name not in self._small:
            self._small[name] = bounded_broadcast(self.table(name)) is not self.table(name)
        df = self.table(name).select(*cols) if cols else self.table(name)
        return F.broadcast(df) if self._small[name] else df

    def lab_visits(self, tests: Iterable[int] | None = None) -> DataFrame:
        """Lab rows of the given test codes (all when None) with the ``patientid`` of their visit.

        This inner join of the two largest tables on ``visitid`` starts every
        lab fact.  A job that computes many facts can pin one stored copy for
        some tests with ``with_lab_visits``; a request within those tests
        reads the copy, any other request joins the source tables.
        """
        wanted = None if tests is None else frozenset(tests)
        if self._lab_visits is not None and wanted is not None and wanted <= self._lab_visits[0]:
            df = self._lab_visits[1]
        else:
            df = self.visitstandard.join(self.visit.select("visitid", "patientid"), "visitid")
        return df if wanted is None else df.where(F.col("investigationid").isin(*sorted(wanted)))

    def with_lab_visits(self, tests: Iterable[int], df: DataFrame) -> Registry:
        """A registry whose lab rows of ``tests`` come from ``df`` (the result of ``lab_visits(tests)``)."""
        other = self._copy()
        other._lab_visits = (frozenset(tests), df)
        return other

    def _copy(self) -> Registry:
        other = Registry(self.spark, self._loader)
        other._tables = dict(self._tables)
        other._small = dict(self._small)
        other._lab_visits = self._lab_visits
        return other

    def with_table(self, name: str, df: DataFrame) -> Registry:
        """A registry that differs from this one in one table."""
        other = self._copy()
        other._small.pop(name, None)
        if name in ("visit", "visitstandard"):
            other._lab_visits = None
        other._tables[name] = cast_to_schema(df, SCHEMAS[name])
        return other

    def tables(self, names: Iterable[str] = REGISTRY_TABLES) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}

    @property
    def patient(self) -> DataFrame:
        return self.table("patient")

    @property
    def visit(self) -> DataFrame:
        return self.table("visit")

    @property
    def visitstandard(self) -> DataFrame:
        return self.table("visitstandard")

    @property
    def arvpatient(self) -> DataFrame:
        return self.table("arvpatient")

    @property
    def visitscreening(self) -> DataFrame:
        return self.table("visitscreening")

    @property
    def personell(self) -> DataFrame:
        return self.table("personell")

    @property
    def codebook(self) -> DataFrame:
        return self.table("codebook")

    @property
    def investigation(self) -> DataFrame:
        return self.table("investigation")

    @property
    def anonymous_ids(self) -> DataFrame:
        return self.table("anonymous_ids")

    @property
    def art_roster(self) -> DataFrame:
        return self.table("art_roster")
