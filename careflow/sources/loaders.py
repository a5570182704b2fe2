"""Loading jobs: side lists (roster, exclusion list) and the typed registry store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.functions.expressions import whole_number_text_to_long
from careflow.sources.registry import Registry, cast_to_schema
from careflow.sources.schemas import LINK_COLUMNS, SCHEMAS


def roster_load(reg: Registry) -> DataFrame:
    """The treatment roster as a set of registration numbers, each flagged 'y'.

    Ids typed by hand are trimmed and parsed as whole numbers (``123.0`` is
    123); unreadable ones are dropped (see ``roster_rejects``).
    """
    ids = reg.art_roster.select(whole_number_text_to_long("id").alias("id")).where(F.col("id").isNotNull())
    return ids.distinct().withColumn("arv2020", F.lit("y"))


def roster_rejects(reg: Registry) -> DataFrame:
    """Roster rows whose id cannot be read, with their raw text."""
    return reg.art_roster.where(whole_number_text_to_long("id").isNull()).select(F.col("id").alias("raw_id"), "arv2020")


def roster_reject_count(reg: Registry) -> DataFrame:
    """One row: rows read and rows dropped as unreadable."""
    parsed = whole_number_text_to_long("id")
    return reg.art_roster.agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(parsed.isNull()).cast("bigint").alias("rows_dropped")
    )


def exclusion_list_load(reg: Registry) -> DataFrame:
    """Registration numbers of patients to leave out: distinct, NULL dropped."""
    return reg.anonymous_ids.where(F.col("id").isNotNull()).select("id").distinct()


def read_id_list(spark: SparkSession, path: str, column: str = "id") -> DataFrame:
    """Headered CSV list of ids (exclusion list, legacy roster); 'NA' reads as NULL."""
    df = spark.read.csv(path, header=True, nullValue="NA")
    return df.select(whole_number_text_to_long(column).alias("id"), *[c for c in df.columns if c != column])


def read_roster(spark: SparkSession, path: str, fmt: str = "csv", **options: str) -> DataFrame:
    """An externally kept roster from any Spark source, as text ids ready for ``roster_load``."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.options(**options).load(path)
    keep = [F.col(c).cast("string").alias(c) for c in df.columns]
    return cast_to_schema(df.select(*keep), SCHEMAS["art_roster"], strict=False)


def registry_load(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    out_path: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Type the raw sources, quarantine rows that cannot link, and store the typed tables.

    Each source must hold every declared column (otherwise ``ValueError``);
    extra columns pass through.  Rows whose linking column is NULL go to
    ``{out_path}/_quarantine`` (partitioned by ``table_name``); all other rows,
    exact repeats included, are written to ``{out_path}/{table}``.  Writes
    overwrite, so a second run on the same input gives the same store.

    Returns one row per table with ``rows_read``, ``rows_loaded`` and
    ``rows_rejected``.
    """
    names = list(tables or sources)
    typed = {n: cast_to_schema(sources[n], SCHEMAS[n]) for n in names}
    base = out_path.rstrip("/")
    counts = []
    for n in names:
        df = typed[n]
        bad = F.lit(False)
        for c in LINK_COLUMNS.get(n, ()):
            bad = bad | F.col(c).isNull()
        flagged = df.withColumn("_rejected", bad)
        flagged.where(~F.col("_rejected")).drop("_rejected").write.mode("overwrite").parquet(f"{base}/{n}")
        rejected = flagged.where(F.col("_rejected")).drop("_rejected")
        rejected.select(F.to_json(F.struct(*df.columns)).alias("row")).write.mode("overwrite").parquet(
            f"{base}/_quarantine/table_name={n}"
        )
        counts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(bad).cast("bigint").alias("rows_rejected"))
            .select(F.lit(n).alias("table_name"), "rows_read", "rows_rejected")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(
        "table_name", "rows_read", (F.col("rows_read") - F.col("rows_rejected")).alias("rows_loaded"), "rows_rejected"
    )
