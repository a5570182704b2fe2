"""Descriptive summary tables: counts and shares per variable level, overall or by stratum.

All requested tables are computed in one pass: rows are counted per combination
of all variables, each combination emits one ``(table, variable, level,
stratum)`` record per table and variable with its count, and the shares are
windows over the small table of their sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.expressions import format_count_pct, format_mean_sd

COLUMN = "column"
ROW = "row"


@dataclass(frozen=True)
class TableSpec:
    """One summary table: its name, the stratum column (None for overall) and the share kind."""

    name: str
    stratum: str | None = None
    share: str = COLUMN


def summary_tables(
    df: DataFrame, variables: Sequence[str], tables: Sequence[TableSpec], unknown: str = "Unk."
) -> DataFrame:
    """Counts and shares of each variable's levels for each table.

    A table's variables are ``variables`` minus its stratum.  Rows with a NULL
    stratum are left out of stratified tables.  ``denom`` is the number of
    non-NULL rows the share is taken over: within variable and stratum for a
    column share, across strata within variable and level for a row share.  A
    NULL level is reported as ``unknown`` with its count only.
    """
    used = dict.fromkeys([*variables, *(t.stratum for t in tables if t.stratum)])
    combinations = df.groupBy(*used).agg(F.count(F.lit(1)).alias("_n"))
    records = []
    for t in tables:
        stratum = F.col(t.stratum).cast("string") if t.stratum else F.lit(None).cast("string")
        for v in variables:
            if v == t.stratum:
                continue
            records.append(
                F.struct(
                    F.lit(t.name).alias("table"),
                    F.lit(v).alias("variable"),
                    F.col(v).cast("string").alias("level"),
                    stratum.alias("stratum"),
                    F.lit(t.stratum is not None).alias("stratified"),
                )
            )
    long = combinations.select("_n", F.inline(F.array(*records))).where(~F.col("stratified") | F.col("stratum").isNotNull())
    counts = long.groupBy("table", "variable", "level", "stratum").agg(F.sum("_n").alias("n"))

    share_kind = F.create_map(*[x for t in tables for x in (F.lit(t.name), F.lit(t.share))])
    counts = counts.withColumn("_share", share_kind[F.col("table")])
    known = F.when(F.col("level").isNotNull(), F.col("n"))
    by_column = F.sum(known).over(Window.partitionBy("table", "variable", "stratum"))
    by_row = F.sum(known).over(Window.partitionBy("table", "variable", "level"))
    denom = F.when(F.col("level").isNotNull(), F.when(F.col("_share") == ROW, by_row).otherwise(by_column))
    out = counts.withColumn("denom", denom.cast("bigint"))
    return out.select(
        "table",
        "variable",
        F.coalesce("level", F.lit(unknown)).alias("level"),
        "stratum",
        F.col("n").cast("bigint").alias("n"),
        "denom",
        (F.col("n").cast("double") / F.col("denom") * F.lit(100.0)).alias("pct"),
    )


def with_cells(summary: DataFrame, digits: int = 0) -> DataFrame:
    """Add the text cell ``n (p %)`` (only ``n`` for unknown levels)."""
    return summary.withColumn("cell", format_count_pct("n", "pct", digits))


def continuous_summary(df: DataFrame, variables: Sequence[str], by: str | None = None, digits: int = 1) -> DataFrame:
    """Mean and sample standard deviation of numeric variables, optionally by stratum."""
    keys = [F.col(by).cast("string").alias("stratum")] if by else [F.lit(None).cast("string").alias("stratum")]
    records = F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables]))
    long = df.select(*keys, records)
    if by:
        long = long.where(F.col("stratum").isNotNull())
    out = long.groupBy("variable", "stratum").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"), F.count_if(F.col("x").isNull()).alias("n_missing")
    )
    return out.withColumn("cell", format_mean_sd("mean", "sd", digits))


def infer_kinds(df: DataFrame, variables: Sequence[str], max_levels: int = 10) -> dict[str, str]:
    """'categorical' or 'continuous' per variable: numeric with at least ``max_levels`` values is continuous.

    Costs one aggregation; pass kinds explicitly to avoid it.
    """
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal")}
    candidates = [v for v in variables if v in numeric]
    kinds = {v: "categorical" for v in variables}
    if candidates:
        row = df.agg(*[F.approx_count_distinct(v).alias(v) for v in candidates]).first()
        exact_needed = [v for v in candidates if row[v] >= max_levels // 2]
        if exact_needed:
            exact = df.agg(*[F.count_distinct(v).alias(v) for v in exact_needed]).first()
            for v in exact_needed:
                if exact[v] >= max_levels:
                    kinds[v] = "continuous"
    return kinds


def summary_mixed(
    df: DataFrame,
    variables: Sequence[str],
    kinds: dict[str, str] | None = None,
    by: str | None = None,
    unknown: str = "Unk.",
) -> tuple[DataFrame | None, DataFrame | None]:
    """Categorical and continuous variables summarised together.

    Returns ``(categorical, continuous)``: counts and column shares for the
    categorical variables, mean and standard deviation for the continuous
    ones.  ``kinds`` skips the extra aggregation that infers them.
    """
    k = kinds or infer_kinds(df, variables)
    cats = [v for v in variables if k.get(v) == "categorical"]
    nums = [v for v in variables if k.get(v) == "continuous"]
    spec = [TableSpec("overall")] if by is None else [TableSpec(by, by, COLUMN)]
    categorical = summary_tables(df, cats, spec, unknown) if cats else None
    continuous = continuous_summary(df, nums, by) if nums else None
    return categorical, continuous
