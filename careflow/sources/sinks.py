"""Report outputs: dated CSV folders and per-provider review files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame


def dated_name(stem: str, run_date: dt.date) -> str:
    return f"{stem}_{run_date.isoformat()}"


def write_dated_csv(df: DataFrame, out_dir: str, stem: str, run_date: dt.date, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with a header, NULL as empty, under ``{out_dir}/{stem}_{date}``.

    Spark writes a folder of part files, one per task, so large outputs are
    written in parallel; no single file is forced.
    """
    path = f"{out_dir.rstrip('/')}/{dated_name(stem, run_date)}"
    df.write.mode(mode).csv(path, header=True, nullValue="", escape='"')
    return path


def export_review_list(df: DataFrame, out_dir: str, run_date: dt.date, by: str = "doctorname", stem: str = "provider_review") -> str:
    """One CSV per provider: rows are grouped so each provider's folder gets one file."""
    path = f"{out_dir.rstrip('/')}/{dated_name(stem, run_date)}"
    df.repartition(by).write.mode("overwrite").partitionBy(by).csv(path, header=True, nullValue="", escape='"')
    return path
