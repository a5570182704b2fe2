"""Years in which the trend of new diagnoses changed, per region."""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.extracts import registered_patients
from careflow.operators.relational import attach_totals
from careflow.sources.registry import Registry

MIN_YEARS = 3
# What a further span must save, in units of ln(years) times the mean count.
SPAN_COST = 3


def _lines(counts: list[int]) -> dict[tuple[int, int], Fraction]:
    """Squared distances of every run of at least ``MIN_YEARS`` counts from its own straight line, exactly."""
    found = {}
    for i in range(len(counts)):
        s = sx = sxx = sy = sxy = syy = 0
        for j in range(i, len(counts)):
            x, y = j - i, counts[j]
            s, sx, sxx, sy, sxy, syy = s + 1, sx + x, sxx + x * x, sy + y, sxy + x * y, syy + y * y
            if s >= MIN_YEARS:
                found[i, j + 1] = Fraction(syy) - Fraction(sy * sy, s) - Fraction((s * sxy - sx * sy) ** 2, s * (s * sxx - sx * sx))
    return found


def best_spans(counts: list[int]) -> list[int]:
    """First positions of the spans that describe ``counts`` best; of equal divisions the one with fewer spans, then earlier breaks."""
    n, lines = len(counts), _lines(counts)
    if n < 2 * MIN_YEARS:
        return [0]
    step = SPAN_COST * math.log(n) * sum(counts) / n
    # Cheapest divisions of the first counts, by where they end, for a growing number of spans.
    ends = {end: (cost, (0,)) for (start, end), cost in lines.items() if start == 0}
    best, spans = (float(ends[n][0]), ends[n][1]), 1
    while ends:
        longer: dict[int, tuple[Fraction, tuple[int, ...]]] = {}
        for (start, end), cost in lines.items():
            if start in ends:
                option = (ends[start][0] + cost, (*ends[start][1], start))
                longer[end] = min(longer.get(end, option), option)
        ends, spans = longer, spans + 1
        if n in ends and float(ends[n][0]) + (spans - 1) * step < best[0]:
            best = float(ends[n][0]) + (spans - 1) * step, ends[n][1]
    return list(best[1])


def _describe(series: pd.DataFrame) -> pd.DataFrame:
    first, last = int(series["first_year"].iloc[0]), int(series["last_year"].iloc[0])
    by_year = dict(zip(series["year"], series["n"]))
    counts = [int(by_year.get(y, 0)) for y in range(first, last + 1)]
    starts, rows = best_spans(counts), []
    for a, b in zip(starts, [*starts[1:], len(counts)]):
        y, m = counts[a:b], b - a
        middle, mean = (m - 1) / 2, sum(y) / m
        slope = sum((k - middle) * v for k, v in enumerate(y)) / max(sum((k - middle) ** 2 for k in range(m)), 0.5)
        rows.append((series["regionid"].iloc[0], first + a, first + b - 1, slope, mean - slope * middle))
    out = pd.DataFrame(rows, columns=["regionid", "from_year", "to_year", "slope", "start_level"])
    return out.astype({"regionid": "Int32"})


def trend_breaks(reg: Registry, last_year: int = 2023) -> DataFrame:
    """Each region's new diagnoses as straight lines over spans of years, divided where the trend changed.

    Registrations are counted per region and year first, so a region's series
    has one row per year; all series begin with the earliest year of any region.
    """
    years = registered_patients(reg).select("regionid", F.year("regdate").alias("year")).where(F.col("year") <= last_year)
    counts = years.groupBy("regionid", "year").agg(F.count(F.lit(1)).alias("n"))
    counts = attach_totals(counts, counts.agg(F.min("year").alias("first_year"))).withColumn("last_year", F.lit(last_year))
    return counts.groupBy("regionid").applyInPandas(_describe, "regionid int, from_year int, to_year int, slope double, start_level double")
