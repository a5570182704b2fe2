"""Tables for publication in which small counts can't be read or worked out.

Hidden counts of a table with totals can be worked out if only one value fits
the shown ones.  Regions, routes and totals are seen as the points of a
network and counts as flows between them: a hidden count has a second fitting
value exactly if one unit can go round a circle of hidden counts through it.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.config import CascadeProfile
from careflow.operators import cohorts
from careflow.sources.registry import Registry

SMALL = range(1, 5)
ALL = "all"
_TOP, _BOTTOM = ("total", 0), ("total", 1)

Cell = tuple[str, str]


def _ends(cell: Cell) -> tuple:
    """The two points of the network between which a count flows."""
    row, column = cell
    if row == column == ALL:
        return _BOTTOM, _TOP
    if column == ALL:
        return _TOP, ("row", row)
    if row == ALL:
        return ("column", column), _BOTTOM
    return ("row", row), ("column", column)


def is_open(cell: Cell, hidden: set[Cell], counts: dict[Cell, int]) -> bool:
    """Whether a hidden count has more than one value that fits the counts not in ``hidden``."""
    ways = defaultdict(list)
    for other in hidden - {cell}:
        a, b = _ends(other)
        ways[a].append(b)
        if counts[other]:
            ways[b].append(a)

    def leads(start: tuple, end: tuple) -> bool:
        seen, waiting = {start}, [start]
        while waiting:
            for point in ways[waiting.pop()]:
                if point not in seen:
                    seen.add(point)
                    waiting.append(point)
        return end in seen

    a, b = _ends(cell)
    return leads(b, a) or counts[cell] > 0 and leads(a, b)


def hidden_cells(counts: dict[Cell, int]) -> set[Cell]:
    """Counts to hide in a table with totals (under 'all'): the small ones, and no more others than these need.

    All counts are hidden at first and shown again one by one, totals and
    large counts before others, as long as every small count stays open.
    """
    small = {c for c, n in counts.items() if n in SMALL}
    hidden = set(counts)
    for cell in sorted(hidden - small, key=lambda c: (-c.count(ALL), -counts[c], c)):
        if all(is_open(s, hidden - {cell}, counts) for s in small):
            hidden.remove(cell)
    return hidden


def _protect(table: pd.DataFrame) -> pd.DataFrame:
    counts: dict[Cell, int] = defaultdict(int)
    table = table[table["region"] != ALL]
    for row, column, n in zip(table["region"], table["route"], table["n"]):
        for cell in ((row, column), (row, ALL), (ALL, column), (ALL, ALL)):
            counts[cell] += int(n)
    counts = {(r, c): counts.get((r, c), 0) for r in [*set(table["region"]), ALL] for c in [*set(table["route"]), ALL]}
    hidden = hidden_cells(counts)
    rows = [(*cell, None if cell in hidden else n) for cell, n in sorted(counts.items())]
    return pd.DataFrame(rows, columns=["region", "route", "n"]).astype({"n": "Int64"})


def publishable_counts(reg: Registry, profile: CascadeProfile = CascadeProfile(), cohort: DataFrame | None = None) -> DataFrame:
    """The living cohort by region and transmission route with totals; ``n`` is NULL where it must stay hidden.

    The cohort is counted by Spark; what to hide is decided on the finished
    table, whose size is that of the two code lists.
    """
    cohort = cohort if cohort is not None else cohorts.living_cohort_cascade(reg, profile)
    regions = reg.patient.select("patientid", F.col("regionid").cast("string").alias("region"))
    named = cohort.select("patientid", "route").join(regions, "patientid").select(*[F.coalesce(c, F.lit("Unk.")).alias(c) for c in ("region", "route")])
    counts = named.groupBy("region", "route").agg(F.count(F.lit(1)).alias("n"))
    # A row that counts for nothing, so that an empty cohort still has its total of 0.
    blank = reg.spark.range(1).select(F.lit(ALL).alias("region"), F.lit(ALL).alias("route"), F.lit(0).cast("bigint").alias("n"))
    return counts.unionByName(blank).groupBy().applyInPandas(_protect, "region string, route string, n bigint")
