"""Shared groups, waiting times, usual paths, trend breaks, protected tables and merged records, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from itertools import combinations, product

import numpy as np
from pyspark.sql import functions as F

from careflow.plans import data_quality, overlap, pathways, trends
from careflow.plans.disclosure import ALL, hidden_cells, publishable_counts
from tests.registry_rows import make_registry

D = dt.date


# --- protected tables -----------------------------------------------------------------


def with_totals(inner: np.ndarray) -> np.ndarray:
    """Tables of 2 x 3 counts, one per row of ``inner``, as 3 x 4 counts with totals."""
    t = inner.reshape(-1, 2, 3)
    t = np.concatenate([t, t.sum(axis=1, keepdims=True)], axis=1)
    return np.concatenate([t, t.sum(axis=2, keepdims=True)], axis=2).reshape(-1, 12)


def test_hidden_counts_stay_open_and_no_more_are_hidden_than_needed():
    rng = random.Random(1)
    names = [(r, c) for r in ("a", "b", ALL) for c in ("x", "y", "z", ALL)]
    near = np.array(list(product(range(-2, 3), repeat=6)))
    some_hidden = 0
    for _ in range(60):
        inner = np.array([rng.choice([0, 0, 2, 3, 6, 9, 40]) for _ in range(6)])
        counts = with_totals(inner)[0]
        fitting = with_totals((inner + near)[(inner + near >= 0).all(axis=1)])

        def all_open(hidden: set[int]) -> bool:
            shown = [k for k in range(12) if k not in hidden]
            rest = fitting[(fitting[:, shown] == counts[shown]).all(axis=1)]
            return all(len(np.unique(rest[:, k])) > 1 for k in hidden)

        chosen = {names.index(c) for c in hidden_cells(dict(zip(names, map(int, counts))))}
        small = {k for k in range(12) if 1 <= counts[k] <= 4}
        assert small <= chosen and all_open(chosen) and (small or not chosen)
        others = sorted(chosen - small)
        for n in range(1, len(others) + 1):
            assert not any(all_open(chosen - set(shown)) for shown in combinations(others, n))
        some_hidden += bool(others)
    assert some_hidden > 20


def test_publishable_counts_of_an_empty_cohort_are_a_total_of_zero(spark):
    assert [tuple(r) for r in publishable_counts(make_registry(spark)).collect()] == [(ALL, ALL, 0)]


# --- waiting times --------------------------------------------------------------------


def test_quartiles_of_every_span_keep_their_bound(spark):
    rng = np.random.default_rng(2)
    by_year = {2000 + y: np.floor(rng.exponential(30 * (y + 1), size=40 if y == 3 else 9000)).astype(int) for y in range(8)}
    delays = spark.createDataFrame([("visit", y, int(d)) for y, days in by_year.items() for d in days], "step string, year int, days long")
    got = pathways.delays_by_span(pathways.delay_summaries(delays)).collect()
    assert len(got) == 36
    for r in got:
        days = np.concatenate([by_year[y] for y in range(r.from_year, r.to_year + 1)])
        assert r.n == len(days)
        for share, value in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert (days <= value).sum() >= (share - 0.01) * r.n and (days < value).sum() <= (share + 0.01) * r.n


def test_delays_start_at_registration_and_suppression_needs_treatment(spark):
    # Made-up patients: 2 and 3 share a registration number, 4 was treated before registration.
    person = lambda pid, regnum, registered, treated: (pid, regnum, None, 4, None, registered, None, None, treated, 47, 1, 1, 76)
    visits = [(1, 1, D(2010, 1, 11), 250), (2, 2, D(2011, 3, 1), 250)]
    reg = make_registry(
        spark, investigation=[(151, "viral load")],
        patient=[person(1, 101, D(2010, 1, 1), D(2010, 2, 1)), person(2, 102, D(2011, 1, 1), D(2011, 6, 1)), person(3, 102, D(2011, 2, 1), None), person(4, 104, D(2012, 1, 2), D(2012, 1, 1)), person(5, None, D(2012, 1, 1), D(2012, 1, 9))],
        visit=[(*v, None, None, None, None, None, None, None) for v in visits],
        visitstandard=[(v, day, 151, value, None, None, None, None) for v, day, value in [(1, D(2010, 1, 20), 50.0), (1, D(2010, 3, 2), 2000.0), (1, D(2010, 4, 1), 999.0), (2, D(2011, 6, 1), 10.0)]],
    )
    got = sorted(tuple(r) for r in pathways.care_delays(reg).select("step", "year", "days").collect())
    assert got == [("suppression", 2010, 90), ("suppression", 2011, 151), ("treatment", 2010, 31), ("treatment", 2011, 151), ("visit", 2010, 10), ("visit", 2011, 28), ("visit", 2011, 59)]


# --- usual paths ----------------------------------------------------------------------


def test_usual_paths_equal_a_count_of_all_patterns(spark):
    rng = random.Random(4)
    paths = [rng.choices(pathways.EVENTS[:-1], k=rng.randint(0, 6)) + ["suppressed"] for _ in range(140)]
    counts: dict[str, int] = {}
    for path in paths:
        for pattern in {">".join(c) for n in range(2, len(path) + 1) for c in combinations(path, n)}:
            counts[pattern] = counts.get(pattern, 0) + 1
    got = pathways.usual_paths(spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "id long, path array<string>"))
    # 7 of 140 are exactly 5 %.
    assert 7 in counts.values()
    assert {(r.pattern, r.n, r.share) for r in got.collect()} == {(p, n, n / 140) for p, n in counts.items() if n >= 7}


def test_a_path_ends_with_the_first_suppression(spark):
    person = lambda pid, regnum: (pid, regnum, None, 4, None, None, None, None, None, 47, 1, 1, 76)
    visit = lambda vid, pid, day: (vid, pid, day, 250, None, None, None, None, None, None, None)
    lab = lambda vid, day, test, value: (vid, day, test, value, None, None, None, None)
    given = lambda pid, day, status: (pid, day, status, 1001, day, None, None, None)
    a, b, c, d = D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1), D(2020, 4, 1)
    reg = make_registry(
        spark, patient=[person(1, 101), person(2, 102)], codebook=[(1001, "A+B")], investigation=[(151, "viral load"), (157, "CD4")],
        visit=[visit(1, 1, a), visit(2, 1, c), visit(3, 2, a)],
        visitstandard=[lab(1, a, 157, None), lab(1, a, 151, 1000.0), lab(1, b, 151, 5000.0), lab(1, c, 151, 20.0), lab(1, d, 151, 9000.0), lab(3, a, 151, 4000.0)],
        arvpatient=[given(1, b, 266), given(1, c, 268), given(1, c, 268), given(1, d, 267)],
    )
    paths = {r.id: r.path for r in pathways.paths_to_suppression(reg).collect()}
    assert paths == {101: ["visit", "cd4", "high", "start", "stop", "suppressed"]}
    assert pathways.care_paths(make_registry(spark)).isEmpty()


# --- trends ---------------------------------------------------------------------------


def cheapest(counts: list[int]) -> list[int]:
    """The best division, found by trying all."""
    n, options = len(counts), []
    for k in range(n // 3):
        for breaks in combinations(range(3, n - 2), k):
            edges = [0, *breaks, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(np.polyfit(range(b - a), counts[a:b], 1, full=True)[1].sum() for a, b in zip(edges, edges[1:]))
                options.append((round(cost + 3 * k * math.log(n) * sum(counts) / n, 6), k, edges[:-1]))
    return min(options)[2]


def test_spans_equal_the_best_of_all_divisions():
    rng = random.Random(5)
    for _ in range(40):
        counts = [rng.choice([0, rng.randint(0, 9), rng.randint(0, 80)]) for _ in range(rng.randint(3, 13))]
        assert trends.best_spans(counts) == cheapest(counts)
    assert trends.best_spans([10 + 7 * y for y in range(30)]) == [0]
    assert trends.best_spans([20 * y for y in range(10)] + [200 - 15 * y for y in range(10)]) == [0, 10]


def test_trends_begin_with_the_earliest_year_of_any_region(spark):
    person = lambda pid, region, year: (pid, pid, None, 4, None, D(year, 5, 1), None, None, None, 47, 1, region, 76)
    people = [person(1, 1, 2020), person(2, None, 2022), person(3, None, 2022), person(4, 1, 2024)]
    got = {tuple(r) for r in trends.trend_breaks(make_registry(spark, patient=people)).collect()}
    assert {(r[0], r[1], r[2]) for r in got} == {(1, 2020, 2023), (None, 2020, 2023)}
    assert {r[0]: (round(r[3], 9), round(r[4], 9)) for r in got} == {1: (-0.3, 0.7), None: (0.2, 0.2)}


# --- groups and records ---------------------------------------------------------------


def test_stored_groups_answer_a_span_of_months(spark):
    rng = random.Random(6)
    months = [D(2020, m, 1) for m in range(1, 7)]
    members = [(m, g, rng.choice([0, 5, rng.randint(1, 200_000)])) for m in months for g in ("seen", "treated") for _ in range(300)]
    bits = overlap.as_bitmaps(spark.createDataFrame(members * 2, "month date, group string, id long"))
    got = overlap.overlap(overlap.over_span(bits, months[1], months[3]), ("seen", "treated")).collect()
    seen, treated = ({i for m, g, i in members if g == name and months[1] <= m <= months[3]} for name in ("seen", "treated"))
    assert [tuple(r) for r in got] == [(months[1], "seen", "treated", len(seen), len(treated), len(seen & treated))]


def test_merging_the_merged_tables_changes_nothing(spark, odd):
    from careflow.sources.registry import Registry

    reg, folders = Registry.from_parquet(spark, odd), [tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2)]
    first = data_quality.merge_duplicates(reg, folders[0])
    assert first.agg(F.sum("n_merged")).first()[0] == reg.patient.count()
    again = reg
    for table in ("patient", "visit", "arvpatient"):
        stored = spark.read.parquet(f"{folders[0]}/{table}")
        assert stored.columns == reg.table(table).columns
        again = again.with_table(table, stored)
    second = data_quality.merge_duplicates(again, folders[1])
    assert first.drop("n_merged").exceptAll(second.drop("n_merged")).isEmpty() and first.count() == second.count()
