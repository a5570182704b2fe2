"""A patient holding a large share of all events: exact results and map-side combining."""

from __future__ import annotations

import datetime as dt
import random

from careflow.operators import facts
from tests.registry_rows import make_registry

D = dt.date


def _skewed_registry(spark):
    # Made-up registry: patient 1 holds about half of all visits, labs and
    # dispensings; twenty other patients share the rest.
    rnd = random.Random(7)
    patients = [(p, 100 + p, None, 4 if p % 2 else 5, D(1980, 1, 1), D(2010, 1, 1), None, None, None, 47, 1, 1, 76)
                for p in range(1, 22)]
    visits, labs, arvs = [], [], []
    vid = 0
    for p in range(1, 22):
        n = 400 if p == 1 else 20
        for _ in range(n):
            vid += 1
            day = D(2015, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3300))
            visits.append((vid, p, day, 250, 1, None, None, None, 1, 1, None))
            value = rnd.choice([None, 20.0, 150.0, 999.0, 5000.0])
            labs.append((vid, day, 151, value, None, 1, 1, dt.datetime(2023, 1, 1)))
            status = rnd.choice([None, 268, 530, 600])
            arvs.append((p, D(2023, 12, 1) + dt.timedelta(days=rnd.randrange(0, 31)), status, 1001, day, 1, 0, 1))
    reg = make_registry(spark, patient=patients, visit=visits, visitstandard=labs, arvpatient=arvs,
                        codebook=[(1001, "A+B")], investigation=[(151, "vl")])
    return reg, patients, visits, labs, arvs


def test_latest_vl_with_a_hot_patient_matches_brute_force(spark):
    reg, patients, visits, labs, _ = _skewed_registry(spark)
    patient_of_visit = {v[0]: v[1] for v in visits}
    regnum = {p[0]: p[1] for p in patients}
    expected = {}
    for vid, day, _test, value, *_ in labs:
        if value is None:
            continue
        pid = regnum[patient_of_visit[vid]]
        best = expected.get(pid)
        if best is None or (day, value) > best:
            expected[pid] = (day, value)
    got = {r.id: (r.vl_date, r.vl_result) for r in facts.latest_vl(reg).collect()}
    assert got == expected


def test_on_treatment_with_a_hot_patient_matches_brute_force(spark):
    reg, patients, _, _, arvs = _skewed_registry(spark)
    regnum = {p[0]: p[1] for p in patients}
    stops = {268, 302, 354, 357}
    expected = {regnum[p] for p, _day, status, *_ in arvs if status is None or status not in stops}
    assert {r.id for r in facts.on_treatment_annual(reg).collect()} == expected


def test_event_reductions_combine_before_the_shuffle(spark):
    reg = _skewed_registry(spark)[0]
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (facts.latest_vl(reg), facts.last_visit_cascade(reg), facts.supply_length(reg)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "partial_max" in plan
            assert "PythonUDF" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _pct(n: int, d: int):
    from decimal import ROUND_HALF_EVEN, Decimal

    return None if d == 0 else float((Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.1"), ROUND_HALF_EVEN))


def test_suppression_trend_with_a_hot_patient_matches_brute_force(spark):
    from careflow.plans.cascade import suppression_trend

    reg, patients, visits, labs, _ = _skewed_registry(spark)
    patient_of_visit = {v[0]: v[1] for v in visits}
    regnum = {p[0]: p[1] for p in patients}
    last = {}
    for vid, day, _test, value, *_ in labs:
        key = (regnum[patient_of_visit[vid]], day.year)
        rank = (day, value is None, value if value is not None else 0.0)
        if key not in last or rank > last[key][0]:
            last[key] = (rank, value)
    expected = {}
    for (_, year), (_, value) in last.items():
        t, w, u1, u2 = expected.get(year, (0, 0, 0, 0))
        expected[year] = (t + 1, w + (value is not None), u1 + (value is not None and value < 1000),
                          u2 + (value is not None and value < 200))
    want = [(y, t, w, u1, u2, _pct(u1, t), _pct(u2, t)) for y, (t, w, u1, u2) in sorted(expected.items())]
    assert [tuple(r) for r in suppression_trend(reg).collect()] == want


def test_treatment_interruptions_with_a_hot_patient_matches_brute_force(spark):
    from careflow.plans.activity import treatment_interruptions

    _, patients, visits, labs, arvs = _skewed_registry(spark)
    # Made-up earlier dispensings spread over nine years, most of them for
    # the hot patient, so that gaps both over and under 90 days occur.
    rnd = random.Random(11)
    for p in [1] * 600 + list(range(2, 22)) * 10:
        day = D(2015, 1, 1) + dt.timedelta(days=rnd.randrange(0, 3200))
        arvs.append((p, day, rnd.choice([None, 268, 530]), 1001, day, 1, 0, 1))
    reg = make_registry(spark, patient=patients, visit=visits, visitstandard=labs, arvpatient=arvs,
                        codebook=[(1001, "A+B")], investigation=[(151, "vl")])
    regnum = {p[0]: p[1] for p in patients}
    stops = {268, 302, 354, 357, 364, 539, 598, 626, 627}
    days = {}
    for p, day, status, *_ in arvs:
        if status is None or status not in stops:
            days.setdefault(regnum[p], set()).add(day)
    per_year = {}
    for rid, ds in days.items():
        ordered = sorted(ds)
        for i, day in enumerate(ordered):
            new, back = per_year.get((rid, day.year), (False, False))
            gap = None if i == 0 else (day - ordered[i - 1]).days
            per_year[(rid, day.year)] = (new or gap is None, back or (gap is not None and gap > 90))
    expected = {}
    for (_, year), (new, back) in per_year.items():
        n, a, b = expected.get(year, (0, 0, 0))
        expected[year] = (n + 1, a + new, b + back)
    want = [(y, n, a, b, _pct(b, n)) for y, (n, a, b) in sorted(expected.items())]
    assert any(b for _, _, _, b, _ in want)
    assert [tuple(r) for r in treatment_interruptions(reg).collect()] == want
