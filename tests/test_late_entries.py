"""What entries that arrive late change: the stored cascade, medication alerts, regimens at a test, roster numbers."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow.functions.expressions import format_mean_sd
from careflow.operators.relational import as_of_join
from careflow.plans import cascade, refresh
from careflow.plans.data_quality import one_slip_apart
from careflow.sources.upsert import upsert_lab_results, upsert_registry
from careflow.streaming import medication_gaps
from careflow.streaming.epochs import write_epochs
from tests.registry_rows import make_registry

D, T = dt.date, dt.datetime


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# --- as-of join ------------------------------------------------------------------


def test_as_of_join_equals_a_lookup_also_for_a_hot_key(spark):
    rng = random.Random(2)
    key = lambda: 1 if rng.random() < 0.5 else rng.randint(2, 9)
    states = {(key(), rng.randint(0, 400)): rng.choice([None, 5, 6]) for _ in range(300)}
    events = [(key(), rng.randint(0, 400), n) for n in range(600)]
    got = as_of_join(
        spark.createDataFrame(events, "id int, day int, n int"), spark.createDataFrame([(*k, v) for k, v in states.items()], "id int, day int, value int"), "id", "day"
    ).collect()
    assert len(got) == len(events)
    for r in got:
        days = [d for i, d in states if i == r.id and d <= r.day]
        assert (r.state and tuple(r.state)) == ((max(days), states[r.id, max(days)]) if days else None)


# --- typing slips ------------------------------------------------------------------


def slip_between(typed: str, meant: str) -> str | None:
    if len(typed) == len(meant):
        differ = [i for i, (a, b) in enumerate(zip(typed, meant)) if a != b]
        if len(differ) == 1:
            return "replaced"
        i = differ[0] if len(differ) == 2 else None
        return "swapped" if i is not None and differ[1] == i + 1 and typed[i : i + 2] == meant[i : i + 2][::-1] else None
    longer, shorter = sorted((typed, meant), key=len, reverse=True)
    if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))):
        return "left_out" if shorter == typed else "added"
    return None


def test_slips_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    typed = [0, 1, 10, 11, 100, -12, None, *(rng.randint(0, 3000) for _ in range(150)), 2**62]
    meant = [0, 2, 12, 110, 1000, *(rng.randint(0, 3000) for _ in range(150)), 2**62 + 1]
    got = one_slip_apart(spark.createDataFrame([(x,) for x in typed * 2], "id long"), spark.createDataFrame([(x,) for x in meant], "id long"))
    pairs = {(a, b, slip_between(str(a), str(b))) for a in typed for b in meant if a is not None and a >= 0}
    found = [tuple(r) for r in got.collect()]
    assert sorted(found) == sorted(p for p in pairs if p[2])
    assert {p[2] for p in found} == {"replaced", "left_out", "added", "swapped"}


# --- the stored cascade --------------------------------------------------------------


@pytest.fixture(scope="module")
def entries(spark):
    """A made-up registry of four patients whose events were entered in three steps; step 2 brings a visit whose lab row came in step 1."""
    person = lambda pid, regnum: (pid, regnum, None, 4, D(1980, 1, 1), D(2010, 1, 1), None, None, None, 47, 1, 1, 76)
    visit = lambda vid, pid, day, status: (vid, pid, day, status, 1, None, None, None, 1, 1, None)
    lab = lambda vid, day, value: (vid, day, 151, value, None, 1, 1, None)
    given = lambda pid, day: (pid, day, None, 1001, day, 1, 0, 1)
    steps = [
        dict(visit=[visit(1, 1, D(2023, 3, 1), 250), visit(2, 2, D(2023, 4, 1), 250)], visitstandard=[lab(1, D(2023, 3, 1), 50.0)], arvpatient=[given(2, D(2023, 12, 5))]),
        dict(visit=[visit(3, 2, D(2024, 1, 9), 255)], visitstandard=[lab(4, D(2023, 9, 1), 5000.0)], arvpatient=[]),
        dict(visit=[visit(4, 1, D(2023, 9, 1), 250), visit(5, 2, D(2024, 2, 1), 250)], visitstandard=[], arvpatient=[given(1, D(2023, 12, 30))]),
    ]
    fixed = dict(patient=[person(1, 101), person(2, 102), person(3, 103), person(4, 101)], codebook=[(1001, "A+B")], investigation=[(151, "viral load")])
    registry = lambda tables: make_registry(spark, **fixed, **tables)
    so_far = [{t: [r for s in steps[: k + 1] for r in s[t]] for t in steps[0]} for k in range(len(steps))]
    return [(registry(all_rows), registry(own)) for all_rows, own in zip(so_far, steps)]


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_each_extract_leaves_the_cascade_of_a_full_run(spark, entries):
    path = fresh_dir()
    for number, (received, entered) in enumerate(entries):
        for _ in range(2):  # the second time changes nothing
            refresh.CascadeStore(spark, path).apply(number, received, entered)
        store = refresh.CascadeStore(spark, path)
        assert len(store.applied()) == number + 1
        assert same(store.table(), cascade.cascade_table(received))
    log = {r["extract"]: r.asDict() for r in store.log().collect()}
    # Patient 2 leaves the cascade with the second extract and comes back with the third.
    assert [log[k]["diagnosed"] for k in range(3)] == [4, 3, 4]
    assert [log[k]["changed"] for k in range(3)] == [4, 1, 3]


def test_patients_without_new_entries_keep_their_stored_row(spark, entries):
    store = refresh.CascadeStore(spark, fresh_dir())
    store.apply(0, *entries[0])
    folder = f"{store.path}/marked"
    marked = spark.read.parquet(store.applied()[0][1]).withColumn("in_care", F.lit("marked"))
    marked.write.parquet(folder)
    spark.createDataFrame([(1, folder)], "extract int, folder string").write.mode("append").parquet(f"{store.path}/records")
    store.apply(2, *entries[2])
    assert {r.patientid for r in store.table().collect() if r.in_care == "marked"} == {3}
    assert {r.patientid for r in spark.read.parquet(store.applied()[-1][1]).where("changed").collect()} == {1, 2, 4}


def test_an_extract_reads_only_the_lab_rows_it_completes(spark, monkeypatch):
    # Made-up entries: a lab row typed in after its visit, one before its visit, and one on the same day.
    visits, labs = {1: T(2023, 5, 1), 2: T(2024, 2, 3), 3: None}, {1: T(2024, 3, 1), 2: T(2024, 1, 5), 3: T(2022, 1, 1)}
    reg = make_registry(
        spark, patient=[], arvpatient=[],
        visit=[(v, 1, D(2023, 4, 1), 250, 1, None, None, None, 1, 1, at) for v, at in visits.items()],
        visitstandard=[(v, D(2023, 4, 1), 151, 50.0, None, 1, 1, at) for v, at in labs.items()],
    )
    read = {}

    def note(_, number, received, entered):
        assert received is None  # nothing that came earlier is read again
        read[number] = [r.visitid for r in entered.lab_visits((151,)).collect()]

    monkeypatch.setattr(refresh.CascadeStore, "apply", note)
    refresh.refresh_by_month(reg, fresh_dir())
    assert {n: ids for n, ids in read.items() if ids} == {0: [3], 2: [2], 3: [1]}


# --- medication alerts -----------------------------------------------------------------


def test_late_refill_withdraws_an_alert_and_a_restart_repeats_none(spark):
    given = lambda pid, day, entered: (pid, day, None, 1001, entered, 1, 0, 1)
    people = [(p, 100 + p, None, 4, None, None, D(2023, 6, 1) if p == 3 else None, None, None, 47, 1, 1, 76) for p in (1, 2, 3)]
    jan, until = D(2023, 1, 1), D(2023, 12, 31)
    first = [given(p, jan, jan) for p in (1, 2, 3)] * 2
    # Patient 1's refill of February is entered in May, patient 2 really came back in May.
    later = [given(1, D(2023, 1, 31), D(2023, 5, 1)), given(2, D(2023, 5, 1), D(2023, 5, 1))]
    reg = make_registry(spark, patient=people, codebook=[(1001, "A+B")], arvpatient=first + later)
    run, entered = fresh_dir(), F.col("createdate")
    for new in (entered < D(2023, 2, 1), entered > D(2023, 2, 1), entered > D(2024, 1, 1)):  # the last brings nothing
        reg.arvpatient.where(new).write.mode("append").parquet(f"{run}/landing")
        stream = spark.readStream.schema(reg.arvpatient.schema).parquet(f"{run}/landing")
        updates = medication_gaps.supply_updates(stream, reg.patient, reg.codebook, until)
        write_epochs(updates, f"{run}/sink", f"{run}/checkpoint").awaitTermination()
    gaps = {tuple(r) for r in medication_gaps.current_gaps(spark, f"{run}/sink", reg.patient, until).collect()}
    assert gaps == {
        (101, D(2023, 3, 2), 305, None),
        (102, D(2023, 1, 31), 90, D(2023, 5, 1)), (102, D(2023, 5, 31), 215, None),
        (103, D(2023, 1, 31), 121, None),  # up to the day before death
    }
    alerts = {(r.id, r.run_out, r.issued, r.withdrawn) for r in medication_gaps.alert_log(spark, f"{run}/sink", reg.patient, until).collect()}
    assert alerts == {
        (101, D(2023, 1, 31), D(2023, 2, 28), D(2023, 5, 1)), (101, D(2023, 3, 2), D(2023, 5, 1), None),
        (102, D(2023, 1, 31), D(2023, 2, 28), None), (102, D(2023, 5, 31), D(2023, 6, 28), None),
        (103, D(2023, 1, 31), D(2023, 2, 28), None),
    }


# --- upserts without rows ------------------------------------------------------------------


def test_upserts_of_empty_sources_give_empty_typed_tables(spark):
    reg = make_registry(spark)
    labs = upsert_lab_results(spark, reg.visitstandard, fresh_dir())
    visits = upsert_registry(spark, reg.patient, reg.visit, fresh_dir())
    assert labs.isEmpty() and dict(labs.dtypes) == dict(reg.visitstandard.dtypes)
    assert visits.isEmpty() and dict(visits.dtypes) == dict(reg.visit.dtypes)


def test_a_single_value_has_a_cell_without_deviation(spark):
    cells = spark.createDataFrame([(12.0, None), (3.25, 1.5)], "mean double, sd double").select(format_mean_sd("mean", "sd").alias("c"))
    assert [r.c for r in cells.collect()] == ["12.0", "3.3 (1.5)"]
