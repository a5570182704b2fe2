"""Relational helpers and the screening result classes, on small hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from careflow.operators.relational import (
    attach_totals,
    count_of_groups,
    count_unique,
    coverage,
    except_rows,
    head_rows,
    join_on,
    sort_rows,
    with_total,
)
from careflow.operators.summaries import summary_mixed
from careflow.plans.screening import result_class


def test_result_class_reads_free_text(spark):
    # Made-up result spellings, as typed by hand.
    texts = ["negative", " Negative ", "NEG", "POS", "positive", "отрицательный", "Положительный",
             "indeterminate", "", "   ", None, "weakly reactive"]
    df = spark.createDataFrame([(t,) for t in texts], "result string")
    assert [r.c for r in df.select(result_class().alias("c")).collect()] == [
        "negative", "negative", "negative", "positive", "positive", "negative", "positive",
        "indeterminate", "unknown", "unknown", "unknown", "unknown",
    ]


def test_totals_reach_every_row_without_changing_row_count(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("b", None)], "k string, v int")
    got = with_total(df).orderBy("k", F.asc_nulls_last("v")).collect()
    assert [(r.k, r.v, r.total) for r in got] == [("a", 1, 3), ("b", 2, 3), ("b", None, 3)]
    both = attach_totals(df, df.agg(F.sum("v").alias("s"), F.count("v").alias("c")))
    assert {(r.s, r.c) for r in both.collect()} == {(3, 2)}
    assert both.count() == 3


def test_totals_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "k string")
    assert with_total(empty).count() == 0


def test_join_on_null_rule_and_key_names(spark):
    left = spark.createDataFrame([(1, "x"), (None, "y"), (2, "z")], "id int, a string")
    right = spark.createDataFrame([(1, "p"), (None, "q"), (3, "r")], "pid int, b string")
    plain = {(r.id, r.a, r.b) for r in join_on(left, right, "id", "pid").collect()}
    assert plain == {(1, "x", "p")}
    nulls = {(r.id, r.a, r.b) for r in join_on(left, right, "id", "pid", null_equal=True).collect()}
    assert nulls == {(1, "x", "p"), (None, "y", "q")}
    right_kept = {(r.id, r.a, r.b) for r in join_on(left, right, "id", "pid", how="right").collect()}
    assert right_kept == {(1, "x", "p"), (None, None, "q"), (3, None, "r")}
    assert join_on(left, right, "id", "pid", how="left_anti").columns == ["id", "a"]


def test_count_of_groups_and_count_unique_keep_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, None), (3, None)], "id int, band string")
    got = {(r.band, r.n) for r in count_of_groups(df, "id", "band").collect()}
    assert got == {("a", 2), ("b", 1), (None, 1)}
    assert count_unique(df, "band").first().n == 3


def test_except_rows_is_distinct_and_null_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "i int, s string")
    b = spark.createDataFrame([(3, "y")], "i int, s string")
    assert sorted(except_rows(a, b).collect(), key=lambda r: r.i) == [(1, None), (2, "x")]
    assert except_rows(a, a.where("i = 1")).count() == 2


def test_sort_rows_nulls_last_and_head(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3), (2, 4)], "k int, v int")
    assert [r.v for r in sort_rows(df, "k", "v").collect()] == [3, 2, 4, 1]
    assert [r.v for r in sort_rows(df, "k", "v", descending=["k"]).collect()] == [2, 4, 3, 1]
    assert [r.v for r in sort_rows(df, "k", nulls_first=["k"]).collect()][0] == 1
    assert [r.v for r in head_rows(df, "v", n=2, descending=["v"]).collect()] == [4, 3]


def test_coverage_rounds_half_to_even_and_handles_empty(spark):
    df = spark.createDataFrame([(True,), (False,), (None,), (True,), (True,), (False,), (False,), (False,)], "f boolean")
    r = coverage(df, F.col("f")).first()
    assert (r.total, r.covered, r.pct) == (8, 3, 38.0)
    e = coverage(spark.createDataFrame([], "f boolean"), F.col("f")).first()
    assert (e.total, e.covered, e.pct) == (0, 0, None)


def test_summary_mixed_splits_kinds(spark):
    rows = [(i, "M" if i % 2 else "F", float(i)) for i in range(20)] + [(99, None, None)]
    df = spark.createDataFrame(rows, "id int, sex string, x double")
    cat, num = summary_mixed(df, ["sex", "x"])
    assert cat is not None and num is not None
    levels = {(r["variable"], r["level"]) for r in cat.collect()}
    assert ("sex", "M") in levels and ("sex", "F") in levels
    assert num.count() >= 1


def test_screening_history_windows(spark):
    from careflow.plans.screening import screening_history
    from tests.registry_rows import make_registry

    d = __import__("datetime").date
    # Made-up patients and screenings.
    patients = [(p, 100 + p, None, 4, d(1980, 1, 1), d(2010, 1, 1), None, None, None, 47, 1, 1, 76) for p in (1, 2, 3, 4)]
    visits = [(v, (v - 1) // 10 + 1, None, 250, 1, None, None, None, 1, 1, None) for v in range(1, 41)]
    rows = [
        # patient 1: negative, indeterminate, negative, then positive; a later negative is ignored
        (1, d(2020, 1, 1), 149, "negative"), (2, d(2020, 6, 1), 149, "indeterminate"),
        (3, d(2021, 1, 1), 149, " NEG"), (4, d(2021, 3, 1), 149, "POS"), (5, d(2022, 1, 1), 149, "negative"),
        # patient 2: same-day negative and positive, no earlier negative
        (11, d(2021, 5, 5), 149, "negative"), (12, d(2021, 5, 5), 149, "positive"),
        # patient 3: only negatives, and an undated positive
        (21, d(2020, 1, 1), 150, "negative"), (22, None, 150, "positive"),
        # patient 4: two types, each with its own window
        (31, d(2019, 1, 1), 148, "negative"), (32, d(2019, 2, 1), 148, "positive"),
        (33, d(2019, 1, 15), 150, "negative"), (34, d(2019, 3, 1), 150, "positive"),
    ]
    reg = make_registry(spark, patient=patients, visit=visits, visitscreening=rows,
                        codebook=[(148, "a"), (149, "b"), (150, "c")])
    got = {(r.regnum, r.vaccinationid): (r.first_positive, r.last_negative_before, r.window_days)
           for r in screening_history(reg).collect()}
    assert got == {
        (101, 149): (d(2021, 3, 1), d(2021, 1, 1), 59),
        (102, 149): (d(2021, 5, 5), None, None),
        (104, 148): (d(2019, 2, 1), d(2019, 1, 1), 31),
        (104, 150): (d(2019, 3, 1), d(2019, 1, 15), 45),
    }


def test_provider_screening_coverage_counts(spark):
    from careflow.plans.screening import provider_screening_coverage
    from tests.registry_rows import make_registry

    d = __import__("datetime").date
    # Made-up patients: (patientid, regnum, doctorid, deathdate).  Patient 6
    # shares registration number 104 with patient 4 under another provider;
    # patient 7 died before the year and patient 8 has no registration number.
    people = [(1, 101, 1, None), (2, 102, 1, None), (3, 103, 1, None), (4, 104, 2, None),
              (5, 105, None, None), (6, 104, 3, None), (7, 107, 2, d(2022, 5, 1)), (8, None, 2, None)]
    patients = [(p, r, None, 4, d(1980, 1, 1), d(2010, 1, 1), dd, None, None, 47, doc, 1, 76)
                for p, r, doc, dd in people]
    visits = [(10 * p, p, d(2023, 3, 1), 250, 1, None, None, None, 1, 1, None) for p, *_ in people]
    rows = [
        (10, d(2023, 2, 1), 149, "negative"),  # screened in the year
        (20, d(2022, 2, 1), 149, "negative"),  # screened the year before only
        (30, d(2023, 2, 1), 150, "negative"),  # another screening type
        (40, d(2023, 7, 1), 149, "??"),        # unreadable result still counts
        (40, d(2023, 8, 1), 149, "positive"),  # a second screening of the same patient
        (70, d(2023, 2, 1), 149, "negative"),  # dead patient, outside the cohort
        (80, d(2023, 2, 1), 149, "negative"),  # no registration number
    ]
    reg = make_registry(spark, patient=patients, visit=visits, visitscreening=rows,
                        codebook=[(149, "b"), (150, "c")],
                        personell=[(1, "Ann", "Lee"), (2, "Bob", "Ray"), (3, "Zed", None)])
    got = [tuple(r) for r in provider_screening_coverage(reg).collect()]
    assert got == [
        ("NA NA", 149, 1, 0, 0.0),
        ("Ann Lee", 149, 3, 1, 33.3),
        ("Bob Ray", 149, 1, 1, 100.0),
        ("Zed NA", 149, 1, 1, 100.0),
    ]


def test_suppression_trend_picks_last_result_of_each_year(spark):
    from careflow.plans.cascade import suppression_trend
    from tests.registry_rows import make_registry

    d = __import__("datetime").date
    # Made-up patients; patients 1 and 2 share registration number 101 and
    # patient 4 has none.
    people = [(1, 101), (2, 101), (3, 103), (4, None)]
    patients = [(p, r, None, 4, d(1980, 1, 1), d(2010, 1, 1), None, None, None, 47, 1, 1, 76) for p, r in people]
    visits = [(10 * p + k, p, d(2022, 1, 1), 250, 1, None, None, None, 1, 1, None) for p, _ in people for k in range(5)]
    labs = [
        # 101 in 2022: 5000 then 40 later in the year under the other patientid -> suppressed
        (10, d(2022, 2, 1), 151, 5000.0), (20, d(2022, 9, 1), 151, 40.0),
        # 101 in 2023: same-day 100 and NULL -> NULL wins: tested, no result
        (11, d(2023, 3, 1), 151, 100.0), (21, d(2023, 3, 1), 151, None),
        # 103 in 2023: 150 then 800 -> under 1000, not under 200; an undated row is ignored
        (30, d(2023, 1, 1), 151, 150.0), (31, d(2023, 6, 1), 151, 800.0), (32, None, 151, 5.0),
        # 103: a CD4 row is not a viral load; unknown test codes never count
        (33, d(2022, 6, 1), 157, 10.0), (34, d(2022, 6, 1), 999, 10.0),
        # no registration number
        (40, d(2023, 6, 1), 151, 10.0),
    ]
    rows = [(v, sd, inv, rn, None, 1, 1, None) for v, sd, inv, rn in labs]
    reg = make_registry(spark, patient=patients, visit=visits, visitstandard=rows,
                        investigation=[(151, "vl"), (157, "cd4")])
    got = [tuple(r) for r in suppression_trend(reg).collect()]
    assert got == [
        (2022, 1, 1, 1, 1, 100.0, 100.0),
        (2023, 2, 1, 1, 0, 50.0, 0.0),
    ]


def test_suppression_trend_agrees_with_the_cascade_year(spark, sf001):
    from careflow.plans import queries

    row = queries.suppression_trend(spark, sf001).where("vl_year = 2023").first()
    last = queries.latest_vl_2023(spark, sf001)
    assert row.tested == last.count()
    assert row.und1000 == last.where("und1000 = 'Und1000'").count()
    assert row.und200 == last.where("und200 = 'Und200'").count()


def test_treatment_interruptions_gaps(spark):
    from careflow.plans.activity import treatment_interruptions
    from tests.registry_rows import make_registry

    d = __import__("datetime").date
    # Made-up patients; 1 and 2 share registration number 101.
    people = [(1, 101), (2, 101), (3, 103), (4, None)]
    patients = [(p, r, None, 4, d(1980, 1, 1), d(2010, 1, 1), None, None, None, 47, 1, 1, 76) for p, r in people]
    arv = [
        # 101: first day 2022-01-10 under both patientids; back 2022-04-10 (exactly 90 days: no return)
        (1, d(2022, 1, 10), None, 7), (2, d(2022, 1, 10), 500, 7), (1, d(2022, 4, 10), None, 7),
        # 101 in 2023: 2023-01-10 is 275 days later -> a return; the same day again from patient 2
        (2, d(2023, 1, 10), None, 7), (1, d(2023, 1, 10), None, 7), (1, d(2023, 2, 10), None, 7),
        # 103: a stop-type status and an unknown regimen are not dispensing days, nor is an undated row
        (3, d(2022, 6, 1), None, 7), (3, d(2022, 6, 20), 268, 7), (3, d(2022, 12, 1), None, 999),
        (3, None, None, 7), (3, d(2022, 9, 1), None, 7),  # 92 days after 2022-06-01 -> a return
        # no registration number
        (4, d(2023, 5, 1), None, 7),
    ]
    rows = [(p, day, status, regimen, None, 1, None, None) for p, day, status, regimen in arv]
    reg = make_registry(spark, patient=patients, arvpatient=rows, codebook=[(7, "regimen")])
    got = [tuple(r) for r in treatment_interruptions(reg).collect()]
    assert got == [
        (2022, 2, 2, 1, 50.0),
        (2023, 1, 0, 1, 100.0),
    ]


def test_cd4_at_diagnosis_interpolates_quartiles(spark):
    import numpy as np

    from careflow.plans.cascade import cd4_at_diagnosis

    # Made-up first CD4 counts; 2020 has one patient and 2021 a repeated value.
    values = {2019: [50.0, 120.0, 310.0, 480.0, 900.0, 35.0], 2020: [200.0], 2021: [350.0, 350.0, 10.0, 1200.0]}
    rows = [(y, v) for y, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "reg_year int, cd4 double")
    got = [tuple(r) for r in cd4_at_diagnosis(df).collect()]
    want = [(y, len(vs), *(float(np.percentile(vs, q)) for q in (25, 50, 75))) for y, vs in sorted(values.items())]
    assert got == want


def test_retention_in_care_counts(spark):
    from careflow.plans.activity import retention_in_care
    from tests.registry_rows import make_registry

    d = __import__("datetime").date
    # Made-up patients: (patientid, regnum, deathdate); 1 and 2 share 101.
    people = [(1, 101, None), (2, 101, None), (3, 103, d(2021, 6, 1)), (4, 104, None), (5, 105, None), (6, None, None)]
    patients = [(p, r, None, 4, d(1980, 1, 1), d(2010, 1, 1), dd, None, None, 47, 1, 1, 76) for p, r, dd in people]
    seen = [
        (1, d(2020, 3, 1), 250), (2, d(2021, 3, 1), None),   # 101: back in 2021 under the other patientid
        (3, d(2020, 5, 1), 250), (3, d(2021, 1, 1), 250),    # 103: dies in 2021, not eligible in 2020
        (4, d(2020, 5, 1), 255), (4, None, 250),             # 104: left the country in 2020; undated visit ignored
        (5, d(2020, 7, 1), 250),                             # 105: not seen in 2021
        (6, d(2020, 7, 1), 250), (6, d(2021, 7, 1), 250),    # no registration number
    ]
    visits = [(i, p, day, status, 1, None, None, None, 1, 1, None) for i, (p, day, status) in enumerate(seen)]
    reg = make_registry(spark, patient=patients, visit=visits)
    got = [tuple(r) for r in retention_in_care(reg).collect()]
    # 2021 is the latest year with visits, so it has no row.
    assert got == [(2020, 4, 1, 1, 2, 1, 50.0)]
