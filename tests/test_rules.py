"""Hand-written cases for the definitions whose NULL, tie and threshold rules matter."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from careflow.config import BAND_LEGACY_THREE, BAND_THREE, AnnualProfile, CascadeProfile
from careflow.functions import expressions as E
from careflow.functions import recodes as R
from careflow.operators import facts
from careflow.operators.cohorts import living_cohort_annual
from careflow.operators.relational import breakdown, reconcile, zero_filled
from careflow.operators.summaries import COLUMN, TableSpec, summary_tables
from careflow.plans import annual, cascade
from careflow.sources.loaders import roster_load
from tests.registry_rows import make_registry

D = dt.date


def one(df, col):
    return [r[col] for r in df.collect()]


def test_sex_and_route_recodes(spark):
    df = spark.createDataFrame([(None, None), (6, 53), (4, 48), (None, 48), (5, 49)], "g int, t int")
    got = df.select(
        R.sex("g").alias("loose"), R.sex_strict("g").alias("strict"), R.route("t", R.sex("g"), "HOMO").alias("r2"),
        R.route_legacy("t", "g").alias("r3"), R.route_binary("t").alias("r4"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (None, None, "OTHER", "Other", None),
        ("F", None, None, "Other", "OTHER"),
        ("M", "M", "MHETERO", "HETM", "OTHER"),
        (None, None, None, "Other", "OTHER"),
        ("F", "F", "HOMO", "HOMO", "OTHER"),
    ]


def test_age_bands_edges(spark):
    df = spark.createDataFrame([(15, "M"), (14, "F"), (0, "M"), (15, None)], "age int, sex string")
    got = df.select(
        R.band_coarse("age", "sex").alias("c"), R.band_coarse_strict("age", "sex").alias("s"),
        R.age_band("age", BAND_THREE).alias("b3"), R.age_band("age", BAND_LEGACY_THREE).alias("l3"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("M15+", None, "15-24", "15-24"),
        ("<15", "<15", "0-14", "<15"),
        ("<15", "<15", "0-14", None),
        (None, None, "15-24", "15-24"),
    ]


def test_calendar_and_elapsed_age_differ_at_year_end(spark):
    df = spark.createDataFrame([(D(2008, 12, 31),)], "b date")
    r = df.select(E.calendar_age("b", 2023).alias("cal"), E.elapsed_age("b", D(2023, 12, 31)).alias("el")).first()
    assert (r.cal, r.el) == (15, 14)


def test_percent_rounds_half_to_even_and_zero_total_is_null(spark):
    df = spark.createDataFrame([(1, 8), (1, 0), (1, 3)], "n long, t long")
    assert one(df.select(E.percent("n", "t", 0).alias("p")), "p") == [12.0, None, 33.0]


def test_unite_writes_missing_parts(spark):
    df = spark.createDataFrame([(None, "X"), (None, None)], "f string, l string")
    assert one(df.select(E.unite("f", "l").alias("n")), "n") == ["NA X", "NA NA"]


def test_roster_text_ids(spark):
    # made-up roster cells as typed into a spreadsheet
    raw = [("123", "y"), ("123.0", "Y"), (" 124 ", "yes"), ("n/a", "y"), ("#REF!", "y"), ("", "y"), (None, "y"), ("12.5", "y"), ("125.00", None)]
    reg = make_registry(spark, art_roster=raw)
    got = sorted(tuple(r) for r in roster_load(reg).collect())
    assert got == [(123, "y"), (124, "y"), (125, "y")]


PAT = [
    # patientid, regnum, pin, genderid, birthdate, regdate, deathdate, deathfixdate, arvdate, transferid, doctorid, regionid, citizenshipid
    (1, 101, None, 4, D(1980, 1, 1), D(2010, 1, 1), None, None, D(2010, 2, 1), 47, 1, 1, 76),
    (2, 102, None, 5, D(1990, 1, 1), D(2012, 1, 1), None, None, None, 48, 1, 1, 76),
    (3, 103, None, 4, D(1985, 1, 1), D(2015, 1, 1), D(2023, 12, 31), None, None, 49, 2, 1, 76),
    (4, 104, None, 4, D(1985, 1, 1), D(2015, 1, 1), D(2024, 1, 1), None, None, 49, 2, 1, 76),
    (5, 105, None, 5, D(1970, 1, 1), D(2000, 1, 1), None, None, None, 48, None, 1, 76),
    (6, None, None, 4, D(1900, 1, 1), None, None, None, None, None, None, None, None),
]


def visit(vid, pid, day, status):
    return (vid, pid, day, status, 1, None, 60.0, 170.0, 1, 1, None)


def test_last_visit_ties_and_undated(spark):
    visits = [
        visit(1, 1, D(2023, 5, 1), 250), visit(2, 1, D(2023, 5, 1), 255),  # 255 wins the day
        visit(3, 2, D(2023, 5, 1), 255), visit(4, 2, D(2023, 5, 1), None),  # NULL status wins
        visit(5, 5, D(2023, 5, 1), 250), visit(6, 5, None, 250),  # undated voids the date
    ]
    reg = make_registry(spark, patient=PAT, visit=visits)
    got = {r.id: (r.last_vdate, r.last_status) for r in facts.last_visit_cascade(reg).collect()}
    assert got == {101: (D(2023, 5, 1), 255), 102: (D(2023, 5, 1), None), 105: (None, 250)}
    annual_got = {r.id: (r.last_vdate, r.last_status) for r in facts.last_visit_annual(reg).collect()}
    assert annual_got[102] == (D(2023, 5, 1), 255)
    cohort = {r.id for r in cascade.cohort_with_visits(reg, CascadeProfile()).collect()}
    # 101 emigrated; 103 died in the year; 104 died after it; 102 kept by its NULL status.
    assert cohort == {102, 104, 105}
    table = {r.id: r.in_care for r in cascade.cascade_table(reg).collect()}
    assert table[105] == "NotIncare" and table[102] == "Incare"


def arv(pid, day, status):
    return (pid, day, status, 1001, day, 1, 0, 1)


def test_on_treatment_stop_codes_by_profile(spark):
    rows = [arv(1, D(2023, 12, 5), None), arv(2, D(2023, 12, 5), 364), arv(5, D(2023, 12, 5), 268), arv(6, D(2023, 12, 5), None)]
    reg = make_registry(spark, patient=PAT, arvpatient=rows, codebook=[(1001, "A+B")])
    assert sorted(one(facts.on_treatment_annual(reg), "id")) == [101, 102]
    assert sorted(one(facts.on_treatment_cascade(reg), "id")) == [101]


def test_supply_length_null_status_wins_same_day(spark):
    rows = [arv(1, D(2023, 12, 5), 600), arv(1, D(2023, 12, 5), None), arv(2, D(2023, 12, 1), 530), arv(2, D(2023, 12, 9), 531)]
    reg = make_registry(spark, patient=PAT, arvpatient=rows)
    got = {r.id: r.supply for r in facts.supply_length(reg).collect()}
    assert got == {101: "under 3", 102: "3 month"}


def test_start_and_restart_in_one_year(spark):
    rows = [arv(1, D(2023, 3, 1), 267), arv(1, D(2023, 6, 1), 266), arv(2, D(2022, 6, 1), 266)]
    reg = make_registry(spark, patient=PAT, arvpatient=rows)
    assert [tuple(r) for r in facts.start_restart(reg).collect()] == [(101, 266, 267)]


def lab(vid, day, test, value):
    return (vid, day, test, value, None, 1, 1, dt.datetime(2023, 1, 1))


def test_viral_load_picks_and_thresholds(spark):
    visits = [visit(i, i, D(2023, 1, 1), 250) for i in (1, 2, 3, 4, 5)]
    labs = [
        lab(1, D(2023, 6, 1), 151, 50.0), lab(1, D(2023, 6, 1), 151, 5000.0),
        lab(2, D(2023, 6, 1), 151, 199.0), lab(2, D(2023, 6, 1), 151, None),
        lab(3, D(2023, 6, 1), 151, 200.0), lab(4, D(2023, 6, 1), 151, 999.0),
        lab(5, D(2019, 6, 1), 151, 10.0),
    ]
    reg = make_registry(spark, patient=PAT, visit=visits, visitstandard=labs, investigation=[(151, "vl"), (157, "cd4")])
    got = {r.id: (r.vl_result, r.und1000, r.und200) for r in facts.latest_vl_in_year(reg).collect()}
    assert got == {101: (5000.0, "NonUndVL", "NonUndVL"), 102: (None, None, None), 103: (200.0, "Und1000", "NonUndVL"), 104: (999.0, "Und1000", "NonUndVL")}
    latest = {r.id: r.vl_result for r in facts.latest_vl(reg).collect()}
    assert latest == {101: 5000.0, 102: 199.0, 103: 200.0, 104: 999.0, 105: 10.0}


def test_cd4_first_and_highest_in_year(spark):
    visits = [visit(1, 1, D(2023, 1, 1), 250)]
    labs = [lab(1, D(2023, 3, 1), 157, 600.0), lab(1, D(2023, 10, 1), 157, 150.0)]
    reg = make_registry(spark, patient=PAT, visit=visits, visitstandard=labs)
    assert [tuple(r) for r in facts.baseline_cd4(reg).collect()] == [(101, D(2023, 3, 1), 600.0)]
    assert [tuple(r) for r in facts.cd4_in_year(reg, 2023).collect()] == [(101, D(2023, 10, 1), 600.0)]


def test_linkage_delay_classes(spark):
    pats = [(i, 200 + i, None, 4, D(1990, 1, 1), D(2023, 3, 1), None, None, None, 47, 1, 1, 76) for i in (1, 2, 3)]
    visits = [visit(1, 1, D(2023, 2, 24), 250), visit(2, 2, D(2023, 5, 30), 250), visit(3, 3, D(2023, 5, 31), 250)]
    reg = make_registry(spark, patient=pats, visit=visits)
    got = {(r.breakdown, r.level): r.n for r in annual.linkage_delay(reg).collect()}
    assert got == {("total", "all"): 3, ("days", "-5"): 1, ("days", "90"): 1, ("days", "91"): 1, ("class", "3 month"): 2, ("class", "3M+"): 1}


def test_median_averages_middle_pair(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 10), D(2020, 1, 10 + lag), None, "IDU") for lag in (-1, 1, 2, 3, 10)], "regdate date, arvdate date, deathdate date, route string"
    )
    r = cascade.time_to_treatment(df).collect()
    assert [(x.reg_year, x.route, x.median_days) for x in r] == [(2020, "IDU", 2.5)]


def test_summary_unknown_level_and_shares(spark):
    df = spark.createDataFrame([("a", "s"), ("a", "s"), ("b", "s"), (None, "s")], "v string, k string")
    got = {(r.level): (r.n, r.denom, r.pct) for r in summary_tables(df, ["v"], [TableSpec("overall")]).collect()}
    assert got["a"][0:2] == (2, 3) and got["b"][0:2] == (1, 3) and got["Unk."] == (1, None, None)
    assert got["a"][2] + got["b"][2] == pytest.approx(100.0)
    strat = summary_tables(df, ["v"], [TableSpec("k", "k", COLUMN)]).where(F.col("level") != "Unk.")
    assert sum(r.pct for r in strat.collect()) == pytest.approx(100.0)


def test_breakdown_counts_sum_to_rows(spark):
    df = spark.createDataFrame([(1, "a", "x"), (1, "b", None), (2, None, "x")], "id long, band string, route string")
    got = {(r.breakdown, r.level): r.n for r in breakdown(df, "id", {"band": "band", "route": "route"}).collect()}
    assert got == {("total", "all"): 2, ("band", "a"): 1, ("band", "b"): 1, ("band", None): 1, ("route", "x"): 2, ("route", None): 1}


def test_zero_filled_keeps_null_levels(spark):
    df = spark.createDataFrame([("r1", "M"), ("r1", None), (None, "F")], "row string, sex string")
    got = {(r.row, r.sex): r.n for r in zero_filled(df, ["row"], "sex", ["M", "F", None]).collect()}
    assert got == {("r1", "M"): 1, ("r1", "F"): 0, ("r1", None): 1, (None, "M"): 0, (None, "F"): 1, (None, None): 0}


def test_reconcile_both_directions(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    b = spark.createDataFrame([(2,), (3,)], "id long")
    assert sorted(tuple(r) for r in reconcile(a, b, "id", "a", "b").collect()) == [(1, "a"), (3, "b")]


def test_deceased_roster_patient_counted_once_on_treatment(spark):
    pats = [(1, 101, None, 4, D(1980, 1, 1), D(2010, 1, 1), D(2022, 1, 1), None, None, 47, 1, 1, 76)]
    reg = make_registry(spark, patient=pats, art_roster=[("101", "y"), ("101.0", "y")])
    out = annual.stage_on_treatment(reg, AnnualProfile(), roster_load(reg), facts.on_treatment_annual(reg))
    got = {(r.source, r.breakdown, r.level): r.n for r in out.collect()}
    assert got[("roster", "total", "all")] == 1
    assert living_cohort_annual(reg).count() == 0
