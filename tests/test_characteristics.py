"""Mixed summaries, cohort descriptions and roster files on small hand-written rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow.config import LegacyProfile
from careflow.operators.relational import project_positions, same_rows
from careflow.operators.summaries import with_cells
from careflow.plans import cascade, data_quality, legacy
from careflow.sources.loaders import read_id_list, read_roster, roster_load
from tests.registry_rows import make_registry

D = dt.date


def patient(pid, regnum, sex=4, born=D(1980, 1, 1), region=1, doctor=1, citizenship=76, route=47):
    return (pid, regnum, None, sex, born, D(2010, 1, 1), None, None, None, route, doctor, region, citizenship)


def test_cohort_characteristics_has_shares_means_and_unknowns(spark):
    # Made-up patients: two men (43 and 34 years old), one woman without a birth date, one of unknown sex.
    people = [patient(1, 101), patient(2, 102, born=D(1989, 12, 1), region=2), patient(3, 103, sex=5, born=None, region=None, doctor=2), patient(4, 104, sex=None)]
    visits = [(1, 1, D(2020, 1, 1), 250, 1, None, None, None, 1, 1, None)]
    labs = [(1, D(2020, 1, 1), 157, 300.0, None, 1, 1, None)]
    reg = make_registry(spark, patient=people, visit=visits, visitstandard=labs, personell=[(1, "Ann", "Lee"), (2, "Bob", "Ray")])
    got = {(r.variable, r.level, r.stratum): (r.n, r.pct, r["mean"], r.sd, r.cell) for r in cascade.cohort_characteristics(reg).collect()}
    assert got["region", "1", "all"] == (2, pytest.approx(200 / 3), None, None, "2 (67 %)")
    assert got["region", "1", "M"] == (1, 50.0, None, None, "1 (50 %)")
    assert got["region", "Unk.", "F"] == (1, None, None, None, "1")
    assert got["age", "value", "M"] == (2, None, 38.5, pytest.approx(9 / 2**0.5), "38.5 (6.4)")
    assert ("age", "value", "F") not in got and got["age", "Unk.", "F"][0] == 1
    assert got["first_cd4", "value", "all"][:4] == (1, None, 300.0, None)
    assert got["caseload", "value", "F"][2] == 1.0 and got["caseload", "value", "M"][2] == 3.0
    assert not any(level == "Unk." for variable, level, _ in got if variable == "caseload")


def test_nationals_have_three_rows_without_patients(spark):
    reg = make_registry(spark)
    rows = legacy.nationals_cascade(reg, legacy.legacy_table(reg)).collect()
    assert sorted(tuple(r) for r in rows) == [(c, 0, 0, 0, 0, 0, 0) for c in ("national", "other", "unknown")]


def test_duplicates_are_found_through_a_chain(spark):
    # Made-up codes: 1-2 share a number, 2-3 a code typed with a tab, 3-4 a number; 5 and 6 have empty codes.
    rows = [(1, 7, "a"), (2, 7, " b"), (3, 8, "b\t"), (4, 8, None), (5, None, ""), (6, None, "  "), (7, None, "c")]
    people = [(pid, regnum, pin, *patient(pid, regnum)[3:]) for pid, regnum, pin in rows]
    got = sorted(tuple(r) for r in data_quality.duplicate_patients(make_registry(spark, patient=people)).collect())
    assert got == [(pid, 1, 4) for pid in (1, 2, 3, 4)]
    assert data_quality.duplicate_patients(make_registry(spark)).isEmpty()


def test_roster_and_exclusion_list_from_csv_reach_the_audit(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up roster and exclusion list as exported from a spreadsheet.
    with open(f"{folder}/roster.csv", "w") as f:
        f.write('id,arv2020\n101,y\n"\t101.0 ",Y\n102,y\nn/a,y\n999,y\n')
    with open(f"{folder}/excluded.csv", "w") as f:
        f.write("id\n102\nNA\n")
    arv = [(101, D(2023, 5, 1), None, 1001, None, 1, 0, 1), (102, D(2023, 5, 1), None, 1001, None, 1, 0, 1)]
    reg = make_registry(spark, patient=[patient(101, 101), patient(102, 102)], arvpatient=arv)
    reg = reg.with_table("art_roster", read_roster(spark, f"{folder}/roster.csv")).with_table("anonymous_ids", read_id_list(spark, f"{folder}/excluded.csv"))
    assert {r.id for r in roster_load(reg).collect()} == {101, 102, 999}
    got = {tuple(r) for r in data_quality.roster_audit(reg).collect()}
    assert got == {(101, "repeated"), (102, "anonymous"), (999, "unknown"), (999, "not_dispensed")}


def test_failing_rows_are_kept_with_their_content(spark):
    row = (1, D(2023, 5, 1), None, 1001, None, 1, 0, 1)
    reg = make_registry(spark, patient=[patient(1, 101)], arvpatient=[row] * 3, codebook=[(1001, "A+B")])
    failing = data_quality.distorting_rows(reg)
    assert [(r.check_name, r.n_rows) for r in failing.collect()] == [("arvpatient.repeated", 2)]
    assert '"arvcombinationid":1001' in failing.first().row
    counts = {r.check_name: (r.n_checked, r.n_failed) for r in data_quality.quality_report(reg, failing).collect()}
    assert len(counts) == 11 and counts["arvpatient.repeated"] == (3, 2) and counts["visit.undated"] == (0, 0)


def test_cascade_summaries_have_column_and_row_shares(spark):
    # Made-up cascade rows: (sex, in_care, on_art).
    rows = [("M", "Incare", "ART"), ("M", "Incare", "NotART"), ("M", "NotIncare", "NotART"), ("F", "Incare", "ART"), (None, "Incare", "ART")]
    table = spark.createDataFrame(rows, "sex string, in_care string, on_art string")
    for c in ("route", "age_band3", "vl_done", "und1000", "und200"):
        table = table.withColumn(c, F.lit(None).cast("string"))
    found = with_cells(cascade.cascade_summaries(table))
    got = {(r.table, r.variable, r.level, r.stratum): (r.n, r.denom, r.cell) for r in found.collect()}
    assert got["overall", "sex", "M", None] == (3, 4, "3 (75 %)")
    assert got["overall", "sex", "Unk.", None] == (1, None, "1")
    assert got["in_care", "sex", "M", "Incare"] == (2, 3, "2 (67 %)")
    assert got["on_art", "sex", "M", "ART"] == (1, 3, "1 (33 %)")
    assert got["on_art", "sex", "M", "NotART"] == (2, 3, "2 (67 %)")
    assert not any(table in ("vl_done", "und1000", "und200") for table, *_ in got)


def test_legacy_summaries_have_column_shares(spark):
    # Made-up rows of the legacy table: (sex, seen).
    table = spark.createDataFrame([("M", "vy"), ("F", "vy"), ("F", None)], "sex string, seen string")
    for c in ("route", "age_band3", "arv2020", "art_vl", "und1000", "und200"):
        table = table.withColumn(c, F.lit(None).cast("string"))
    got = {(r.table, r.level, r.stratum): (r.n, r.denom) for r in legacy.legacy_summaries(table).where("variable = 'sex'").collect()}
    assert got == {("overall", "M", None): (1, 3), ("overall", "F", None): (2, 3), ("seen", "M", "vy"): (1, 2), ("seen", "F", "vy"): (1, 2)}


def test_emigration_summary_counts_years_and_the_ages_of_the_report_year(spark):
    # Made-up patients who left: 101 (43 years) and 102 (20 years) in 2023, 103 in 2022; 104 is still here.
    people = [patient(1, 101), patient(2, 102, born=D(2003, 1, 1)), patient(3, 103), patient(4, 104)]
    days = [(1, D(2023, 2, 1), 255), (2, D(2023, 3, 1), 255), (3, D(2022, 2, 1), 255), (4, D(2023, 2, 1), 250)]
    visits = [(p, p, day, status, 1, None, None, None, 1, 1, None) for p, day, status in days]
    reg = make_registry(spark, patient=people, visit=visits)
    got = {tuple(r) for r in legacy.emigration_summary(reg, LegacyProfile(extract_reg_before=None, extract_date_before=None)).collect()}
    assert got == {("by_year", 2023, None, None, 2, None), ("by_year", 2022, None, None, 1, None), ("age_sex", 2023, "25+", "M", 1, 50.0), ("age_sex", 2023, "15-24", "M", 1, 50.0)}


def test_positions_and_equal_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert project_positions(df, 2, "k", 1).columns == ["v", "k"]
    assert same_rows(df, df.orderBy("k")) and not same_rows(df, df.distinct()) and not same_rows(df, df.select("k"))
