"""Loading, upsert, streaming and report jobs: round trips, restarts and plan shape."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from careflow.config import AnnualProfile, CascadeProfile, Codes, LegacyProfile
from careflow.operators.relational import breakdown, zero_filled
from careflow.plans import activity, annual, cascade, legacy, queries, reports
from careflow.sources.loaders import registry_load
from careflow.sources.registry import Registry
from careflow.sources.upsert import lab_result_store, patient_store, upsert_lab_results, upsert_registry
from careflow.streaming import december_on_treatment, lab_latest_vl
from careflow.streaming.epochs import write_epochs


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_lab_upsert_restart_equals_one_run(spark, sf001):
    reg = Registry.from_parquet(spark, sf001)
    labs = reg.visitstandard.where(F.col("regdate") >= F.lit("2022-01-01").cast("timestamp_ntz"))
    one_run = upsert_lab_results(spark, labs, fresh_dir() + "/store")
    stopped = fresh_dir() + "/store"
    # The middle of a month, so that the second run adds rows to a stored month.
    upsert_lab_results(spark, labs.where(F.col("regdate") < F.lit("2023-03-15").cast("timestamp_ntz")), stopped)
    resumed = upsert_lab_results(spark, labs, stopped)
    assert same(one_run, resumed)
    n_runs = len(lab_result_store(spark, stopped).runs())
    again = upsert_lab_results(spark, labs, stopped)
    assert same(resumed, again) and len(lab_result_store(spark, stopped).runs()) == n_runs == 2
    keys = ["visitid", "investigationid", "startdate"]
    assert resumed.groupBy(*keys).count().where("count > 1").isEmpty()
    latest = labs.groupBy(*keys).agg(F.max("regdate").alias("regdate"))
    assert same(resumed.select(*keys, "regdate"), latest.select(*keys, "regdate"))


def test_registry_upsert_follows_newer_extracts(spark, sf001):
    reg = Registry.from_parquet(spark, sf001)
    visits = reg.visit.where(F.col("createdate") >= F.lit("2023-06-01").cast("timestamp_ntz"))
    path = fresh_dir() + "/reg"
    first, last = visits.agg(F.min("visitid"), F.max("visitid")).first()
    someone = reg.patient.agg(F.min("patientid")).first()[0]
    upsert_registry(spark, reg.patient, visits.where(F.col("visitid") != last), path)
    # Made-up corrections: one visit and one patient changed, one visit added to a stored month.
    newer = visits.withColumn("patient_weight", F.when(F.col("visitid") == first, 71.5).otherwise(F.col("patient_weight")))
    patients = reg.patient.withColumn("regionid", F.when(F.col("patientid") == someone, 12).otherwise(F.col("regionid")))
    for people, rows in ((patients, newer), (patients, newer), (reg.patient, visits)):
        stored = upsert_registry(spark, people, rows, path)
        assert same(stored, rows.select(*stored.columns))
        assert same(patient_store(spark, path).table(), people.where(F.col("patientid").isNotNull()))


def test_empty_population_has_a_total_of_zero(spark):
    people = spark.createDataFrame([], "id long, sex string")
    assert [tuple(r) for r in breakdown(people, "id", {"sex": "sex"}).collect()] == [("total", "all", 0)]
    crossed = zero_filled(people, ["id"], "sex", [])
    assert crossed.columns == ["id", "sex", "n"] and crossed.isEmpty()


def test_registry_load_counts_and_quarantine(spark, odd):
    names = ("patient", "visit", "arvpatient", "personell")
    sources = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in names}
    out = fresh_dir()
    counts = {r.table_name: r for r in registry_load(spark, sources, out, names).collect()}
    for n in names:
        src = sources[n]
        assert counts[n].rows_read == src.count()
        assert spark.read.parquet(f"{out}/{n}").count() == counts[n].rows_loaded
    assert counts["arvpatient"].rows_rejected == sources["arvpatient"].where("patientid IS NULL").count()
    quarantined = spark.read.parquet(f"{out}/_quarantine").groupBy("table_name").count()
    assert {r.table_name: r["count"] for r in quarantined.collect()}.get("arvpatient", 0) == counts["arvpatient"].rows_rejected
    with pytest.raises(ValueError):
        registry_load(spark, {"personell": sources["personell"].drop("lname")}, fresh_dir())


def test_streams_match_batch_and_resume(spark, sf001):
    reg = Registry.from_parquet(spark, sf001)
    run = fresh_dir()
    arv = reg.arvpatient
    cut = F.lit("2024-01-15").cast("date")
    # First arrival, then a restart from the checkpoint after entries recorded late arrive.
    arv.where(F.col("createdate") < cut).write.parquet(f"{run}/arv/a1")
    for late in (False, True):
        if late:
            arv.where(F.col("createdate") >= cut).write.parquet(f"{run}/arv/a2")
        stream = spark.readStream.schema(arv.schema).parquet(f"{run}/arv/*")
        updates = december_on_treatment.on_treatment_updates(stream, reg.patient)
        december_on_treatment.start_on_treatment(updates, f"{run}/treated", f"{run}/ck_treated").awaitTermination()
    assert same(december_on_treatment.read_on_treatment(spark, f"{run}/treated"), queries.on_treatment_annual(spark, sf001))

    labs = reg.visitstandard
    labs.where(F.col("regdate") < F.lit("2023-06-01").cast("timestamp_ntz")).write.parquet(f"{run}/labs/a1")
    labs.where(F.col("regdate") >= F.lit("2023-06-01").cast("timestamp_ntz")).write.parquet(f"{run}/labs/a2")
    labs.where(F.col("regdate") >= F.lit("2024-01-01").cast("timestamp_ntz")).write.parquet(f"{run}/labs/a3_repeat")
    stream = spark.readStream.schema(labs.schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/labs/*")
    q = write_epochs(lab_latest_vl.latest_vl_updates(stream, reg.visit, reg.patient), f"{run}/vl", f"{run}/ck_vl")
    q.awaitTermination()
    assert same(lab_latest_vl.read_latest_vl(spark, f"{run}/vl"), queries.latest_vl(spark, sf001))


def test_approximate_monthly_patients_within_tolerance(spark, sf001):
    reg = Registry.from_parquet(spark, sf001)
    exact = activity.monthly_dispensing_activity(reg)
    approx = activity.approx_monthly_patients(reg)
    rows = exact.join(approx, "month").collect()
    assert len(rows) == exact.count()
    errs = [abs(r.n_patients_approx - r.n_patients) / r.n_patients for r in rows if r.n_patients]
    assert max(errs) <= 0.05
    assert sum(e <= 0.02 for e in errs) >= 0.95 * len(errs)


def test_cascade_report_writes_dated_outputs(spark, sf001):
    out = fresh_dir()
    res = reports.run_cascade_report(Registry.from_parquet(spark, sf001), out, run_date=dt.date(2024, 7, 22))
    written = spark.read.csv(res.paths["cascade"], header=True)
    assert written.count() == res.table.count()
    assert res.paths["cascade"].endswith("cascade_2024-07-22")
    providers = spark.read.csv(res.paths["provider_review"], header=True)
    assert "doctorname" in providers.columns


def test_legacy_and_annual_reports_write_what_they_return(spark, odd):
    reg, day = Registry.from_parquet(spark, odd), dt.date(2024, 7, 22)
    legacy_run = reports.run_legacy_report(reg, fresh_dir(), run_date=day)
    written = spark.read.csv(legacy_run.paths["legacy_cascade"], header=True)
    assert same(written, legacy_run.table.select(*[F.col(c).cast("string") for c in written.columns]))
    annual_run = reports.run_annual_report(reg, fresh_dir(), run_date=day)
    rows = {r.output: (r.path, r.rows) for r in annual_run.table.collect()}
    assert set(rows) == set(annual_run.paths) and all(path.endswith("_2024-07-22") for path, _ in rows.values())
    assert rows["stage_containment"][1] == 0
    total = spark.read.csv(rows["new_registrations"][0], header=True).where("breakdown = 'total'").first()
    assert int(total.n) == queries.new_registrations(spark, odd).where("breakdown = 'total'").first().n


def test_later_visits_leave_a_past_cascade_unchanged(spark, odd):
    reg = Registry.from_parquet(spark, odd)
    profile = CascadeProfile(visits_until=dt.date(2023, 12, 31))
    earlier = reg.with_table("visit", reg.visit.where("visitdate <= date'2023-12-31'"))
    # Made-up visits after the year, recording that everyone left the country.
    later = reg.visit.withColumns({"visitid": F.col("visitid") + 10**9, "visitdate": F.lit(dt.date(2024, 6, 1)), "patstatustid": F.lit(255)})
    more = reg.with_table("visit", earlier.visit.unionByName(later))
    before = cascade.cascade_table(earlier, profile)
    assert not before.isEmpty() and same(before, cascade.cascade_table(more, profile))
    assert cascade.cascade_table(more).count() < before.count()


def test_missing_source_columns_are_an_error(spark, odd):
    reg = Registry.from_parquet(spark, odd)
    with pytest.raises(ValueError, match="arvstatusid"):
        reg.with_table("arvpatient", reg.arvpatient.drop("arvstatusid"))


def test_another_code_book_gives_the_same_results(spark, odd):
    reg = Registry.from_parquet(spark, odd)
    # The same registry with every visit status and test code moved by 1000.
    moved = reg.with_table("visit", reg.visit.withColumn("patstatustid", F.col("patstatustid") + 1000))
    moved = moved.with_table("visitstandard", reg.visitstandard.withColumn("investigationid", F.col("investigationid") + 1000))
    moved = moved.with_table("investigation", reg.investigation.withColumn("investigationid", F.col("investigationid") + 1000))
    codes = Codes(viral_load=1151, cd4=1157, visit_closed=1251, left_country=1255)
    for plan, profile in ((annual.new_case_linkage, AnnualProfile), (annual.left_in_year, AnnualProfile), (annual.linkage_delay, AnnualProfile), (legacy.emigration_summary, LegacyProfile), (cascade.cascade_by_year, CascadeProfile)):
        assert same(plan(reg, profile()), plan(moved, profile(codes=codes))), plan.__name__


def test_plans_stay_in_the_jvm_and_push_date_filters(spark, sf001):
    df = queries.on_treatment_annual(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "arvgetdate" in plan.split("PushedFilters")[1].split("]")[0]
    for name in ("cascade_table", "latest_vl", "cascade_summaries"):
        p = getattr(queries, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in p


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_annual_report_outputs_equal_the_single_queries(spark, folder, request):
    path = request.getfixturevalue(folder)
    outs = reports.annual_outputs(Registry.from_parquet(spark, path))
    for name in ("new_case_linkage", "linkage_delay", "last_visit", "stage_in_care", "left_in_year",
                 "stage_diagnosed", "vl_test_volume", "starts_by_group", "stage_suppressed"):
        single = queries.last_visit_annual if name == "last_visit" else getattr(queries, name)
        assert same(outs[name], single(spark, path)), name


def test_annual_visit_span_joins_first_and_last_visit(spark, odd):
    from careflow.operators import facts

    reg = Registry.from_parquet(spark, odd)
    both = facts.last_visit_annual(reg).join(facts.first_visit(reg), "id", "full")
    span = facts.annual_visit_span(reg).drop("has_last")
    assert same(span, both.select(*span.columns))
    day = dt.date(2015, 6, 30)
    span = facts.annual_visit_span(reg, day).where("has_last").select("id", "last_vdate", "last_status")
    assert same(span, facts.last_visit_annual(reg, day))


def test_cascade_report_side_outputs_equal_the_single_queries(spark, sf001):
    out = fresh_dir()
    res = reports.run_cascade_report(Registry.from_parquet(spark, sf001), out, run_date=dt.date(2024, 7, 22))
    assert same(res.table, queries.cascade_table(spark, sf001))
    for name in ("cascade_by_provider", "cascade_by_region", "screening_coverage", "provider_screening_coverage"):
        single = getattr(queries, name)(spark, sf001)
        written = spark.read.csv(res.paths[name], header=True)
        assert written.columns == single.columns, name
        assert same(written, single.select(*[F.col(c).cast("string") for c in single.columns])), name
