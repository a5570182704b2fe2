"""How patients get from diagnosis to suppression: waiting times for any span of years, and usual orders of events."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.config import AnnualProfile, CascadeProfile
from careflow.functions.expressions import days_between
from careflow.operators import facts
from careflow.operators.extracts import registered_patients
from careflow.session import materialize
from careflow.sources.registry import Registry

# Values a quantile sketch keeps at each level: ranks are off by about 0.1 % of all values, hardly ever by 0.5 %.
SKETCH_SIZE = 2000
QUANTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Events of a path in the order in which those of one day are taken.
EVENTS = ("visit", "cd4", "high", "start", "restart", "stop", "suppressed")


def _low_viral_loads(reg: Registry, threshold: int, codes) -> DataFrame:
    """(patientid, day) of dated viral loads under ``threshold``."""
    labs = reg.lab_visits((codes.viral_load,)).where(F.col("startdate").isNotNull() & (F.col("result_num") < threshold))
    return labs.select("patientid", F.col("startdate").alias("day")).distinct()


def care_delays(reg: Registry, profile: AnnualProfile = AnnualProfile()) -> DataFrame:
    """(step, year, days): days from registration to first visit, recorded treatment and first suppression under treatment.

    ``year`` is that of registration; negative delays are left out.
    """
    people = registered_patients(reg).where("regdate IS NOT NULL").select("patientid", F.col("regnum").alias("id"), "regdate", "arvdate")
    first = facts.first_visit(reg, profile.codes).select("id", "first_vdate")
    ids = registered_patients(reg).select("patientid", F.col("regnum").alias("id"))
    low = _low_viral_loads(reg, profile.suppression_threshold, profile.codes).join(ids, "patientid").select("id", "day")
    low = low.join(people.select(F.col("patientid").alias("person"), "id", "arvdate"), "id").where("day >= arvdate")
    low = low.groupBy(F.col("person").alias("patientid")).agg(F.min("day").alias("low_day"))
    steps = {"visit": "first_vdate", "treatment": "arvdate", "suppression": "low_day"}
    delays = F.inline(F.array(*[F.struct(F.lit(step).alias("step"), days_between("regdate", day).cast("bigint").alias("days")) for step, day in steps.items()]))
    return people.join(first, "id", "left").join(low, "patientid", "left").select(F.year("regdate").alias("year"), delays).where("days >= 0")


def delay_summaries(delays: DataFrame) -> DataFrame:
    """One mergeable summary per step and year: the number of delays and a quantile sketch of some 50 KB at most."""
    return delays.groupBy("step", "year").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("days", SKETCH_SIZE).alias("sketch"))


def delays_by_span(summaries: DataFrame) -> DataFrame:
    """Quartiles for every span of years, from ``delay_summaries`` alone.

    Spans that begin in the same year grow year by year, each merging one more summary.
    """
    starts = summaries.select("step", F.col("year").alias("from_year"))
    grown = Window.partitionBy("step", "from_year").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    spans = summaries.join(starts, "step").where("from_year <= year").select(
        "step", "from_year", F.col("year").alias("to_year"), F.sum("n").over(grown).alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(grown).alias("sketch")
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()]
    return spans.select("step", "from_year", "to_year", "n", *quantiles)


def paths_to_suppression(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """(id, path): each suppressed patient's events up to the first viral load under 1000, repeats in a row taken once."""
    c = profile.codes
    ids = registered_patients(reg).select("patientid", F.col("regnum").alias("id"))
    turn = {name: F.lit(k) for k, name in enumerate(EVENTS)}

    labs = reg.lab_visits((c.viral_load, c.cd4)).where("startdate IS NOT NULL")
    labs = labs.join(reg.code_list("investigation", "investigationid"), "investigationid", "left_semi")
    value = F.col("result_num")
    of_lab = F.when(F.col("investigationid") == c.cd4, turn["cd4"]).when(value >= profile.suppression_threshold, turn["high"]).when(value < profile.suppression_threshold, turn["suppressed"])
    given = reg.arvpatient.where("arvgetdate IS NOT NULL")
    given = given.join(reg.code_list("codebook", F.col("codeid").alias("arvcombinationid")), "arvcombinationid", "left_semi")
    status = F.col("arvstatusid")
    of_given = F.when(status == c.arv_start, turn["start"]).when(status == c.arv_restart, turn["restart"]).when(status.isin(*profile.stop_codes), turn["stop"])
    events = (
        reg.visit.where("visitdate IS NOT NULL").select("patientid", F.col("visitdate").alias("day"), turn["visit"].alias("turn"))
        .unionByName(labs.select("patientid", F.col("startdate").alias("day"), of_lab.alias("turn")))
        .unionByName(given.select("patientid", F.col("arvgetdate").alias("day"), of_given.alias("turn")))
        .where("turn IS NOT NULL").distinct().join(ids, "patientid")
    )
    once = [EVENTS.index(name) for name in ("visit", "cd4", "suppressed")]
    # Of these events only the first counts; a patient's others are kept by day.
    kept = events.groupBy("id", "turn", F.when(~F.col("turn").isin(*once), F.col("day")).alias("own_day")).agg(F.min("day").alias("day"))
    person = kept.groupBy("id").agg(F.min(F.when(F.col("turn") == turn["suppressed"], F.col("day"))).alias("end"), F.array_sort(F.collect_list(F.struct("day", "turn"))).alias("events"))
    person = person.where("end IS NOT NULL").select("id", F.expr("transform(filter(events, e -> e.day <= end), e -> e.turn)").alias("turns"))
    path = F.transform(F.filter("turns", lambda t, k: (k == 0) | (t != F.get("turns", k - 1))), lambda t: F.get(F.array(*map(F.lit, EVENTS)), t))
    return person.select("id", path.alias("path"))


def usual_paths(paths: DataFrame, min_percent: int = 5) -> DataFrame:
    """Patterns of two or more events that at least ``min_percent`` of ``paths`` contain in this order, with or without others between."""
    total = paths.count()
    # The search rounds its limit up after multiplying, so it gets a slightly lower one; the exact limit follows.
    search = PrefixSpan(minSupport=min_percent / 100 - 1e-9, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(paths.select(F.transform("path", lambda e: F.array(e)).alias("sequence")))
    found = found.where((F.size("sequence") > 1) & (F.col("freq") * 100 >= min_percent * total))
    return found.select(F.concat_ws(">", F.flatten("sequence")).alias("pattern"), F.col("freq").alias("n"), (F.col("freq") / F.lit(max(total, 1))).alias("share"))


def care_paths(reg: Registry, profile: CascadeProfile = CascadeProfile()) -> DataFrame:
    """The usual orders of events between diagnosis and first suppression."""
    return usual_paths(materialize(paths_to_suppression(reg, profile), "care-paths"))
