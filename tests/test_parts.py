"""Large groupings keep their rows in all shuffle partitions, so that no task holds a large share of them."""

from __future__ import annotations

import datetime as dt
import re

from careflow.plans import activity, data_quality, followup, overlap
from tests.registry_rows import make_registry

D = dt.date


def _registry(spark):
    # Made-up registry of one patient.
    return make_registry(
        spark, patient=[(1, 101, None, 4, D(1980, 1, 1), D(2010, 1, 1), None, None, None, 47, 1, 1, 76)],
        visit=[(1, 1, D(2020, 1, 1), 250, 1, None, None, None, 1, 1, None)],
        visitstandard=[(1, D(2020, 1, 1), 151, 20.0, None, 1, 1, dt.datetime(2020, 1, 1))],
        arvpatient=[(1, D(2020, 1, 1), None, 1001, D(2020, 1, 1), 1, 0, 1)], codebook=[(1001, "A+B")], investigation=[(151, "vl")],
    )


def _kept_apart(df) -> set[str]:
    """Keys of the shuffles whose partitions adaptive execution must not merge."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {" ".join(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\(([^)]*)\), REPARTITION_BY_NUM", plan)}


def test_monthly_groups_stay_in_all_partitions(spark):
    bitmaps = overlap.as_bitmaps(overlap.monthly_members(_registry(spark)))
    assert _kept_apart(bitmaps) == {"patientid month group", "patientid", "month group bucket"}


def test_regimens_on_the_day_of_a_test_stay_in_all_partitions(spark):
    assert _kept_apart(followup.suppression_by_regimen(_registry(spark))) == {"patientid day", "patientid", "id day", "id"}


def test_regimen_switches_stay_in_all_partitions(spark):
    assert _kept_apart(followup.regimen_switches(_registry(spark))) == {"patientid day", "patientid", "id"}


def test_monthly_dispensings_stay_in_all_partitions(spark):
    assert _kept_apart(activity.monthly_dispensing_activity(_registry(spark))) == {"patientid month", "patientid", "id month"}


def test_equal_dispensings_are_sought_in_all_partitions(spark):
    reg = _registry(spark)
    assert " ".join(reg.arvpatient.columns) in _kept_apart(data_quality.distorting_rows(reg))
