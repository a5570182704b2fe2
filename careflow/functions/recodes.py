"""Domain recodes: sex, transmission route, age bands and result classes.

Each function maps coded registry columns to the labels the reports count by.
NULL handling is part of each definition and is spelled out per function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.config import CODES, BandSpec, Codes
from careflow.functions.expressions import ColumnOrName, col, first_match, in_set, if_else


def sex(genderid: ColumnOrName, codes: Codes = CODES) -> Column:
    """Loose sex: male code is 'M', any other non-NULL code 'F', NULL stays NULL."""
    return if_else(col(genderid) == codes.male, F.lit("M"), F.lit("F"))


def sex_strict(genderid: ColumnOrName, codes: Codes = CODES) -> Column:
    """Strict sex: male 'M', female 'F', anything else NULL."""
    g = col(genderid)
    return F.when(g == codes.male, F.lit("M")).when(g == codes.female, F.lit("F"))


def route(transferid: ColumnOrName, sex_label: ColumnOrName, msm_label: str, codes: Codes = CODES) -> Column:
    """Transmission route of the annual and cascade reports.

    IDU; heterosexual split by sex ('MHETERO'/'FHETERO', NULL when sex is NULL);
    sex between men as ``msm_label``; the other routes and NULL 'OTHER'; any
    other code NULL.
    """
    t, s = col(transferid), col(sex_label)
    return first_match(
        [
            (t.isNull(), F.lit("OTHER")),
            (t == codes.route_idu, F.lit("IDU")),
            ((t == codes.route_hetero) & (s == "M"), F.lit("MHETERO")),
            ((t == codes.route_hetero) & (s == "F"), F.lit("FHETERO")),
            (t == codes.route_msm, F.lit(msm_label)),
            (in_set(t, codes.route_other), F.lit("OTHER")),
        ]
    )


def route_legacy(transferid: ColumnOrName, genderid: ColumnOrName, codes: Codes = CODES) -> Column:
    """Legacy route: IDU, HETM, HETF, HOMO; everything else, NULL included, 'Other'."""
    t, g = col(transferid), col(genderid)
    return first_match(
        [
            (t == codes.route_idu, F.lit("IDU")),
            ((t == codes.route_hetero) & (g == codes.male), F.lit("HETM")),
            ((t == codes.route_hetero) & (g == codes.female), F.lit("HETF")),
            (t == codes.route_msm, F.lit("HOMO")),
        ],
        default="Other",
    )


def route_binary(transferid: ColumnOrName, codes: Codes = CODES) -> Column:
    """'IDU' or 'OTHER'; NULL stays NULL."""
    return if_else(col(transferid) == codes.route_idu, F.lit("IDU"), F.lit("OTHER"))


def age_band(age: ColumnOrName, spec: BandSpec, sex_label: ColumnOrName | None = None) -> Column:
    """Label of the band holding ``age``; NULL when no band holds it.

    When the spec prefixes the sex letter, bands from ``spec.sex_prefix_from``
    on get it and a NULL sex makes them NULL.
    """
    a = col(age)
    cases = []
    for label, lo, hi in spec.bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (a >= lo)
        if hi is not None:
            cond = cond & (a <= hi)
        if lo is None and hi is None:
            cond = a.isNotNull()
        value = F.lit(label)
        lower = float("-inf") if lo is None else lo
        prefixed = spec.sex_prefix_from is not None and lower >= spec.sex_prefix_from
        if prefixed:
            if sex_label is None:
                raise ValueError("this band spec needs a sex column")
            value = F.concat(col(sex_label), F.lit(label))
        cases.append((cond, value))
    return first_match(cases)


def band_coarse(age: ColumnOrName, sex_label: ColumnOrName) -> Column:
    """'<15' under 15, else sex + '15+' (NULL when sex is NULL)."""
    a = col(age)
    return F.when(a < 15, F.lit("<15")).when(a >= 15, F.concat(col(sex_label), F.lit("15+")))


def band_coarse_strict(age: ColumnOrName, sex_label: ColumnOrName) -> Column:
    """As ``band_coarse`` but age exactly 15 falls in no band."""
    a, s = col(age), col(sex_label)
    return F.when(a < 15, F.lit("<15")).when(a > 15, F.concat(s, F.lit("15+")))


def vl_under(result: ColumnOrName, threshold: int, under: str, over: str = "NonUndVL") -> Column:
    """Strictly under the threshold gives ``under``, otherwise ``over``; NULL stays NULL."""
    return if_else(col(result) < threshold, F.lit(under), F.lit(over))


def vl_under_flag(result: ColumnOrName, threshold: int) -> Column:
    """1 when strictly under the threshold, 0 otherwise, NULL for NULL."""
    return if_else(col(result) < threshold, F.lit(1), F.lit(0))


def vl_present(result: ColumnOrName) -> Column:
    return F.when(col(result).isNotNull(), F.lit("vldn")).otherwise(F.lit("not"))


def cd4_class(result: ColumnOrName, threshold: int) -> Column:
    """'<T' under the threshold, 'T+' at or above it, NULL for NULL."""
    return if_else(col(result) < threshold, F.lit(f"<{threshold}"), F.lit(f"{threshold}+"))


def supply_class(arvst: ColumnOrName, codes: Codes = CODES) -> Column:
    """Supply length of a dispensing: '3 month', '6 month', else 'under 3' (NULL included)."""
    s = col(arvst)
    return (
        F.when(in_set(s, codes.supply_three_month), F.lit("3 month"))
        .when(in_set(s, codes.supply_six_month), F.lit("6 month"))
        .otherwise(F.lit("under 3"))
    )


def supply_days(arvst: ColumnOrName, codes: Codes = CODES) -> Column:
    """Days a dispensing lasts: 90, 180, else 30 (NULL included)."""
    s = col(arvst)
    return F.when(in_set(s, codes.supply_three_month), 90).when(in_set(s, codes.supply_six_month), 180).otherwise(30)


def delay_class(days: ColumnOrName, limit: int) -> Column:
    """'3 month' for at most ``limit`` days (negatives included), '3M+' beyond."""
    return if_else(col(days) <= limit, F.lit("3 month"), F.lit("3M+"))
