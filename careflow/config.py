"""Code book, report profiles and band specifications.

The registry stores coded values. The numbers below are the registry's own
code book; operators take them from here rather than hard-coding them, so a
registry with another coding only needs a different ``Codes`` instance.

Three report profiles define the same ideas differently (which visits count,
how age is computed, which dispensing statuses mean "stopped", the viral-load
window).  They are kept as separate frozen dataclasses and never merged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Codes:
    """Registry code book."""

    # genderid: male, female
    male: int = 4
    female: int = 5
    # transferid (transmission route): injecting drug use, heterosexual,
    # sex between men, and the three "other" routes
    route_idu: int = 47
    route_hetero: int = 48
    route_msm: int = 49
    route_other: tuple[int, ...] = (50, 51, 52)
    # investigationid: viral load, CD4 count
    viral_load: int = 151
    cd4: int = 157
    # patstatustid: visit closed administratively, left the country
    visit_closed: int = 251
    left_country: int = 255
    # arvstatusid: treatment start and restart
    arv_start: int = 266
    arv_restart: int = 267
    # arvstatusid: stop-type statuses of the annual profile
    stop_codes_annual: tuple[int, ...] = (268, 302, 354, 357)
    # arvstatusid: stop-type statuses of the cascade profile
    stop_codes_cascade: tuple[int, ...] = (268, 302, 354, 357, 364, 539, 598, 626, 627)
    # arvstatusid: three-month and six-month supply
    supply_three_month: tuple[int, ...] = (530, 531, 607)
    supply_six_month: tuple[int, ...] = (599, 600)
    # citizenshipid: national
    national: int = 76
    # vaccinationid: default screening type of the screening extract
    screening_default: int = 149


CODES = Codes()


@dataclass(frozen=True)
class AnnualProfile:
    """Yearly surveillance indicators for one reporting year.

    Visits with a NULL status or the "closed" status are not loaded; lab rows
    are viral load and CD4 with a result; age is the calendar age (year minus
    birth year); the last visit and the latest viral load ignore the year.
    """

    year: int = 2023
    codes: Codes = CODES
    route_msm_label: str = "HOMO"
    linkage_days: int = 90
    suppression_threshold: int = 1000
    # Visits after this day are left out of last visits, to repeat a past report.
    visits_until: dt.date | None = None
    # The stage the annual report names "500" filters at 200.
    low_threshold: int = 200

    @property
    def december(self) -> tuple[dt.date, dt.date]:
        return dt.date(self.year, 12, 1), dt.date(self.year, 12, 31)

    @property
    def stop_codes(self) -> tuple[int, ...]:
        return self.codes.stop_codes_annual


@dataclass(frozen=True)
class CascadeProfile:
    """Patient-level care cascade at the end of a reporting year.

    All patients and visits are loaded; lab rows of every known test, NULL
    results included; age is whole 365.25-day years at the reference date;
    nine stop-type statuses.
    """

    year: int = 2023
    codes: Codes = CODES
    route_msm_label: str = "MSM"
    caseload_review_pct: float = 1.0
    route_trend_after: int = 2010
    late_trend_after: int = 2004
    treatment_lag_from: dt.date = dt.date(2015, 1, 1)
    # Visits after this day are left out of last visits, to repeat a past report.
    suppression_threshold: int = 1000
    visits_until: dt.date | None = None

    @property
    def as_of(self) -> dt.date:
        return dt.date(self.year, 12, 31)

    @property
    def december(self) -> tuple[dt.date, dt.date]:
        return dt.date(self.year, 12, 1), dt.date(self.year, 12, 31)

    @property
    def vl_window(self) -> tuple[dt.date, dt.date]:
        return dt.date(self.year, 1, 1), dt.date(self.year, 12, 31)

    @property
    def stop_codes(self) -> tuple[int, ...]:
        return self.codes.stop_codes_cascade


@dataclass(frozen=True)
class LegacyProfile:
    """Earlier cascade evaluated at a cut-off date.

    Only patients registered before the cut-off are loaded.  Visits and labs
    come from patients registered before ``extract_reg_before`` and are
    limited to dates before ``extract_date_before``; both limits can be lifted
    by passing ``None``.
    """

    cutoff: dt.date = dt.date(2023, 4, 1)
    report_year: int = 2023
    codes: Codes = CODES
    extract_reg_before: dt.date | None = dt.date(2021, 1, 1)
    extract_date_before: dt.date | None = dt.date(2021, 2, 17)
    vl_from: dt.date = dt.date(2020, 1, 1)


@dataclass(frozen=True)
class BandSpec:
    """Ordered age bands: ``(label, lower_inclusive, upper_inclusive)``.

    ``None`` bounds are open.  ``prefix_sex_from`` gives the first age at which
    the sex letter is prefixed to the label (``None``: never, ``-inf``: always).
    """

    bands: tuple[tuple[str, int | None, int | None], ...]
    sex_prefix_from: float | None = None

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(b[0] for b in self.bands)


# Five-year bands of new registrations; "35 - 40" covers ages 35 to 39.
BAND_FIVE_YEAR = BandSpec(
    bands=(
        ("<5", None, 4), ("5-9", 5, 9), ("10-14", 10, 14), ("15 - 19", 15, 19),
        ("20 - 24", 20, 24), ("25 - 29", 25, 29), ("30 - 34", 30, 34),
        ("35 - 40", 35, 39), ("40 - 44", 40, 44), ("45 - 49", 45, 49), ("50+", 50, None),
    ),
    sex_prefix_from=float("-inf"),
)

# Bands of patients on treatment.
BAND_TREATMENT = BandSpec(
    bands=(
        ("<5", None, 4), ("5-9", 5, 9), ("10-14", 10, 14), ("15 - 19", 15, 19),
        ("20 - 24", 20, 24), ("25 - 49", 25, 49), ("50+", 50, None),
    ),
    sex_prefix_from=float("-inf"),
)

# Bands of the suppression indicator: the child bands carry no sex letter.
BAND_SUPPRESSION = BandSpec(bands=BAND_TREATMENT.bands, sex_prefix_from=15)

# Age bands of the justice-sector breakdown.
BAND_JUSTICE = BandSpec(
    bands=(("<18", None, 17), ("18-24", 18, 24))
    + tuple((f"{lo}-{lo + 4}", lo, lo + 4) for lo in range(25, 65, 5))
    + (("65+", 65, None),),
)

# Initiation bands; "5-15" covers ages 5 to 14.
BAND_INITIATION = BandSpec(bands=(("<5", None, 4), ("5-15", 5, 14), ("15+", 15, None)))

# Youth bands; the last band is labelled "15+" by the report although it
# holds ages 25 and over.
BAND_YOUTH = BandSpec(bands=(("<15", None, 14), ("15-24", 15, 24), ("15+", 25, None)), sex_prefix_from=15)

# Three-way band of the cascade and annual cohorts: right-closed bins with
# breaks -1, 14, 24, 1000.
BAND_THREE = BandSpec(bands=(("0-14", 0, 14), ("15-24", 15, 24), ("25+", 25, 1000)))

# Three-way band of the legacy report: breaks 0, 14, 24, 100, so age 0 falls
# in no band.
BAND_LEGACY_THREE = BandSpec(bands=(("<15", 1, 14), ("15-24", 15, 24), ("25+", 25, 100)))


# Texts typed for a viral load too low to be found, trimmed and lower-cased
# (abbreviation, English, Russian).
VIRAL_LOAD_NOT_DETECTED = ("tnd", "not detected", "не обнаружено")

# Free-text screening results, compared after trimming and lower-casing: the
# spellings read as a positive, a negative and an indeterminate result
# (English words and abbreviations, and the Russian words).  Anything else,
# blank or NULL, is an unknown result.
SCREENING_POSITIVE = ("positive", "pos", "положительный")
SCREENING_NEGATIVE = ("negative", "neg", "отрицательный")
SCREENING_INDETERMINATE = ("indeterminate",)
