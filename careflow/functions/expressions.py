"""Column builders whose NULL semantics differ from Spark's defaults.

Everything here returns a ``Column`` built from ``pyspark.sql.functions``, so
the expressions stay inside whole-stage code generation; no Python UDF is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_set(c: ColumnOrName, values: Iterable) -> Column:
    """Membership that is never NULL: a NULL value is simply not a member."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def not_in_set(c: ColumnOrName, values: Iterable) -> Column:
    """Exclusion that keeps NULLs (unlike SQL ``NOT IN``, which drops them)."""
    return ~in_set(c, values)


def null_or(c: ColumnOrName, pred: Column) -> Column:
    """True when the value is missing or satisfies ``pred``."""
    return col(c).isNull() | F.coalesce(pred, F.lit(False))


def between_dates(c: ColumnOrName, start: dt.date, end: dt.date) -> Column:
    """Inclusive date window written as a range so it reaches the Parquet scan."""
    return (col(c) >= F.lit(start)) & (col(c) <= F.lit(end))


def in_year(c: ColumnOrName, year: int) -> Column:
    """``year(c) = year`` as a pushable range predicate."""
    return between_dates(c, dt.date(year, 1, 1), dt.date(year, 12, 31))


def by_year(c: ColumnOrName, year: int) -> Column:
    """``year(c) <= year`` as a pushable predicate."""
    return col(c) <= F.lit(dt.date(year, 12, 31))


def after_year(c: ColumnOrName, year: int) -> Column:
    """``year(c) > year`` as a pushable predicate."""
    return col(c) > F.lit(dt.date(year, 12, 31))


def if_else(cond: Column, a, b) -> Column:
    """Two-way choice where a NULL condition gives NULL, not the else branch."""
    return F.when(cond, a).when(~cond, b)


def first_match(cases: Sequence[tuple[Column, object]], default=None) -> Column:
    """First true branch wins; otherwise ``default`` (NULL when omitted)."""
    expr = None
    for cond, value in cases:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default) if default is not None else expr


def unite(*parts: ColumnOrName, sep: str = " ", na: str = "NA") -> Column:
    """Join text parts, writing a NULL part as ``na`` instead of skipping it."""
    return F.concat_ws(sep, *[F.coalesce(col(p).cast("string"), F.lit(na)) for p in parts])


def percent(n: ColumnOrName, total: ColumnOrName, digits: int | None = None) -> Column:
    """``n / total * 100``; NULL when ``total`` is 0; rounded half to even."""
    raw = F.try_divide(col(n).cast("double"), col(total).cast("double")) * F.lit(100.0)
    return raw if digits is None else F.bround(raw, digits)


def calendar_age(birth: ColumnOrName, year: int) -> Column:
    """Reporting year minus birth year."""
    return (F.lit(year) - F.year(col(birth))).cast("int")


def elapsed_age(birth: ColumnOrName, as_of: dt.date) -> Column:
    """Whole 365.25-day years from ``birth`` to ``as_of``, floored."""
    return F.floor(F.datediff(F.lit(as_of), col(birth)) / F.lit(365.25)).cast("int")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.datediff(col(end), col(start))


def trimmed(c: ColumnOrName) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(col(c).cast("string"), r"(?U)^\s+|\s+$", "")


def whole_number_text_to_long(c: ColumnOrName) -> Column:
    """Parse text typed by hand into a 64-bit id.

    Surrounding white space is ignored and a zero fraction (``123.0``) is
    accepted; empty, non-numeric and non-integral text gives NULL.
    """
    t = trimmed(c)
    integral = F.regexp_extract(t, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.when(integral != "", integral.try_cast("bigint"))


def last_order_key(*parts: tuple[ColumnOrName, bool]) -> Column:
    """Total order for "last row" picks where NULL sorts after every value.

    Each part is ``(column, nulls_last)``; with ``nulls_last`` a NULL value
    compares greater than all values, which is how an ascending sort that puts
    NULLs at the end ranks them.  A plain struct would rank NULL first.
    """
    fields = []
    for i, (c, nulls_last) in enumerate(parts):
        x = col(c)
        if nulls_last:
            fields.append(x.isNull().alias(f"n{i}"))
        fields.append(x.alias(f"v{i}"))
    return F.struct(*fields)


def format_count_pct(n: ColumnOrName, pct: ColumnOrName, digits: int = 0) -> Column:
    """Text cell ``n (p %)``; only ``n`` when the share is undefined."""
    p = F.format_number(col(pct), digits) if digits else F.bround(col(pct), 0).cast("bigint").cast("string")
    return F.when(col(pct).isNull(), col(n).cast("string")).otherwise(
        F.concat(col(n).cast("string"), F.lit(" ("), p, F.lit(" %)"))
    )


def format_mean_sd(mean: ColumnOrName, sd: ColumnOrName, digits: int = 1) -> Column:
    """Text cell ``mean (sd)``; only the mean when there is no deviation, as for a single value."""
    alone = F.format_string(f"%.{digits}f", col(mean))
    return F.when(col(sd).isNull(), alone).otherwise(F.concat(alone, F.format_string(f" (%.{digits}f)", col(sd))))
