"""Relational helpers whose semantics differ from a single Spark call.

Counts are built with grouping sets or pivots over already-reduced frames;
zero-filled tables are made with a pivot over known levels rather than a
cross join of level lists, so no pair table is ever materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careflow.session import dealt_by

NULL_LEVEL = "\u0000null"


def breakdown(df: DataFrame, id_col: str, dims: dict[str, str], total_label: str = "all") -> DataFrame:
    """Stage-style breakdown: distinct ids in total, then row counts per level of each dimension.

    Output ``(breakdown, level, n)``: breakdown 'total' with level
    ``total_label`` and the number of distinct ids, and for each named
    dimension one row per level (NULL is a level) with its row count.
    One grouping-sets aggregation; ``grouping_id`` tells a NULL level from a
    subtotal.
    """
    names = list(dims)
    cols = [F.col(dims[n]).cast("string").alias(n) for n in names]
    base = df.select(F.col(id_col).alias("_id"), F.lit(1).alias("_one"), *cols)
    # A row that counts for nothing, so that an empty population still has its total of 0.
    blank = df.sparkSession.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in base.schema))
    sets = [[]] + [[n] for n in names]
    agg = base.unionByName(blank).groupingSets(sets, *names).agg(
        F.count("_one").alias("_rows"), F.count_distinct("_id").alias("_ids"), F.grouping_id(*names).alias("_g")
    )
    full = (1 << len(names)) - 1
    agg = agg.where((F.col("_rows") > 0) | (F.col("_g") == full))
    pieces = [F.when(F.col("_g") == full, F.struct(F.lit("total").alias("b"), F.lit(total_label).alias("l"), F.col("_ids").alias("n")))]
    for i, n in enumerate(names):
        gid = full & ~(1 << (len(names) - 1 - i))
        pieces.append(F.when(F.col("_g") == gid, F.struct(F.lit(n).alias("b"), F.col(n).alias("l"), F.col("_rows").alias("n"))))
    out = agg.select(F.coalesce(*pieces).alias("r")).select(
        F.col("r.b").alias("breakdown"), F.col("r.l").alias("level"), F.col("r.n").cast("bigint").alias("n")
    )
    return out


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per combination of keys; NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def zero_filled(
    df: DataFrame,
    row_cols: Sequence[str],
    col_col: str,
    col_levels: Sequence[str | None],
    value_name: str | None = None,
) -> DataFrame:
    """Long count table with a zero for every (row levels present) x ``col_levels`` pair.

    ``col_levels`` may hold ``None`` for a NULL level; without levels the table is empty.  Implemented as a
    pivot with fixed values followed by an unpivot, so Spark computes it in
    one aggregation without a cross join.
    """
    out_col = value_name or col_col
    if not col_levels:
        return df.limit(0).select(*row_cols, F.lit(None).cast("string").alias(out_col), F.lit(0).cast("bigint").alias("n"))
    keyed = df.withColumn("_c", F.coalesce(F.col(col_col).cast("string"), F.lit(NULL_LEVEL)))
    levels = [NULL_LEVEL if lv is None else lv for lv in col_levels]
    aliases = [f"_l{i}" for i in range(len(levels))]
    pivoted = keyed.groupBy(*row_cols).pivot("_c", levels).agg(F.count(F.lit(1)))
    pivoted = pivoted.select(*row_cols, *[F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias(a) for lv, a in zip(levels, aliases)])
    stacked = F.inline(
        F.array(*[F.struct(F.lit(None if lv == NULL_LEVEL else lv).cast("string").alias(out_col), F.col(a).alias("n")) for lv, a in zip(levels, aliases)])
    )
    return pivoted.select(*row_cols, stacked)


def observed_levels(df: DataFrame, c: str, domain: Sequence[str]) -> list[str | None]:
    """Which values of a small, fixed ``domain`` (plus NULL) occur in ``df[c]``.

    Returns a bounded list (at most ``len(domain) + 1`` values) computed by one
    aggregation.
    """
    flags = [F.max(F.col(c).eqNullSafe(F.lit(v)).cast("int")).alias(f"_{i}") for i, v in enumerate(domain)]
    flags.append(F.max(F.col(c).isNull().cast("int")).alias("_null"))
    row = df.agg(*flags).first()
    out: list[str | None] = [v for i, v in enumerate(domain) if row[f"_{i}"] == 1]
    if row["_null"] == 1:
        out.append(None)
    return out


def share_within(counts: DataFrame, keys: Sequence[str], n: str = "n", name: str = "pct") -> DataFrame:
    """Count as an unrounded percent of its group's sum (window over a reduced table)."""
    total = F.sum(n).over(Window.partitionBy(*keys))
    return counts.withColumn(name, F.col(n).cast("double") / total * F.lit(100.0))


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Put the columns of a global (one-row) aggregate on every row of ``df``.

    ``totals`` must be an ungrouped ``agg``, so it has exactly one row; it is
    broadcast and matched on a constant key, never through a one-partition
    window or a cross product.
    """
    key = "_totals_key"
    one = F.broadcast(totals.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(one, key).drop(key)


def with_total(df: DataFrame, name: str = "total") -> DataFrame:
    """Table size on every row, via a broadcast one-row aggregate (not a one-partition window)."""
    return attach_totals(df, df.agg(F.count(F.lit(1)).alias(name)))


def reconcile(a: DataFrame, b: DataFrame, key: str, a_only: str, b_only: str) -> DataFrame:
    """Keys in exactly one of two sets, tagged by side; empty when the sets are equal.

    One full outer join of the two distinct key sets instead of two set
    differences, so each side is shuffled once.
    """
    x = a.select(F.col(key).alias("_a")).where(F.col("_a").isNotNull()).distinct()
    y = b.select(F.col(key).alias("_b")).where(F.col("_b").isNotNull()).distinct()
    j = x.join(y, x["_a"] == y["_b"], "full_outer").where(F.col("_a").isNull() | F.col("_b").isNull())
    return j.select(
        F.coalesce("_a", "_b").alias(key),
        F.when(F.col("_b").isNull(), F.lit(a_only)).otherwise(F.lit(b_only)).alias("side"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two frames with equal schemas."""
    if a.schema.simpleString() != b.schema.simpleString():
        return False
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def project_positions(df: DataFrame, *refs: int | str) -> DataFrame:
    """Select by 1-based position or by name; a column named twice appears once."""
    names: list[str] = []
    for r in refs:
        name = df.columns[r - 1] if isinstance(r, int) else r
        if name not in names:
            names.append(name)
    return df.select(*names)


def restrict_to(df: DataFrame, ids: DataFrame, on: str, ids_col: str = "id") -> DataFrame:
    """Keep rows whose key is in a one-column id list (a semi join; repeats never multiply rows)."""
    return df.join(ids.select(F.col(ids_col).alias(on)), on, "left_semi")


def frequency(df: DataFrame, c: str, levels: Sequence[str]) -> DataFrame:
    """One-way table over fixed levels: NULL dropped, empty levels shown as 0."""
    pivoted = df.where(F.col(c).isNotNull()).groupBy().pivot(c, list(levels)).agg(F.count(F.lit(1)))
    stacked = F.inline(
        F.array(*[F.struct(F.lit(lv).alias(c), F.coalesce(F.col(f"`{lv}`"), F.lit(0)).cast("bigint").alias("n")) for lv in levels])
    )
    return pivoted.select(stacked)


def join_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner", null_equal: bool = False
) -> DataFrame:
    """Equi-join on differently named keys, keeping the left key's name.

    With ``null_equal`` a NULL key matches a NULL key, as data-frame joins in
    some tools do; by default NULL keys never match.  For a right join the
    key takes the right side's value.
    """
    cond = left[left_key].eqNullSafe(right[right_key]) if null_equal else left[left_key] == right[right_key]
    joined = left.join(right, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return joined
    key = F.coalesce(right[right_key], left[left_key]) if how in ("right", "right_outer") else left[left_key]
    others = [left[c] for c in left.columns if c != left_key] + [right[c] for c in right.columns if c != right_key]
    return joined.select(key.alias(left_key), *others)


def count_of_groups(df: DataFrame, entity: str, key: str, name: str = "n") -> DataFrame:
    """Rows per (entity, key), then the number of entities per key (NULL is a key)."""
    per_entity = df.groupBy(entity, key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_entity.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def sort_rows(df: DataFrame, *keys: str, descending: Sequence[str] = (), nulls_first: Sequence[str] = ()) -> DataFrame:
    """Multi-key sort with NULLs last unless a key is named in ``nulls_first``."""
    order = []
    for k in keys:
        desc, first = k in descending, k in nulls_first
        if desc:
            order.append(F.desc_nulls_first(k) if first else F.desc_nulls_last(k))
        else:
            order.append(F.asc_nulls_first(k) if first else F.asc_nulls_last(k))
    return df.orderBy(*order)


def head_rows(df: DataFrame, *keys: str, n: int = 6, descending: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows of a result under a stated order (a top-n report)."""
    return sort_rows(df, *keys, descending=descending).limit(n)


def coverage(df: DataFrame, flag: Column, digits: int = 0) -> DataFrame:
    """One row: rows, rows where ``flag`` holds, and their rounded percentage."""
    agg = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(flag).cast("bigint").alias("covered"))
    pct = F.bround(F.try_divide(F.col("covered").cast("double"), F.col("total").cast("double")) * 100.0, digits)
    return agg.withColumn("pct", pct)


def count_unique(df: DataFrame, c: str, name: str = "n") -> DataFrame:
    """Number of distinct values of ``c``, counting NULL as one more value."""
    return df.select(c).distinct().agg(F.count(F.lit(1)).alias(name))


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that do not occur in ``b`` (NULLs compare equal)."""
    return a.subtract(b)


def as_of_join(events: DataFrame, states: DataFrame, key: str, day: str) -> DataFrame:
    """Each event with ``state``, the latest row of ``states`` for its key up to and including its day.

    ``state`` is NULL if there is none, and a struct of the columns of
    ``states`` otherwise.  Both sides pass through one ordered window per key,
    so no pairs are made; ``states`` should have one row per key and day.
    """
    kept = [c for c in events.columns if c not in (key, day)]
    known = states.select(key, day, F.lit(0).alias("_turn"), F.struct(*[c for c in states.columns if c != key]).alias("_state"))
    asked = events.select(key, day, F.lit(1).alias("_turn"), F.struct(F.lit(True).alias("_asked"), *kept).alias("_event"))
    so_far = Window.partitionBy(key).orderBy(day, "_turn").rowsBetween(Window.unboundedPreceding, 0)
    stream = dealt_by(known.unionByName(asked, allowMissingColumns=True), key).withColumn("state", F.last("_state", ignorenulls=True).over(so_far))
    return stream.where("_event IS NOT NULL").select(key, day, *[F.col(f"_event.{c}").alias(c) for c in kept], "state")
