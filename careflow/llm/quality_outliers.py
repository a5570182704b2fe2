"""Document quality: plain limits, then robust multivariate outliers.

Each text gets word, line and character statistics.  Texts that break the
plain limits fail at once.  The rest are judged against texts of the same
language and source: a minimum-covariance-determinant estimate gives the
centre and spread of the central part of each group, and a text whose
transformed statistics lie too far out by Mahalanobis distance is rejected.

Every concentration step runs over all texts as one aggregate per group, so a
source that holds a large share of the rows is combined inside each task.
Groups with too few texts are judged together, first within their language,
then over all; if even those are too few, the plain limits alone decide.

Odd input: a null or empty text has no words and fails; a null language or
source is a group of its own; repeated rows count as often as they occur; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.text import Texts, slices, windows
from careflow.session import bounded_broadcast, cut_lineage, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
# Shares of characters are compared on a square-root scale, which evens out their spread; those of repeated lines and
# words as they are, so that refrains stay near texts without any.
FEATURES = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "mark_share")
# Least standard deviation of each feature.  Most texts have no symbol and no repeated line, so a group's own
# spread can be zero; a stray symbol or a refrain is no outlier for that.
SPREAD_FLOORS = (0.04, 0.04, 0.14, 0.14, 0.04, 0.04)
# Texts in the central part whose spread is estimated, smallest group with an estimate of its own.
CORE_SHARE = 0.75
MIN_GROUP = 200
STEPS = 4
MAX_DISTANCE = 6.5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SCHEMA = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS) + ", " + ", ".join(f"{f} double" for f in FEATURES)


def _repeats(doc: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a key first occurs in its text, and for every position how often its key occurs there."""
    _, first, group, count = np.unique(key ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_inverse=True, return_counts=True)
    return first, count[group]


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Exact counts of each text: words, their code points, symbols, repeated lines and words in repeated 3-word runs."""
    t = Texts(column)
    n, words = len(t), t.words()
    out = {"n_words": np.bincount(words.doc, minlength=n)}
    letters = (t.bytes & 0xC0) != 0x80
    out["word_chars"] = t.per_text(letters & ~t.space)
    out["n_symbols"] = t.per_text(np.isin(t.bytes, np.frombuffer(SYMBOLS, np.uint8)))
    lines = t.spans(t.bytes == 10)
    inked = np.concatenate([[0], np.cumsum(~t.space)])
    lines = type(lines)(*(x[inked[lines.stop] > inked[lines.start]] for x in lines))
    first, _ = _repeats(lines.doc, t.hashes(lines))
    out["n_lines"] = np.bincount(lines.doc, minlength=n)
    out["n_dup_lines"] = out["n_lines"] - np.bincount(lines.doc[first], minlength=n)
    at, runs = windows(words.doc, t.hashes(words), 3)
    _, count = _repeats(words.doc[at], runs)
    again = np.zeros(len(words.doc) + 3, dtype=bool)
    for k in range(3):
        again[at[count > 1] + k] = True
    out["n_repeat_words"] = np.bincount(words.doc[again[: len(words.doc)]], minlength=n)
    out["n_capitals"] = t.per_text((t.bytes >= 65) & (t.bytes <= 90))
    alnum = ((t.bytes | 32) >= 97) & ((t.bytes | 32) <= 122) | (t.bytes >= 48) & (t.bytes <= 57) | (t.bytes >= 128)
    out["n_marks"] = t.per_text(~alnum & ~t.space)
    return out


def _stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches, "text"):
        c = text_counts(b.column("text"))
        chars = np.maximum(c["word_chars"], 1)
        words = np.maximum(c["n_words"], 1)
        features = (
            np.log(chars / words),
            np.sqrt(c["n_symbols"] / chars),
            c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
            c["n_repeat_words"] / words,
            np.sqrt(c["n_capitals"] / chars),
            np.sqrt(c["n_marks"] / chars),
        )
        keys = [b.column(k) for k in ("doc_id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c[k].astype(np.int64)) for k in _COUNTS), *map(pa.array, features)], names=["doc_id", "lang", "source", *_COUNTS, *FEATURES])


def _with_groups(stats: DataFrame) -> DataFrame:
    """Adds ``cell``, the group a text is judged in; null where there are too few texts to judge."""
    named = stats.withColumns({"by_lang": F.coalesce("lang", F.lit("\x00")), "by_source": F.coalesce("source", F.lit("\x00"))})
    n = F.count("*")
    fine = named.groupBy("by_lang", "by_source").agg(n.alias("n")).withColumn("big", F.col("n") >= MIN_GROUP)
    small = fine.where("not big").groupBy("by_lang").agg(F.sum("n").alias("n_small"))
    rest = small.where(F.col("n_small") < MIN_GROUP).agg(F.coalesce(F.sum("n_small"), F.lit(0)).alias("n_rest"), F.lit(1).alias("one"))
    cells = (
        fine.join(small, "by_lang", "left").withColumn("one", F.lit(1)).join(F.broadcast(rest), "one")
        .select("by_lang", "by_source", F.when(F.col("big"), F.concat_ws("\x1f", "by_lang", "by_source")).when(F.col("n_small") >= MIN_GROUP, F.col("by_lang")).when(F.col("n_rest") >= MIN_GROUP, F.lit("\x1e")).alias("cell"))
    )
    return named.join(bounded_broadcast(cut_lineage(cells)), ["by_lang", "by_source"]).drop("by_lang", "by_source")


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of a row's features from ``center`` under ``precision``."""
    off = [F.col(f) - F.col("center")[i] for i, f in enumerate(FEATURES)]
    p = len(FEATURES)
    terms = [off[i] * off[j] * F.col("precision")[i * p + j] * (1.0 if i == j else 2.0) for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse spread from sums of offsets from ``base`` and of their products; the first of ``sums`` is the row count."""
    p = len(FEATURES)
    for frame in frames:
        centers, precisions = [], []
        for b, s, q in zip(frame["base"], frame["sums"], frame["products"]):
            mean = np.asarray(s[1:]) / s[0]
            spread = np.zeros((p, p))
            spread[np.triu_indices(p)] = np.asarray(q) / s[0]
            spread = np.triu(spread) + np.triu(spread, 1).T - np.outer(mean, mean)
            centers.append(np.asarray(b) + mean)
            precisions.append(np.linalg.inv(spread + np.diag(np.square(SPREAD_FLOORS))).ravel())
        yield pd.DataFrame({"cell": frame["cell"], "center": centers, "precision": precisions})


def _estimates(rows: DataFrame) -> DataFrame:
    """One row per cell: centre and precision of its central ``CORE_SHARE`` of texts after the concentration steps."""
    middles = rows.groupBy("cell").agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES))
    p = len(FEATURES)
    widths = [F.pow((F.col(f)[2] - F.col(f)[0]) / 1.349, 2) + floor**2 for f, floor in zip(FEATURES, SPREAD_FLOORS)]
    model = cut_lineage(middles.select(
        "cell",
        F.array(*(F.col(f)[1] for f in FEATURES)).alias("center"),
        F.array(*(1 / widths[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p))).alias("precision"),
    ))
    for _ in range(STEPS):
        near = rows.join(bounded_broadcast(model), "cell").withColumn("d2", _squared_distance())
        reach = near.groupBy("cell").agg(F.percentile_approx("d2", CORE_SHARE, 10_000).alias("reach"))
        core = near.join(bounded_broadcast(cut_lineage(reach)), "cell").where("d2 <= reach")
        off = [F.col(f) - F.col("center")[i] for i, f in enumerate(FEATURES)]
        sums = core.groupBy("cell").agg(
            F.first("center").alias("base"),
            F.array(F.count("*").cast("double"), *map(F.sum, off)).alias("sums"),
            F.array(*(F.sum(off[i] * off[j]) for i in range(p) for j in range(i, p))).alias("products"),
        )
        model = cut_lineage(sums.mapInPandas(_estimate, "cell string, center array<double>, precision array<double>"))
    return model


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, robust ``distance`` (null where not judged) and ``kept`` of every text.

    ``docs`` has doc_id, text, lang and source.
    """
    stats = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source").mapInArrow(_stats, _SCHEMA), "text-stats")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    stats = _with_groups(stats.withColumn("base_failed", failed))
    judged = stats.where("not base_failed and cell is not null")
    distance = F.sqrt(_squared_distance())
    scored = stats.join(bounded_broadcast(_estimates(judged)), "cell", "left").withColumn("distance", F.when(~F.col("base_failed"), distance))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return scored.select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"), "distance", "lang", "source", *FEATURES)
