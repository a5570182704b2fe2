"""Language identification by rank-order n-gram profiles.

Each language's profile is the ranked list of its most frequent letter
n-grams.  A text is ranked the same way and compared with every profile: an
n-gram adds the distance between its two ranks, or the full profile length if
the profile lacks it.  The language with the smallest sum wins.

Profiles are learnt from all labelled texts.  Each task counts the n-grams of
its own texts, so what is shuffled grows with the variety of n-grams, not with
the texts.  Only the finished profiles, ``PROFILE_LENGTH`` rows per language,
reach the driver.

Odd input: a null text and a text without a letter give ``und`` with score 0,
as does every text when nothing was labelled; ties go to the language that
sorts first; null labels are not learnt from.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.llm.text import slices

PROFILE_LENGTH = 300
UNKNOWN = "und"
_BITS = np.uint64(21)
_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)])


def grams(text: str | None) -> np.ndarray:
    """Codes of all one- to three-letter runs of a text in lower case; the white space around a word counts as a letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _LETTERS[np.minimum(codes, 0xFFFF)]
    beyond = codes > 0xFFFF
    if beyond.any():
        found, place = np.unique(codes[beyond], return_inverse=True)
        letter[beyond] = np.array([chr(c).isalpha() for c in found])[place]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    if len(codes) < 2:
        return np.zeros(0, np.uint64)
    pairs = (codes[:-1] << _BITS) | codes[1:]
    return np.concatenate([codes[codes != 32], pairs, (pairs[:-1] << _BITS) | codes[2:]])


def ranked(codes: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    codes, counts = np.unique(codes, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) over one partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for b in slices(batches, "text"):
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist()):
            texts.setdefault(lang, []).append(grams(text))
        for lang, found in texts.items():
            codes, counts = np.unique(np.concatenate(found), return_counts=True)
            old = totals.get(lang, (codes[:0], counts[:0]))
            merged, place = np.unique(np.concatenate([old[0], codes]), return_inverse=True)
            totals[lang] = merged, np.bincount(place, np.concatenate([old[1], counts]), len(merged)).astype(np.int64)
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Ranked n-gram codes of each language in ``labelled`` (text, lang)."""
    counts = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= PROFILE_LENGTH).toPandas()
    return {str(lang): g.sort_values("rank")["gram"].to_numpy().view(np.uint64) for lang, g in rows.groupby("lang")}


def _classifier(profiles: dict[str, np.ndarray]) -> Callable:
    langs = sorted(profiles)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.zeros(0, np.uint64)
        places = np.full((len(langs), len(known) + 1), -1)
        for row, lang in zip(places, langs):
            row[np.searchsorted(known, profiles[lang])] = np.arange(len(profiles[lang]))
        for b in slices(batches, "text"):
            best, scores = [], []
            for text in b.column("text").to_pylist():
                own = ranked(grams(text))
                if not len(own) or not langs:
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, own)
                at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
                there = places[:, at]
                out_of_place = np.where(there < 0, PROFILE_LENGTH, np.abs(there - np.arange(len(own)))).sum(axis=1)
                first, *others = np.argsort(out_of_place, kind="stable")
                second = out_of_place[others[0]] if others else PROFILE_LENGTH * len(own)
                best.append(langs[first])
                scores.append(float(second / max(1, out_of_place[first] + second)))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(best, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return classify


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the runner-up's share of the two smallest distances: 0.5 for a tie, near 1 for a clear case.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_classifier(profiles), "doc_id long, lang_pred string, score double")
