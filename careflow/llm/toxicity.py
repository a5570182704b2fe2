"""Toxicity of texts after undoing disguises such as ``1d10t`` or ``s t u p i d``.

Disguised words are seen as letters sent through a noisy channel.  Every
character of such a word stands for itself, for letters it is used in place of,
or, when repeated, for fewer letters.  A character language model, counted over
all texts, picks the likeliest reading (Viterbi search).  Where it cannot tell,
the learnt words decide between readings: a sign before a word is punctuation or
its first letter, letters spelt apart may start a word at any letter, and two
neighbours may be one word with a space in it.

Scores rest on word beginnings and whole words that occur in toxic texts in
several different contexts and hardly ever in others.  They are learnt from
labelled texts, at most about ``MAX_LABELLED`` of them, chosen by a hash of
their id; different contexts are asked for so that copies of one toxic text
don't make its rare words suspicious.  The learnt list is bounded by that sample.

Odd input: null and empty texts get the score of a text without any toxic
word; of a very long word or run of single letters, every start is read but no
more letters from it than learnt words have; repeated rows count once; without toxic labels every text gets that score; null labels are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.llm.text import Texts, slices
from careflow.session import bounded_broadcast

MAX_LABELLED = 20_000
MIN_CONTEXTS = 4
MIN_SHARE = 0.95
PREFIXES = (4, 5, 6)
NO_SIGN_SCORE = 0.02
# Characters and the letters they are used for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c", "*": "abcdefghijklmnopqrstuvwxyz",
}
# Cost, as a log probability, of reading a character as another letter and of dropping a repeated one.
_SWAP, _DROP = -1.0, -0.5
_CODES, _OTHER = 28, 27
_KNOWN_WORDS = 50_000
# Characters of a word that are read: more than any learnt beginning or word has.
_READ = 64
# Pairs of sign and context that become rows at once.
_PAIRS = 10_000

_SUBSTITUTES = "".join(map(re.escape, STANDS_FOR))
_EDGES = re.compile(r"^[^\w@$€£|]+|[^\w@€£]+$")
_DISGUISED = re.compile(rf"[{_SUBSTITUTES}]|([^\W\d_])\1")
_DOTTED = re.compile(r"\w(?:[.\-_*]\w){2,}")
_SPACED = re.compile(r"(?<!\S)\S(?:\s{1,3}\S){3,}(?!\S)")
_SIGN_FIRST = re.compile(rf"[{_SUBSTITUTES}]+(?=[^\W\d_])")


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER


def _letter_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three successive letters, word edges included, over one partition."""
    total = np.zeros(_CODES**3, dtype=np.int64)
    codes = np.zeros(256, dtype=np.int16)  # holds the number of any run of three as well
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[192:] = _OTHER
    for b in slices(batches, "text"):
        t = Texts(b.column("text"))
        c = codes[t.bytes[(t.bytes & 0xC0) != 0x80]]
        if len(c) > 2:
            total += np.bincount((c[:-2] * _CODES + c[1:-1]) * _CODES + c[2:], minlength=_CODES**3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["run", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after each two, over all texts of ``docs``."""
    rows = docs.select("text").mapInArrow(_letter_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(_CODES**3, 0.01)
    counts[rows["run"]] += rows["n"]
    counts = counts.reshape(_CODES, _CODES, _CODES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised lower-case word."""
    paths = {(0, 0): (0.0, "")}
    for k, c in enumerate(word):
        choices = [(c, 0.0)] if c.isalpha() else [(x, _SWAP) for x in STANDS_FOR.get(c, "")]
        if k and c == word[k - 1] or not choices:
            choices.append(("", _DROP))
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, done) in paths.items():
            for letter, cost in choices:
                if letter:
                    at = _code(letter)
                    state, value = (b, at), score + cost + model[a, b, at]
                else:
                    state, value = (a, b), score + cost
                if state not in longer or value > longer[state][0]:
                    longer[state] = value, done + letter
        paths = longer
    return max((score + model[a, b, 0], done) for (a, b), (score, done) in paths.items())[1]


def plain_word(token: str, model: np.ndarray) -> str:
    """A lower-case token without punctuation around it and without disguise."""
    word = _EDGES.sub("", token)
    if _DOTTED.fullmatch(word):
        word = re.sub(r"[.\-_*]", "", word)
    return restore(word[:_READ], model) if _DISGUISED.search(word) and not word.isdigit() else word


def readings(token: str, model: np.ndarray) -> list[str]:
    """The plain word of a token and, if a sign stands before it, the word that starts with the letter meant by the sign."""
    words = [plain_word(token, model)]
    if _SIGN_FIRST.match(token):
        words.append(restore(re.sub(r"[^\w@€£]+$", "", token)[:_READ], model))
    return words


def signs(word: str) -> list[str]:
    """What a word is judged by: itself and its beginnings."""
    return [f"{word}.", *(word[:n] for n in PREFIXES if len(word) >= n)] if len(word) > 2 else []


def tokens(text: str) -> list[str]:
    """Lower-case tokens; letters spelt apart are also given as one token."""
    text = text.lower()
    return text.split() + spelt_apart(text)


def spelt_apart(text: str) -> list[str]:
    """Runs of single letters, each as one token."""
    return ["".join(m[0].split()) for m in _SPACED.finditer(text)]


class _Cache(dict):
    """Remembers ``find(token)``; forgets everything once ``_KNOWN_WORDS`` tokens are held."""

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, token: str):
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        value = self[token] = self.find(token)
        return value


def _share(toxic: int, clean: int) -> float:
    """Share of toxic contexts among all of a sign's contexts."""
    return toxic / (toxic + clean + 0.1)


def _while_open(found: Iterator[tuple[str, str]], toxic: dict[str, int], clean: dict[str, set[str]]) -> Iterator[tuple[str, str]]:
    """Pairs of sign and clean context, each once and only until the sign is refuted: its share of toxic contexts is too small.

    More clean contexts can't raise the share again.  ``toxic`` counts the toxic
    contexts of the open signs and loses the refuted ones; ``clean`` holds the
    clean contexts met so far of open signs alone.
    """
    for sign, context in found:
        if sign in toxic and context not in (met := clean.setdefault(sign, set())):
            met.add(context)
            yield sign, context
            if _share(toxic[sign], len(met)) < MIN_SHARE:
                del toxic[sign], clean[sign]


def _contexts(model: np.ndarray, toxic: dict[str, int] | None = None) -> Callable:
    """Signs with the word before them: all signs, or those of ``toxic`` until they are refuted."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        still_open, clean = toxic and dict(toxic), {}
        known = _Cache(lambda t: (word := plain_word(t, model), any(toxic is None or s in still_open for s in signs(word))))
        for b in slices(batches, "text"):
            pairs = set()
            for text in b.column("text").to_pylist():
                before = ""
                for token in tokens(text or ""):
                    word, counts = known[token]
                    if counts:
                        pairs.add((word, before))
                    before = word
            found = ((s, before) for word, before in pairs for s in signs(word))
            if toxic is not None:
                found = _while_open(found, still_open, clean)
            while some := list(islice(found, _PAIRS)):
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in some], pa.string()) for k in (0, 1)], names=["sign", "context"])

    return contexts


def learn_signs(labelled: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Signs of toxic texts with the share of toxic among the contexts they occur in, from ``labelled`` (text, toxic)."""

    def counted(label: int, toxic: dict[str, int] | None = None) -> dict[str, int]:
        found = labelled.where(F.col("toxic") == label).select("text").mapInArrow(_contexts(model, toxic), "sign string, context string")
        found = found.select("sign", F.xxhash64("context").alias("context")).distinct()
        return dict(found.groupBy("sign").count().where(F.col("count") >= (MIN_CONTEXTS if label else 1)).toLocalIterator())

    toxic = counted(1)
    clean = counted(0, toxic)
    shares = {s: _share(n, clean.get(s, 0)) for s, n in toxic.items()}
    return {s: share for s, share in shares.items() if share >= MIN_SHARE}


def _scorer(weights: dict[str, float], model: np.ndarray) -> Callable:
    whole = {s[:-1]: w for s, w in weights.items() if s.endswith(".")}

    def weight(token: str) -> float:
        return max((weights.get(s, 0.0) for word in readings(token, model) for s in signs(word)), default=0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = _Cache(lambda t: math.log1p(-weight(t)))
        for b in slices(batches, "text"):
            found = []
            for text in b.column("text").to_pylist():
                text = (text or "").lower()
                apart = text.split()
                total = sum(map(odds.__getitem__, set(apart)))
                for run in set(spelt_apart(text)):
                    total += min(odds[run[k : k + _READ]] for k in range(len(run)))
                for word in whole.keys() & set(map(str.__add__, apart, apart[1:])):
                    total += math.log1p(-whole[word])
                found.append(1 - (1 - NO_SIGN_SCORE) * math.exp(total))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text), learnt from ``labels`` (doc_id, toxic)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = labels.where("toxic is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "toxic")
    share = min(1.0, MAX_LABELLED / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    labelled = docs.join(bounded_broadcast(chosen), "doc_id")
    model = letter_model(docs)
    scored = docs.mapInArrow(_scorer(learn_signs(labelled, model), model), "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
