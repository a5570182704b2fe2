"""Sampling documents so that their tokens meet target shares.

Tokens are counted per cell of language, source and topic.  Iterative
proportional fitting rakes the cells' weights to the target shares of one
margin after the other until all hold; a document is then drawn with its
cell's weight as probability, scaled so that the most wanted cell is taken
whole.  The draw is a hash of the id, so a repeated run picks the same documents.

Without targets, each margin's own shares are flattened: raised to the power
``FLATTEN`` and brought back to a sum of one, which lifts rare values.

Odd input: a null language, source or topic is a value of its own; documents
without words are never drawn; an empty table gives an empty result; other
columns are ignored.  Target values that no document has are left out and the
remaining shares scaled up; values without a target get no tokens.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.session import bounded_broadcast, cut_lineage, materialize

MARGINS = ("lang", "source", "topic")
FLATTEN = 0.9
TOLERANCE = 0.01
MAX_ROUNDS = 20
SEED = 17
_NONE = "\x00"


def _target_shares(cells: DataFrame, margin: str, shares: Mapping[str | None, float] | None) -> DataFrame:
    """(value, target) for the values of a margin that occur."""
    own = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    if shares is None:
        wanted = F.pow("tokens", F.lit(FLATTEN))
    else:
        wanted = F.coalesce(F.create_map(*(F.lit(x) for k, v in shares.items() for x in (_NONE if k is None else k, float(v))))[F.col(margin)], F.lit(0.0))
    rows = own.select(margin, wanted.alias("wanted"), F.lit(1).alias("one"))
    total = rows.groupBy("one").agg(F.sum("wanted").alias("total"))
    return cut_lineage(rows.join(F.broadcast(total), "one").select(margin, (F.col("wanted") / F.col("total")).alias("target")))


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """Adds ``weight`` to cells (lang, source, topic, tokens): what a token counts for, so that every margin meets its targets.

    The weight is a product of one factor for each margin's value.  If some
    targets exclude each other, as few cells can make them, the factors of the
    last round are returned, which meet the last margin's targets.
    """
    goals = {m: _target_shares(cells, m, (targets or {}).get(m)) for m in MARGINS}
    factors = {m: cut_lineage(goals[m].select(m, F.lit(1.0).alias(f"by_{m}"), F.lit(0.0).alias("off"))) for m in MARGINS}
    for _ in range(MAX_ROUNDS):
        worst = 0.0
        for m in MARGINS:
            weighed = cells
            for other in MARGINS:
                weighed = weighed.join(factors[other].drop("off"), other)
            now = weighed.groupBy(m).agg(F.sum(F.col("tokens") * reduce(mul, (F.col(f"by_{x}") for x in MARGINS))).alias("now"), F.first(f"by_{m}").alias("old"))
            change = F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0)
            factors[m] = cut_lineage(now.join(goals[m], m).select(m, (F.col("old") * change).alias(f"by_{m}"), F.when((F.col("now") > 0) & (F.col("target") > 0), F.abs(change - 1)).otherwise(0.0).alias("off")))
            worst = max(worst, factors[m].agg(F.max("off")).first()[0] or 0.0)
        if worst <= TOLERANCE:
            break
    for m in MARGINS:
        cells = cells.join(factors[m].drop("off"), m)
    return cells.select(*MARGINS, "tokens", reduce(mul, (F.col(f"by_{x}") for x in MARGINS)).alias("weight"))


def mix_documents(docs: DataFrame, targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """(doc_id, lang, source, topic, n_words, probability, drawn) for every row of ``docs`` (doc_id, text, lang, source, topic).

    ``targets`` gives shares of all tokens per margin and value; margins left out are flattened.
    """
    words = F.coalesce(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x09-\x0D]", " ")), " +")), F.lit(0))
    named = [F.coalesce(F.col(m).cast("string"), F.lit(_NONE)).alias(m) for m in MARGINS]
    empty = F.coalesce(F.col("text"), F.lit("")).rlike(r"^[\x20\x09-\x0D]*$")
    rows = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), *named, F.when(empty, 0).otherwise(words).cast("long").alias("n_words")), "word-counts")
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("n_words").alias("tokens")).where("tokens > 0"))
    weights = cut_lineage(rake(cells, targets)).withColumn("one", F.lit(1))
    top = weights.groupBy("one").agg(F.max("weight").alias("top"))
    chances = cut_lineage(weights.join(F.broadcast(top), "one").select(*MARGINS, (F.col("weight") / F.col("top")).alias("probability")))
    out = rows.join(bounded_broadcast(chances), list(MARGINS), "left").withColumn("probability", F.when(F.col("n_words") > 0, F.coalesce("probability", F.lit(0.0))).otherwise(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 40)) / float(1 << 40)
    plain = [F.when(F.col(m) != _NONE, F.col(m)).alias(m) for m in MARGINS]
    return out.select("doc_id", *plain, "n_words", "probability", (draw < F.col("probability")).alias("drawn"))
