"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers.

A text is cut between units (runs of letters A-Z, any other single character).
The number of units gives each row a pattern of its own, whose possessive
groups count off the prefix and the middle, so one match captures all three
parts without ever backtracking.  Everything runs on Spark's own functions.

Odd input: a null or empty text, or one that already contains a marker, stays
as it is, and so does a share of the others.  Very long texts are treated like
all others.  Other columns pass through, except that the result's columns
replace columns of the same name.  Repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 texts, those left plain, and of 100 others, those that give the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
# Units are counted in blocks, so that a long text is never held as a list of single units.
# Each block starts where the last one ended (\G); without this, the rest would be tried from every character.
BLOCK = 1000
_BLOCKS = rf"\G{UNIT}{{{BLOCK}}}+"

_ORDER = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draw(digest: Column, nth: int) -> Column:
    """The ``nth`` group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def count_units(text: Column) -> Column:
    rest = F.regexp_replace(text, F.lit(_BLOCKS), F.lit(""))
    return F.regexp_count(text, F.lit(_BLOCKS)).cast("long") * BLOCK + F.regexp_count(rest, F.lit(UNIT))


def move_middles(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Adds ``form`` (plain, psm or spm), ``output``, ``n_units`` and the lengths ``prefix_chars`` and ``middle_chars``.

    ``docs`` has ``doc_id`` and ``text``.  Cuts and form depend on the seed and
    the document's id alone, so every run gives the same texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    made = ("n_units", "form", "output", "prefix_chars", "middle_chars")
    rows = docs.select(*[c for c in docs.columns if c.lower() not in made], count_units(text).alias("n_units"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    cuts = [_draw(digest, k) % (F.col("n_units") + 1) for k in (0, 1)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    plain = (F.col("n_units") == 0) | marked | (_draw(digest, 2) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(_draw(digest, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", F.least(*cuts), F.greatest(*cuts) - F.least(*cuts))
    parts = F.when(F.col("form") == "psm", _ORDER["psm"]).otherwise(_ORDER["spm"])
    moved = rows.withColumn("form", form).withColumn("output", F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, pattern, parts)))
    at = {m: F.instr("output", m).cast("long") for m in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "psm", at[SUFFIX]).when(F.col("form") == "spm", at[MIDDLE])
    return moved.withColumns({
        "prefix_chars": after_prefix - at[PREFIX] - len(PREFIX),
        "middle_chars": F.when(F.col("form") != "plain", F.char_length("output") - at[MIDDLE] - len(MIDDLE) + 1),
    })


def restore(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` was given."""
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
