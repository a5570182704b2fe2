"""Licences of the files of a source tree.

Word windows as long as a known notice, header or licence text are compared
with it by the cosine of sparse TF-IDF vectors; the best window decides.  Line
breaks and comment signs don't count, so a notice may be wrapped or stand in a
longer line.  Files without a notice take the licence of the nearest directory
above them that has a licence file.

A window is laid where one of a text's rare words stands in it, and scored only
if the words shared with the text are heavy enough to reach the threshold.
Document counts of all words in scored windows come from all files, so weights
follow the share of files with a word.  The whole scan is DataFrame operations;
notices are a parameter, and their words, a few hundred, are the only thing
kept at hand for every task.

Odd input: a null text has no notice; a null path has no directory and
inherits nothing; repeated paths are returned as often as they occur; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.session import bounded_broadcast, cut_lineage, materialize

MIN_COSINE = 0.7
_GPL_HEADER = """This program is free software{0} you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be
useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License
for more details."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a
copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""
_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can
obtain one at https://mozilla.org/MPL/2.0/."""
# Short notices, file headers, and licence texts or what they open with.
NOTICES: dict[str, Sequence[str]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004", _APACHE_HEADER),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license", "BSD 3-Clause License", _BSD_TEXT),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", _GPL_HEADER.format(";", 2)),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", _GPL_HEADER.format(":", 3)),
    "MIT": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy", _MIT_TEXT),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", _MPL_HEADER),
}
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"
_WORD_BREAK = "[^a-z0-9]+"


def _word_list(text: str) -> list[str]:
    return [w for w in re.split(_WORD_BREAK, text.lower()) if w]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_BREAK), "")


def _key_words(vector: Mapping[str, float], rarity: Mapping[str, float]) -> list[str]:
    """Rare words of which every text as near as ``MIN_COSINE`` to the vector (of length one) has at least one."""
    keys, rest = [], 1.0
    for word in sorted(vector, key=lambda w: (-rarity[w], w)):
        if rest < MIN_COSINE**2:
            break
        keys.append(word)
        rest -= vector[word] ** 2
    return keys


def _map(values: Mapping[str, object]) -> Column:
    return F.create_map(*(x if isinstance(x, Column) else F.lit(x) for item in values.items() for x in item))


def _document_counts(files: DataFrame, words: DataFrame) -> DataFrame:
    """(word, files_with) for the given words found in any file."""
    seen = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    return seen.join(bounded_broadcast(words), "word", "left_semi").groupBy("word").agg(F.count("*").alias("files_with"))


def find_notices(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """(file_id, license, score) for the rows of ``files`` (file_id, text) with a notice."""
    known = [(name, _word_list(text)) for name, texts in notices.items() for text in texts]
    vocabulary = sorted({w for _, words in known for w in words})
    seen = files.select(F.explode(F.array_union(F.array_intersect(_words(F.coalesce("text", F.lit(""))), F.lit(vocabulary)), F.array(F.lit(" ")))).alias("word"))
    document_counts = dict(seen.groupBy("word").count().collect())
    n = document_counts.pop(" ", 0)
    rarity = {w: math.log((n + 1) / (document_counts.get(w, 0) + 1)) + 1 for w in vocabulary}
    vectors, anchors = [], {}
    for k, (_, words) in enumerate(known):
        counts = Counter(words)
        length = math.sqrt(sum((c * rarity[w]) ** 2 for w, c in counts.items()))
        vectors.append({w: c * rarity[w] / length for w, c in counts.items()})
        for w in _key_words(vectors[-1], rarity):
            anchors.setdefault(w, []).append((k, words.index(w)))

    # A window is named by its first word's place and the notice it is compared with.
    size = len(known)
    laid = _map({w: F.array(*(F.struct(F.lit(k).alias("k"), F.lit(at).alias("at")) for k, at in places)) for w, places in anchors.items()})
    words = files.select("file_id", _words(F.col("text")).alias("words")).where(F.arrays_overlap("words", F.lit(sorted(anchors))))
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: F.array_contains(F.lit(sorted(anchors)), x["w"]))
    starts = F.flatten(F.transform(places, lambda x: F.transform(F.try_element_at(laid, x["w"]), lambda a: F.greatest(x["i"] - a["at"], F.lit(0)) * size + a["k"])))
    lengths = F.lit([len(w) for _, w in known])
    cut = F.transform(F.array_distinct(starts), lambda s: F.struct(s.alias("window"), F.slice("words", (s / size).cast("int") + 1, F.get(lengths, s % size)).alias("words")))
    windows = words.select("file_id", F.inline(cut))
    notice = F.col("window") % size
    vector = F.get(F.array(*map(_map, vectors)), notice)
    shared = F.aggregate(F.array_distinct("words"), F.lit(0.0), lambda total, w: total + F.pow(F.coalesce(F.try_element_at(F.col("vector"), w), F.lit(0.0)), F.lit(2.0)))
    near = materialize(windows.withColumn("vector", vector).where(shared >= MIN_COSINE**2 - 1e-9).drop("vector"), "notice-windows")

    counted = near.select("file_id", "window", F.explode("words").alias("word")).groupBy("file_id", "window", "word").count()
    other = near.select(F.explode("words").alias("word")).distinct()
    weights = bounded_broadcast(cut_lineage(_document_counts(files, other))).withColumn("rarity", F.log((n + 1) / (F.col("files_with") + 1)) + 1)
    weighed = counted.join(weights, "word").withColumns({"weight": F.col("count") * F.col("rarity"), "part": F.try_element_at(vector, F.col("word"))})
    scored = weighed.groupBy("file_id", "window").agg((F.sum(F.col("weight") * F.coalesce("part", F.lit(0.0))) / F.sqrt(F.sum(F.col("weight") * F.col("weight")))).alias("score"))
    names = F.lit([name for name, _ in known])
    best = scored.where(F.col("score") >= MIN_COSINE).withColumn("license", F.get(names, notice))
    first = F.struct(F.round("score", 9).alias("score"), -F.col("window"), "license")
    return best.groupBy("file_id").agg(F.max(first).alias("b")).select("file_id", "b.license", "b.score")


def scan_licenses(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """(file_id, path, own_license, score, license, from_directory) for every row of ``files`` (file_id, path, text).

    ``file_id`` must identify a row; paths are separated by ``/``.
    """
    found = materialize(find_notices(files, notices), "notices")
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    placed = materialize(files.select("file_id", "path", folder.alias("folder"), F.regexp_extract("path", "[^/]*$", 0).alias("name")).join(found, "file_id", "left"), "placed-files")
    holders = placed.where(F.col("name").rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("score", "license")).alias("held"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    folders = placed.where("folder is not null").select("folder").distinct().select("folder", F.posexplode(F.array_distinct(above)).alias("depth", "above"))
    nearest = folders.join(holders, "above").groupBy("folder").agg(F.max(F.struct("depth", "above", "held")).alias("near"))
    out = placed.join(bounded_broadcast(nearest), "folder", "left")
    inherited = F.col("license").isNull()
    return out.select(
        "file_id", "path", F.col("license").alias("own_license"), "score",
        F.coalesce("license", "near.held.license").alias("license"), F.when(inherited, F.col("near.above")).alias("from_directory"),
    )
