"""Corpus operators on small rows, compared with plain versions or planted cases."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from careflow.operators.components import components
from careflow.llm.chunked_tokens import word_encoder
from careflow.llm.language_profiles import identify_languages, learn_profiles
from careflow.llm.licenses import scan_licenses
from careflow.llm.mixture import mix_documents
from careflow.llm.near_copies import near_copy_groups
from careflow.llm.near_vectors import near_vector_groups
from careflow.llm.page_templates import extract_main_text, main_text
from careflow.llm.quality_outliers import quality_verdicts
from careflow.llm.sentence_pieces import encode_pieces
from careflow.llm.token_files import describe_token_files, write_token_files
from careflow.llm.toxicity import MIN_CONTEXTS, MIN_SHARE, _contexts, learn_signs, letter_model, plain_word, score_toxicity, signs, tokens

DOCS = "doc_id long, text string, lang string, source string, topic string, n_words string"
TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
WORDS = "river stone garden window yellow morning basket thunder silver meadow candle harbor velvet lantern pepper marble".split()


def prose(rng: random.Random, n: int) -> str:
    """Invented text without sense."""
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list[tuple]:
    """Null, empty, blank, short, repeated and very long texts; the last column clashes with a result's name."""
    long = prose(random.Random(1), 60_000)
    texts = [None, "", " \n\t ", "one", "one two three", "a  b", "x\ny \n", "漢字 é 😀", long, long, "<|endoftext|> b"]
    return [(i, t, None if i % 2 else "en", None if i % 3 else "s", None, "clash") for i, t in enumerate(texts)]


def rows(df, key="doc_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def plain_groups(ids, linked) -> dict[int, int]:
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_quality_counts_match_a_plain_count(spark, odd_texts):
    refrain = "la la la la\nred blue red\nred blue red\n#x $y"
    got = rows(quality_verdicts(spark.createDataFrame([*odd_texts, (99, refrain, "en", "s", None, "")], DOCS)))
    assert len(got) == len(odd_texts) + 1
    for i, text, *_ in [*odd_texts, (99, refrain)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        if len(words) < 1000:
            again = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
            lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))
            assert got[i]["n_dup_lines"] == len(lines) - len(set(lines))
            assert got[i]["base_failed"] and not got[i]["kept"]


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(2)
    clean = [(i, prose(rng, 120).capitalize() + ".", "en", "s", None, "") for i in range(300)]
    noise = [(1000 + i, " ".join(f"{w}###" for w in prose(rng, 120).split()), "en", "s", None, "") for i in range(5)]
    got = rows(quality_verdicts(spark.createDataFrame(clean + noise, DOCS)))
    assert {i for i, r in got.items() if not r["kept"]} == {i for i, *_ in noise}


def test_quality_rejects_repetition_alone_but_keeps_refrains(spark):
    rng = random.Random(12)
    lines = lambda k: [prose(rng, 12) for _ in range(k)]
    clean = [(i, "\n".join(lines(12)), "en", "s", None, "") for i in range(300)]
    song = [x for _ in range(4) for x in [*lines(4), "river stone garden"]]
    echo = ["\n".join([prose(rng, 150), *["stone"] * 60]), "\n".join(song), "\n".join([*lines(9), *lines(1) * 3])]
    got = rows(quality_verdicts(spark.createDataFrame(clean + [(1000 + i, t, "en", "s", None, "") for i, t in enumerate(echo)], DOCS)))
    assert [(got[1000 + i]["base_failed"], got[1000 + i]["kept"]) for i in range(3)] == [(False, False), (False, True), (False, True)]
    assert all(got[i]["kept"] for i in range(300))


def test_near_copies_match_brute_force(spark, odd_texts):
    rng = random.Random(3)
    base = prose(rng, 150).split()
    copies = []
    for i in range(60):
        w = list(base)
        for _ in range(rng.randrange(12)):
            w[rng.randrange(len(w))] = f"word{rng.random()}"
        copies.append((100 + i, " ".join(w).upper() if i % 2 else " ".join(w), "en", "s", None, ""))
    data = odd_texts + copies + [(200 + i, prose(rng, 80), "en", "s", None, "") for i in range(20)]
    sets = {}
    for i, text, *_ in data:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    got = rows(near_copy_groups(spark.createDataFrame(data, DOCS)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), c) for i, c in plain_groups(sets, linked).items()}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=8)
    vectors = [*(near + rng.normal(size=8) * 0.25 for _ in range(40)), *rng.normal(size=(40, 8))]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [1.0] * 7 + [None]), (94, [float("inf")] * 8), (95, []), (96, [2.0, 0.0]), (97, [3.0, 0.1])]
    got = rows(near_vector_groups(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")), "vec_id")
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = [(a, b) for a in range(80) for b in range(a + 1, 80) if unit[a] @ unit[b] >= 0.9] + [(96, 97)]
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(got, linked)
    assert all(r["n_links"] == sum(i in pair for pair in linked) for i, r in got.items())


def test_licences_are_found_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "x y\nReleased under the MIT License.\nz"), (2, "a/b/c/code.py", "nothing here"), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
        (4, "a/b/c/own.py", "# Licensed under CC BY-NC 4.0"), (5, "other/file", None), (6, None, ""), (7, "a/file", "the river"),
    ]
    got = rows(scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string")), "file_id")
    assert {i: r["license"] for i, r in got.items()} == {1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "CC-BY-NC-4.0", 5: None, 6: None, 7: "MIT"}
    assert got[2]["from_directory"] == "a/b" and got[7]["from_directory"] == "a" and got[4]["from_directory"] is None


def test_licence_weights_follow_shares_of_files(spark):
    line = "This work is licensed under the GNU General Public License, version 3."
    files = [(i, f"d{i}/f", line if i % 2 else "river stone") for i in range(3000)]
    got = scan_licenses(spark.createDataFrame(files, "file_id long, path string, text string"))
    assert {(r["license"], r["count"]) for r in got.groupBy("license").count().collect()} == {("GPL-3.0", 1500), (None, 1500)}


def test_licences_in_wrapped_headers_and_long_lines(spark):
    header = """/* This program is free software; you can redistribute it and/or modify
     * it under the terms of the GNU General Public License as published by
     * the Free Software Foundation; either version 2 of the License, or
     * (at your option) any later version. */"""
    texts = [
        f"{header}\nint x;", "/* Released under the MIT License. See LICENSE in the project root for details. */", "# Licensed under the Apache\n# License, Version 2.0",
        f"{prose(random.Random(8), 500)} Licensed under CC BY 4.0 {prose(random.Random(9), 500)}", prose(random.Random(10), 500),
    ]
    got = rows(scan_licenses(spark.createDataFrame([(i, f"d{i}/f", t) for i, t in enumerate(texts)], "file_id long, path string, text string")), "file_id")
    assert [got[i]["license"] for i in range(5)] == ["GPL-2.0", "MIT", "Apache-2.0", "CC-BY-4.0", None]


def test_toxicity_sees_through_disguise(spark, odd_texts):
    # "grumblefitz" is an invented insult.
    rng = random.Random(5)
    data = [(i, prose(rng, 40) + (" grumblefitz " if i % 5 == 0 else " ") + prose(rng, 10), "en", "s", None, "") for i in range(100, 300)]
    hidden = [(500, prose(rng, 20) + " gruumbl3f1tz!", "", "", None, ""), (501, prose(rng, 20) + " g r u m b l e f i t z", "", "", None, ""), (502, prose(rng, 30), "", "", None, "")]
    docs = spark.createDataFrame(data + hidden + odd_texts, DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, *_ in data] + [(502, None)], "doc_id long, toxic int")
    got = rows(score_toxicity(docs, labels))
    assert {i for i, r in got.items() if r["predicted"]} == {i for i, *_ in data if i % 5 == 0} | {500, 501}
    assert len(got) == len(data) + len(hidden) + len(odd_texts) and all(0 <= r["score"] <= 1 for r in got.values())
    assert plain_word("r1v3r", letter_model(docs)) == "river"


def test_toxicity_sees_spacing_doubling_and_signs(spark):
    # "grumblefitz" and "ignorfool" are invented insults, disguised for the test.
    rng = random.Random(11)
    data = [(i, prose(rng, 40) + (f" grumblefitz {prose(rng, 1)} ignorfool " if i % 5 == 0 else " ") + prose(rng, 10), "en", "s", None, "") for i in range(200)]
    disguised = ["a g r u m b l e f i t z man", "y o u g r u m b l e f i t z", "g  r  u  m  b  l  e  f  i  t  z", "grumble fitz", "gruumblefitz", "!gnorfool", "(river) stone!", "a b c d e"]
    docs = spark.createDataFrame(data + [(500 + i, f"{prose(rng, 20)} {t}", "", "", None, "") for i, t in enumerate(disguised)], DOCS)
    got = rows(score_toxicity(docs, spark.createDataFrame([(i, int(i % 5 == 0)) for i, *_ in data], "doc_id long, toxic int")))
    assert [got[500 + i]["predicted"] for i in range(len(disguised))] == [1] * 6 + [0] * 2


def test_signs_equal_a_plain_count_and_refuted_ones_stop(spark):
    # "grumblefitz" and "ignorfool" are invented insults; the second also stands in a few clean texts.
    rng = random.Random(12)
    data = [(f"{prose(rng, 30)} grumblefitz {prose(rng, 5)} ignorfool {prose(rng, 5)}", 1) for _ in range(120)]
    data += [(f"{prose(rng, 60)}{' ignorfool' if i < 3 else ''} a", 0) for i in range(200)] + [(None, 0), ("", 1), (None, 1), ("one", None)] + [("stone ignorfool", 0)] * 3
    labelled = spark.createDataFrame(data, "text string, toxic int").repartition(3)
    model = letter_model(labelled)
    met = {0: {}, 1: {}}
    for text, toxic in data:
        words = [plain_word(t, model) for t in tokens(text or "")]
        for before, word in zip(["", *words], words):
            for s in signs(word) if toxic is not None else []:
                met[toxic].setdefault(s, set()).add(before)
    shares = {s: len(c) / (len(c) + len(met[0].get(s, ())) + 0.1) for s, c in met[1].items() if len(c) >= MIN_CONTEXTS}
    assert learn_signs(labelled, model) == {s: share for s, share in shares.items() if share >= MIN_SHARE}

    # Words of clean texts are refuted at once, so hardly any of their contexts leave the task.
    toxic = {s: len(c) for s, c in met[1].items()}
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, x in data if x == 0], pa.string())], names=["text"])
    sent = [s for b in _contexts(model, toxic)(iter([batch, batch])) for s in b.column("sign").to_pylist()]
    assert set(sent) == toxic.keys() & met[0].keys()
    assert all(sent.count(s) <= toxic[s] * (1 / MIN_SHARE - 1) + 1 for s in set(sent))


def test_languages_on_held_out_texts(spark, odd_texts):
    rng = random.Random(6)
    speak = {"aa": "lorem ipsum dolor amet".split(), "bb": "kvick brun hoppar över".split()}
    data = [(100 + i, " ".join(rng.choice(speak[lang]) for _ in range(30)), lang, "s", None, "") for i in range(40) for lang in [("aa", "bb")[i % 2]]]
    profiles = learn_profiles(spark.createDataFrame(data[:20], DOCS))
    got = rows(identify_languages(spark.createDataFrame(data[20:] + odd_texts, DOCS), profiles))
    assert all(got[i]["lang_pred"] == lang for i, _, lang, *_ in data[20:])
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and 0 <= got[8]["score"] <= 1


def test_only_letters_beyond_the_basic_plane_count_for_a_language(spark):
    profiles = learn_profiles(spark.createDataFrame([(1, "lorem ipsum", "aa", "s", None, "")], DOCS))
    got = rows(identify_languages(spark.createDataFrame([(1, "😀 😀🎉", "", "", None, ""), (2, "𐐀𐐁", "", "", None, "")], DOCS), profiles))
    assert (got[1]["lang_pred"], got[1]["score"], got[2]["lang_pred"]) == ("und", 0.0, "aa")


def test_token_files_hold_the_ids_of_the_library(spark, odd_texts, tmp_path):
    model = TOKENIZERS / "byte_bpe_50k.json"
    write_token_files(spark.createDataFrame(odd_texts, DOCS), str(tmp_path / "ids"), model.read_text())
    got = rows(describe_token_files(spark.read.orc(str(tmp_path / "ids"))))
    plain, start = Tokenizer.from_file(str(model)), 0
    for i, text, *_ in odd_texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_only_words_that_need_it_are_split_before_the_model_merges_them():
    model = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    plain, encoder, split = Tokenizer.from_str(model), word_encoder.__wrapped__(model, "Ġ"), []

    class Splitter:
        def encode_batch_fast(self, lines, **options):
            split.extend(word for line in lines for word in line.split())
            return plain.encode_batch_fast(lines, **options)

    encoder.by_word = Splitter()
    # Made-up text in which letters, digits, punctuation and line breaks meet.
    texts = ["A plain text, with (some) signs.\nÉté 2023: x_1 at 40.5%", "It don't 'so 3×4 дом ² e\u0301t a\n\nb", "a <|endoftext|> b\tc  d \n e"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.kind).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert set(split) == {"don't", "'so", "3×4", "дом", "²", "e\u0301t", "a", "b"}


def test_pieces_match_the_sentencepiece_library(spark, odd_texts):
    from sentencepiece import SentencePieceProcessor

    model = TOKENIZERS / "piece_bpe_32k.model"
    got = rows(encode_pieces(spark.createDataFrame(odd_texts, DOCS), model.read_bytes()))
    library = SentencePieceProcessor(model_file=str(model))
    for i, text, *_ in odd_texts:
        assert got[i]["token_ids"] == library.encode(text or "") and got[i]["same_as_library"] and got[i]["decodes_back"]


def test_mixture_meets_its_targets(spark, odd_texts):
    rng = random.Random(7)
    data = [(100 + i, prose(rng, 20), "aa" if i % 10 else "bb", "s" if i % 3 else "t", None, "") for i in range(6000)]
    got = mix_documents(spark.createDataFrame(data, DOCS), {"lang": {"aa": 0.5, "bb": 0.5}, "source": {"s": 0.5, "t": 0.5}}).toPandas()
    drawn = got[got.drawn]
    assert abs((drawn.lang == "aa").mean() - 0.5) < 0.06 and abs((drawn.source == "s").mean() - 0.5) < 0.06
    odd = rows(mix_documents(spark.createDataFrame(odd_texts, DOCS)))
    assert len(odd) == len(odd_texts) and not any(odd[i]["drawn"] for i in range(3))


def test_main_text_of_marked_and_unmarked_pages(spark):
    around = "<header>Site</header><nav><a>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
    marked = f"<html><body>{around}<article><h1>T &amp; u</h1><p>One<br>two <b>x</b>y<p>Three</article><div id=comments><p>Nice!</div><script>a<b</script>"
    assert main_text(marked, None, frozenset()) == "T & u\nOne two xy\nThree"
    pages = [(i, "http://h.example/x", f"<body>{around}<p>All rights kept</p><div class=story><p>Story number {i} {'long text ' * 30}</p></div><form>Send</form>") for i in range(12)]
    pages += [(50, None, None), (51, "not a url", ""), (52, "http://one.example", "plain words")]
    got = rows(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert all(got[i]["text"] == f"Story number {i} {'long text ' * 30}".strip() for i in range(12))
    assert [got[i]["text"] for i in (50, 51, 52)] == ["", "", "plain words"]


def test_main_text_comes_from_the_template_not_from_teaser_articles(spark):
    # Invented pages: the story stands in a div, the teasers are articles, and a fixed line stands inside the story.
    def page(i: int) -> str:
        teasers = "".join(f"<article class=card><h3>Teaser {i * k}</h3><p>Read more of {i + k}</p></article>" for k in range(1, 4))
        return f"<body><div class=story><h1>Title {i}</h1><p>Story {i} {'long text ' * 30}</p><p>Written for our readers</p></div>{teasers}</body>"

    pages = [(i, "http://h.example/x", page(i)) for i in range(1, 15)]
    got = rows(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    assert {i: r["text"] for i, r in got.items()} == {i: f"Title {i}\nStory {i} {'long text ' * 30}".strip() for i, *_ in pages}


@pytest.mark.parametrize("others", [0, 400])
def test_headings_that_recur_inside_articles_stay_however_large_the_host(spark, others):
    # Invented recipes: each has the same headings between its own parts, and fixed lines around it.
    def page(i: int) -> str:
        parts = f"<h1>Dish {i}</h1><h2>Ingredients</h2><p>{'flour and water ' * 20}{i}</p><h2>Method</h2><p>{'stir it well ' * 20}{i}</p>"
        return f"<body><p>Our kitchen</p><article>{parts}</article><p>Printed on paper</p></body>"

    pages = [(i, "http://h.example/x", page(i)) for i in range(14)]
    pages += [(100 + i, "http://h.example/y", f"<body><section><p>Other page {i} {'of the host ' * 9}</p></section></body>") for i in range(others)]
    got = rows(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    for i in range(14):
        assert got[i]["text"] == f"Dish {i}\nIngredients\n{'flour and water ' * 20}{i}\nMethod\n{'stir it well ' * 20}{i}"


def test_main_text_with_odd_pages_on_the_host(spark):
    # Invented pages; one is null, one empty, one an error page, and one lacks the fixed line.
    def page(i: int, line: str = "<p>All rights kept</p>") -> str:
        return f"<body>{line}<div class=story><p>Story {i} {'long text ' * 30}</p></div><p>Printed on paper</p></body>"

    pages = [(i, "http://h.example/x", page(i)) for i in range(20)]
    pages += [(50, "http://h.example/", None), (51, "http://h.example/", ""), (52, "http://h.example/", "<body><h1>Not found</h1></body>"), (53, "http://h.example/", page(53, ""))]
    pages += [(i, "http://h.example/copy", page(99)) for i in range(60, 72)]
    got = rows(extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")), "page_id")
    story = {i: f"Story {i} {'long text ' * 30}".strip() for i in (*range(20), 53, 99)}
    assert {i: r["text"] for i, r in got.items()} == {i: story[i] for i in (*range(20), 53)} | {50: "", 51: "", 52: "Not found"} | {i: story[99] for i in range(60, 72)}


def test_long_runs_and_long_words_are_scored_in_time(spark):
    # Made up for this test: spaced digits, a word full of signs, and an insult spelt apart at the end of a long run.
    labelled = [(i, f"you {WORDS[i % 16]} grumblefink" if i < 16 else f"{WORDS[i % 16]} you are a fine neighbour", int(i < 16)) for i in range(48)]
    texts = ["4 " * 250_000, "a" + "*" * 10_000 + "b", "x " * 3_000 + " ".join("grumblefink"), "a quiet garden"]
    docs = spark.createDataFrame([(i, t) for i, t, _ in labelled] + [(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    start = time.monotonic()
    got = rows(score_toxicity(docs, spark.createDataFrame([(i, x) for i, _, x in labelled], "doc_id long, toxic int")))
    assert time.monotonic() - start < 60
    assert [got[100 + k]["predicted"] for k in range(4)] == [0, 0, 1, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        quality_verdicts(docs), near_copy_groups(docs), score_toxicity(docs, labels), identify_languages(docs, learn_profiles(docs)), mix_documents(docs),
        near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")), scan_licenses(spark.createDataFrame([], "file_id long, path string, text string")),
        extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")), encode_pieces(docs, (TOKENIZERS / "piece_bpe_32k.model").read_bytes()),
    ]
    assert all(r.count() == 0 for r in results)
