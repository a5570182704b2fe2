"""Moved middles, packed sequences and the prefix trie, compared with plain versions on small rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careflow.llm import prefix_trie as trie
from careflow.llm.middle_gaps import move_middles, restore
from careflow.llm.sequence_packing import fullest, pack_documents, plan_sequences

TOKENIZER = Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
ODD_TEXTS = [None, "", " ", "x", "one two", "a  b\n\nc", "漢字 é 😀 end", "$1 \\1 (?s)", "has <S> inside", "<|endoftext|> b<|endoftext|>c", "word, " * 40_000]


# --- moved middles -------------------------------------------------------------


def test_middles_equal_plain_slicing_and_are_restored(spark):
    texts = ODD_TEXTS + ["Invented words, made up for this test; 12 of them.\n" * k for k in range(1, 120)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, output string")
    got = move_middles(docs, seed=1).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(texts) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r.doc_id] or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        first, middle, last = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        plain = not text or "<S>" in text or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{first}<S>{last}<M>{middle}", "spm": f"<S>{last}<P>{first}<M>{middle}"}[form]
        assert (r.n_units, r.form, r.output, r.back) == (len(units), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(first), len(middle)))


def test_no_middles_without_documents(spark):
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


# --- packed sequences ------------------------------------------------------------


def test_fullest_choice_equals_trying_all_sums():
    rng = random.Random(3)
    for _ in range(200):
        counts, room = np.array([0] + [rng.choice([0, 0, 1, 2, 5]) for _ in range(12)]), rng.randint(0, 12)
        sums = {0}
        for length, n in enumerate(counts):
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        chosen = fullest(counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(n <= counts[length] for length, n in chosen.items())


def test_plan_fills_nearly_all_room_however_many_pieces_there_are():
    counts = np.array([0] + [10**6 + k for k in range(100)])
    plan = plan_sequences(counts)
    last = {int(r[0]): r for r in plan}[100]
    used = int((counts * np.arange(101)).sum())
    sequences = max(r[2] + (end - r[1] - 1) // r[3] + 1 for r, end in zip(plan, [*np.where(plan[1:, 0] == plan[:-1, 0], plan[1:, 1], counts[plan[:-1, 0]]), counts[last[0]]]))
    assert used <= sequences * 100 < used * 1.02


def test_packed_documents_keep_all_tokens_without_gaps(spark):
    texts = ODD_TEXTS + ["Invented words for this test. " * (7 * k % 60) for k in range(200)] + ["same text"] * 50
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = pack_documents(docs, TOKENIZER.read_text(), capacity=256).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(str(TOKENIZER)), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [2], 0
        for nth, p in enumerate(sorted(pieces[i], key=lambda p: p.piece)):
            assert (p.piece, p.start) == (nth, at) and (nth == 0 or p.length == 256)
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], "<u4").tobytes())
        assert at == len(ids) and len(pieces[i]) == -(-len(ids) // 256)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.03 * sum(r.length for r in got) / 256 + 1


def test_nothing_to_pack(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER.read_text()).isEmpty()


# --- prefix trie -------------------------------------------------------------------


def plain_trie(rows, extra=()) -> set[tuple]:
    turns = defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv, all_turns in turns.items():
        path = tuple(t[2:] for t in sorted(all_turns))
        ends[path].append(conv)
        for d in range(len(path) + 1):
            members[path[:d]].add(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path) -> tuple[int, int]:
        parts = [below(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below(p), hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    }


@pytest.fixture(scope="module")
def made_up_turns() -> list[tuple]:
    """Chat turns made up for this test: shared openings, copies, one very common conversation, odd turns."""
    rng, rows = random.Random(5), []
    for conv in range(400):
        common = conv % 3 == 0
        for turn in range(4 if common else rng.randint(1, 6)):
            text = f"turn {turn}" if common else rng.choice(["yes", "no", f"only {conv}"])
            rows.append((conv * 37, turn, "user", text))
    return rows + [(5, None, None, None), (5, 1, "user", "a"), (5, 1, "user", "a"), (5, 1, "bot", "b"), (6, 0, "user", "é😀" * 50_000)]


@pytest.mark.parametrize("cells", [trie.MOST_CELLS, 2 * trie._CHUNK])
def test_trie_equals_plain_version_however_small_the_sketch(spark, made_up_turns, monkeypatch, cells):
    monkeypatch.setattr(trie, "MOST_CELLS", cells)
    turns = spark.createDataFrame([(*r, 1) for r in made_up_turns], "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(2,), (10**12,)], "conv_id long")
    got = [tuple(r) for r in trie.prefix_trie(turns, silent).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(made_up_turns, extra=(2, 10**12))


def test_trie_of_one_and_of_no_conversation(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = [(1, 0, "user", "a"), (1, 1, "bot", "b")]
    assert {tuple(r) for r in trie.prefix_trie(spark.createDataFrame(one, schema)).collect()} == plain_trie(one)
    assert trie.prefix_trie(spark.createDataFrame([], schema)).isEmpty()
