"""Token ids of whole texts from a tokenizers-library model, each distinct word encoded once.

In the supported vocabularies a token never goes on past a single space between
two words, so a text's ids are those of its words in a row.  Words seen before
come from a bounded table; new ones are joined to long lines, which the library
encodes in batches.  Texts with other white space next to a space are encoded
as they are.

The library spends most of its time on new words on splitting lines by a regular
expression before the model merges characters to tokens.  Where the model cannot
have merged anything beyond such a split, the lines go to it unsplit.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

_LINE_WORDS = 500
_UNSPLIT_WORDS = 150  # longer lines take the model more time a word


# An empty word, or one with white space at an end, alone or among words joined by spaces.
_LOOSE_SPACE = re.compile(r"\s | \s|^\s|\s$|^$")


class ChunkEncoder:
    """Encodes texts as packed little-endian ids of type ``kind``.

    ``mark`` begins every token that begins a word after a space.  If
    ``marks_first``, a text's first word is encoded like any other.  Lines of new
    words go through ``by_word``; texts with a word that matches ``odd`` go
    through ``tokenizer`` in one piece.  ``differs``, if given, checks the ids of each of these;
    words and texts it objects to are ``doubted``.  Up to ``most_words`` words are
    remembered.
    """

    def __init__(self, tokenizer: Tokenizer, mark: str, marks_first: bool, odd: re.Pattern = _LOOSE_SPACE, by_word: Tokenizer | None = None, differs: Callable[[str, np.ndarray], bool] | None = None, most_words: int = 200_000):
        self.tokenizer, self.by_word, self.marks_first, self.odd = tokenizer, by_word or tokenizer, marks_first, odd
        size = tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.begins = np.zeros(size, dtype=bool)
        self.begins[[i for token, i in tokenizer.get_vocab().items() if token.startswith(mark)]] = True
        self.known: dict[str, bytes | None] = {}
        self.differs, self.doubts, self.most_words = differs, set(), most_words

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = [np.array(e.ids, dtype=self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if self.differs:
            self.doubts.update(t for t, ids in zip(texts, found) if self.differs(t, ids))
        return [ids.tobytes() for ids in found]

    def _line_ids(self, lines: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=self.kind) for e in self.by_word.encode_batch_fast(lines, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > self.most_words:
            self.known.clear()
        self._add(words.difference(self.known))

    def _add(self, words: Iterable[str]) -> None:
        self._add_by(self._line_ids, words)

    def _add_by(self, line_ids: Callable[[list[str]], list[np.ndarray]], words: Iterable[str], line_words: int = _LINE_WORDS) -> None:
        new = iter(words)
        lines = list(iter(lambda: list(islice(new, line_words)), []))
        for line in lines:
            if self.odd.search(" ".join(line)):
                self.known.update((w, None) for w in line if self.odd.search(w))
                line[:] = [w for w in line if w not in self.known]
        lead = "" if self.marks_first else " "
        for line, ids in zip(filter(None, lines), line_ids([lead + " ".join(x) for x in lines if x])):
            cuts = (np.flatnonzero(self.begins[ids]) * self.kind.itemsize).tolist()
            packed = ids.tobytes()
            self.known.update(zip(line, map(packed.__getitem__, map(slice, cuts, [*cuts[1:], None])), strict=True))
            if self.differs and self.differs(" ".join(line), ids):
                self.doubts.update(w for w in line if self.differs(w, np.frombuffer(self.known[w], self.kind)))

    def doubted(self, text: str) -> bool:
        """Whether ``differs`` objected to the text or to a word of it."""
        return bool(self.doubts) and (text in self.doubts or not self.doubts.isdisjoint(text.split(" ")))

    def _in_a_row(self, words: list[str]) -> bytes | None:
        try:
            return b"".join(map(self.known.__getitem__, words))
        except TypeError:  # an odd word has no ids of its own
            return None

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        words = [t.split(" ") for t in texts]
        start = [b""] * len(texts) if self.marks_first else self._whole([p.pop(0) for p in words])
        self._learn(set().union(*words))
        found = list(map(self._in_a_row, words))
        odd = [k for k, ids in enumerate(found) if ids is None]
        whole = dict(zip(odd, self._whole([texts[k] for k in odd])))
        return [whole[k] if k in whole else first + ids for k, (first, ids) in enumerate(zip(start, found))]


def _byte_characters() -> str:
    """The characters that byte-level vocabularies write for the bytes 0 to 255."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


class UnsplitEncoder(ChunkEncoder):
    """Gives lines of new words to a byte-level BPE model without splitting them first.

    A merge across a split would leave a token that holds one.  In words of ASCII
    characters and Latin letters, without apostrophes and white space in a row,
    splits only lie between kinds of characters, so a token of one kind holds none.
    Lines with any other token, and all other words, are split by the library.
    """

    # Anything but ASCII without the apostrophe and U+00C0 to U+024F without the signs for times and divided by.
    _other_words = re.compile(r"[^\x00-&(-\x7fÀ-ÖØ-öø-ɏ]|\s\s")
    # All bytes from 128 on belong to letters here.
    _one_kind = re.compile(rb" ?(?:[A-Za-z\x80-\xff]+|[0-9]+|[!-/:-@\[-`{-~]+)|.", re.DOTALL)

    def __init__(self, tokenizer: Tokenizer, *args, **kwargs):
        super().__init__(tokenizer, *args, **kwargs)
        self.unsplit, self.characters = Tokenizer(tokenizer.model), _byte_characters()
        byte = {c: b for b, c in enumerate(self.characters)}
        self.one_kind = np.zeros(len(self.begins), dtype=bool)
        self.one_kind[[i for token, i in tokenizer.get_vocab().items() if byte.keys() >= set(token) and self._one_kind.fullmatch(bytes(map(byte.get, token)))]] = True

    @staticmethod
    def suits(tokenizer: Tokenizer) -> bool:
        """Whether the tokenizer splits texts as GPT-2 does and then does nothing but merge."""
        model, split = tokenizer.model, tokenizer.pre_tokenizer
        merges = isinstance(model, BPE) and not (model.dropout or model.ignore_merges or model.unk_token or model.continuing_subword_prefix or model.end_of_word_suffix)
        return merges and tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space

    def _unsplit_ids(self, lines: list[str]) -> list[np.ndarray]:
        written = [line.encode().decode("latin-1").translate(self.characters) for line in lines]
        found = [np.array(e.ids, dtype=self.kind) for e in self.unsplit.encode_batch_fast(written, add_special_tokens=False)]
        mixed = [k for k, ids in enumerate(found) if not self.one_kind[ids].all()]
        for k, ids in zip(mixed, self._line_ids([lines[k] for k in mixed])):
            found[k] = ids
        return found

    def _add(self, words: set[str]) -> None:
        others = set(filter(self._other_words.search, words))
        self._add_by(self._line_ids, others)
        self._add_by(self._unsplit_ids, words - others, _UNSPLIT_WORDS)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, mark: str, most_words: int = 500_000) -> ChunkEncoder:
    """An encoder for a byte-level vocabulary, kept between the tasks of a worker with the words it has seen.

    Its ids are those of a plain call of the library, which reads the name of a
    special token in a text as that token.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
    tokenizer = Tokenizer.from_str(tokenizer_json)
    named = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    encoder = UnsplitEncoder if UnsplitEncoder.suits(tokenizer) else ChunkEncoder
    return encoder(tokenizer, mark, marks_first=False, odd=re.compile("|".join([_LOOSE_SPACE.pattern, *named])), most_words=most_words)
