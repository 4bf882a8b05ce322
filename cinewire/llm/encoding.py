"""Encoding texts with a public tokenizer, each distinct word once.

Texts repeat their words many times, so a task keeps the ids of the words it
has met and puts the ids of a text together from them.  This holds for
tokenizers that drop white space and cut letters from punctuation before they
look anything up; ``TextEncoder`` checks that on sample texts and encodes whole
texts with any other tokenizer.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Words kept at a time; all are dropped when there are more.
MAX_WORDS = 500_000
# Lower-case Latin letters: one word to the tokenizer, with nothing left to normalise.
PLAIN_WORD = re.compile(r"[a-zß-öø-ÿ]+")
# Such a word before other marks, which are cut from it unless an apostrophe comes first.
WORD_AND_MARKS = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*)")
SAMPLES = ("Ab, cd.. don't E=mc2\n\n(x-1)!?  Été über ñandú.", "the end", " a\tb ", "one,two;three 12345 ***", "ça<b>é")


class KnownWords(dict):
    """The ids of each word met so far, as the bytes of an array; a new word is encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer, dtype: type):
        super().__init__()
        self.tokenizer, self.dtype = tokenizer, dtype

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN_WORD.fullmatch(text):
            text = text if text.isascii() else text.translate(byte_letters())
            ids = np.array([t.id for t in self.tokenizer.model.tokenize(text)], self.dtype).tobytes()
        elif parts := WORD_AND_MARKS.fullmatch(text):
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        self[word] = ids
        return ids


class TextEncoder:
    """Token ids of texts, as arrays of 16-bit numbers where the vocabulary allows it, else of 32-bit ones."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # The strings of special tokens are looked up before words are cut, so texts with one go whole.
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = KnownWords(self.tokenizer, self.dtype)
        self.by_word = all(np.array_equal(self._whole(s), self._words(s)) for s in map(str.encode, SAMPLES))

    def encode(self, text: bytes) -> np.ndarray:
        """The ids of one UTF-8 text."""
        if self.by_word and not any(token in text for token in self.special):
            return self._words(text)
        return self._whole(text)

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.dtype)

    def _words(self, text: bytes) -> np.ndarray:
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        return np.frombuffer(b"".join(map(self.known.__getitem__, text.lower().split())), self.dtype)


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """How byte-level tokenizers write the non-ASCII letters of plain words: a visible character per byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    names = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(names[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The task's encoder for the tokenizer file at ``path``, kept between batches and tasks."""
    return TextEncoder(path)
